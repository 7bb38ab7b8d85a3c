"""Token id columns, and batch tokenization that encodes each distinct word once.

Id sequences are stored as binary: packed little-endian unsigned 32-bit integers. Trainers can
memory-map this format directly, and Spark can slice, concatenate and hash it without unpacking.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.workers import from_byte_buffers, to_byte_buffers

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

_MAX_CACHE_BYTES = 24 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to a vocabulary in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def token_count(token_ids: Column | str) -> Column:
    return (F.length(token_ids) / ID_BYTES).cast("long")


class CachedWordEncoder:
    """Tokenizes texts by encoding their distinct words, caching results until the cache is full.

    The first words seen include nearly all frequent ones, so there is no eviction. ``word_starts``
    returns a mask of the UTF-8 bytes at which the tokenizer always starts a new token, independent
    of prior context. ``encode_words`` returns the token ids for each of an array of distinct words.
    """

    def __init__(
        self,
        word_starts: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.Array],
        max_cache_bytes: int = _MAX_CACHE_BYTES,
    ) -> None:
        self._word_starts = word_starts
        self._encode_words = encode_words
        self._remembered_bytes = max_cache_bytes
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids for each text."""
        data, offsets = to_byte_buffers(texts)
        is_boundary = np.append(self._word_starts(data), True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = from_byte_buffers(data, bounds).dictionary_encode()
        ids, word_offsets = to_byte_buffers(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return from_byte_buffers(ids, word_offsets[np.searchsorted(bounds, offsets)])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # index_in builds a hash table from its second argument, so pass the smaller array there.
        match_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )

        ids = pa.concat_arrays(
            [self._ids, self._encode_words(uncached_words.cast(pa.string()))]
        )
        if (
            self._words.nbytes + uncached_words.nbytes + ids.nbytes
            <= self._remembered_bytes
        ):
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

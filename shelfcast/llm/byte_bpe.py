"""Byte-level BPE tokenization using the ``tokenizers`` library."""

import itertools
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from shelfcast.llm.columns import text_or_empty
from shelfcast.llm.token_ids import ID_BYTES, ID_TYPE, CachedWordEncoder
from shelfcast.llm.workers import (
    make_arrow_udf,
    from_byte_buffers,
    to_byte_buffers,
    values,
)

_WORDS_PER_SEQUENCE = 200
_WORDS_PER_CALL = 5_000
# The last two UTF-8 bytes of each non-ASCII whitespace character. The highest is U+3000.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:], "big")
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace()
]


def tokenize(
    docs_df: DataFrame, tokenizer_path: Path | str, end_id: int | None = None
) -> DataFrame:
    """Encode ``text`` as ``token_ids`` without truncation, appending only the optional ``end_id``.

    ``tokenizer_path`` is a tokenizer JSON file, read on the driver. As in ``tokenizers``, special
    tokens that appear in the text map to their ids. Null text is treated as empty. Rows are encoded
    independently. An existing ``token_ids`` column is replaced; other columns are preserved.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    _encoder(tokenizer_json)
    encode_udf = make_arrow_udf(
        docs_df.sparkSession,
        lambda texts: _encoder(tokenizer_json).encode(texts),
        "binary",
    )
    suffix = np.array([] if end_id is None else [end_id], ID_TYPE).tobytes()
    return docs_df.withColumn(
        "token_ids", F.concat(encode_udf(text_or_empty("text")), F.lit(suffix))
    )


class _BatchWordEncoder:
    """Encodes words in batches, recovering word boundaries from token byte lengths."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        spans_words = any(
            token.lstrip or token.rstrip or token.content.split() != [token.content]
            for token in added_tokens.values()
        )
        if (
            not is_byte_level
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer
            or spans_words
        ):
            raise ValueError(
                "the tokenizer must be byte-level and leave the text as it is"
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()

        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(
                token.encode() if token_id in added_tokens else token
            )

    def encode_words(self, words: pa.Array) -> pa.Array:
        id_chunks = [np.empty(0, ID_TYPE)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = values(words.slice(start, _WORDS_PER_CALL)).tolist()
            sequence_offsets = range(0, len(batch), _WORDS_PER_SEQUENCE)
            encodings = self._tokenizer.encode_batch_fast(
                [
                    batch[offset : offset + _WORDS_PER_SEQUENCE]
                    for offset in sequence_offsets
                ],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids = itertools.chain.from_iterable(encoding.ids for encoding in encodings)
            id_chunks.append(np.fromiter(ids, ID_TYPE))
        ids = np.concatenate(id_chunks)
        cumulative_bytes = np.cumsum(self._token_bytes[ids])
        token_offsets = np.searchsorted(
            cumulative_bytes, to_byte_buffers(words)[1], side="right"
        )
        return from_byte_buffers(ids.view(np.uint8), token_offsets * ID_BYTES)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> CachedWordEncoder:
    """Return one encoder per worker process, so its word cache is reused across tasks."""
    return CachedWordEncoder(
        _word_starts, _BatchWordEncoder(tokenizer_json).encode_words
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow a non-whitespace character."""
    is_start = (data == ord(" ")) | (data == ord("\n"))
    is_start[1:] &= data[:-1] > ord(" ")
    after_multibyte = np.flatnonzero(is_start[2:] & (data[1:-1] >= 0x80)) + 2
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_start[after_multibyte[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = False
    return is_start

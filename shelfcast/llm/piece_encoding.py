"""SentencePiece encoding and decoding for DataFrames, matching the library's output exactly."""

import itertools
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.columns import text_or_empty, with_struct_fields
from shelfcast.llm.piece_model import SPACE_MARK, PieceModel
from shelfcast.llm.prefix_table import PrefixTableEncoder
from shelfcast.llm.token_ids import ID_TYPE, CachedWordEncoder
from shelfcast.llm.workers import make_arrow_udf, values

_WORD_BATCH_SIZE = 20_000
_UNDECODABLE_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs_df: DataFrame,
    model_file: Path | str,
    add_bos_eos: bool = True,
    and_decode: bool = False,
) -> DataFrame:
    """Encode each full ``text`` into a ``token_ids`` column, adding BOS and EOS ids by default.

    With ``and_decode``, the same pass also adds the output of `decode_pieces`. The model file is
    read on the driver; see `PieceModel.parse` for the supported models.

    Null text is treated as empty and yields no pieces. Rows are encoded independently in linear
    time, so there is no shuffle, duplicates are preserved and empty input yields no rows. Other
    columns are preserved unless they collide with an output column.
    """
    model_bytes = _read_validated_model(model_file)

    def encode(texts: pa.Array) -> pa.Array:
        fields = {"token_ids": _get_codec(model_bytes).encode(texts, add_bos_eos)}
        if and_decode:
            fields["decoded"] = _get_codec(model_bytes).decode(fields["token_ids"])
        return pa.record_batch(fields).to_struct_array()

    result_type = (
        f"struct<token_ids: binary{', decoded: string' if and_decode else ''}>"
    )
    encode_udf = make_arrow_udf(docs_df.sparkSession, encode, result_type)
    return with_struct_fields(docs_df, encode_udf(text_or_empty("text")))


def decode_pieces(encoded_df: DataFrame, model_file: Path | str) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` text column.

    Null ids decode to an empty string. Control ids produce no text, and each byte piece that is not
    part of a valid UTF-8 character becomes U+FFFD. An out-of-vocabulary id raises an error. Other
    columns are preserved, but an existing ``decoded`` column is overwritten.
    """
    model_bytes = _read_validated_model(model_file)
    decode_udf = make_arrow_udf(
        encoded_df.sparkSession,
        lambda ids: _get_codec(model_bytes).decode(ids),
        "string",
    )
    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


class PieceCodec:
    """Encodes and decodes Arrow arrays with a single SentencePiece model."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._table = PrefixTableEncoder(model)
        self._encoder = CachedWordEncoder(_word_starts, self._encode_words)
        self._decoder = PieceDecoder(model)

    def encode(self, texts: pa.Array, add_bos_eos: bool) -> pa.Array:
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        if self._model.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        ids = self._encoder.encode(texts)
        if not add_bos_eos:
            return ids
        bos_id, eos_id = np.array([self._model.begin_id, self._model.end_id], ID_TYPE)
        return pc.binary_join_element_wise(bos_id.tobytes(), ids, eos_id.tobytes(), b"")

    def decode(self, ids: pa.Array) -> pa.Array:
        return pa.array(list(map(self._decoder.decode, values(ids))), pa.string())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        order = pc.sort_indices(words).to_numpy()
        chunks = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = values(words.take(order[start : start + _WORD_BATCH_SIZE]))
            chunks.append(pa.array(list(self._table.encode(batch)), pa.binary()))
        return pa.concat_arrays(chunks).take(np.argsort(order))


class PieceDecoder:
    """Concatenates the bytes of each token and strips the dummy prefix space added by encoding."""

    def __init__(self, model: PieceModel) -> None:
        self._bytes = np.frombuffer(b"".join(model.surfaces), np.uint8)
        self._lengths = np.array([len(surface) for surface in model.surfaces])
        self._ends = np.cumsum(self._lengths)
        space_prefixed_ids = (
            token_id for piece, token_id in model.ids.items() if piece.startswith(" ")
        )
        self._has_added_space = frozenset(
            space_prefixed_ids if model.adds_space else ()
        )

    def decode(self, packed_ids: bytes | None) -> str:
        ids = np.frombuffer(packed_ids or b"", ID_TYPE).astype(np.intp)
        lengths = self._lengths[ids]
        ends = lengths.cumsum()
        offsets = np.repeat(self._ends[ids] - ends, lengths)
        text_bytes = self._bytes[offsets + np.arange(len(offsets))].tobytes()
        start = int(
            bool(text_bytes) and ids[(lengths > 0).argmax()] in self._has_added_space
        )
        # Split at control ids so that bytes on either side never combine into one character.
        bounds = [
            start,
            *np.maximum(ends[lengths == 0], start).tolist(),
            len(text_bytes),
        ]
        return "".join(
            _decode_utf8(text_bytes[a:b]) for a, b in itertools.pairwise(bounds)
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        escaped = data.decode(errors="surrogateescape")
        return _UNDECODABLE_BYTE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", escaped)


def _read_validated_model(model_file: Path | str) -> bytes:
    model_bytes = Path(model_file).read_bytes()
    _get_codec(model_bytes)
    return model_bytes


@lru_cache(maxsize=1)
def _get_codec(model_bytes: bytes) -> PieceCodec:
    """Return the codec, cached per worker process so that tasks reuse its lazily built automaton."""
    return PieceCodec(PieceModel.parse(model_bytes))


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark the start of each run of spaces. No piece has a space after a non-space character."""
    starts = data == ord(" ")
    starts[1:] &= data[:-1] != ord(" ")
    return starts

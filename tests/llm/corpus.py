"""Synthetic test corpora and brute-force reference implementations of the operators."""

import itertools
import random
import re
import struct
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices("abcdeé", k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    edited_words = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(edited_words)), num_edits), words(rng, num_edits)
    ):
        edited_words[index] = word
    return " ".join(edited_words)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add dummy columns with the given space-separated names, plus one that requires quoting."""
    return df.withColumns(
        {name: F.lit("clash") for name in [*names.split(), "odd.name"]}
    )


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return [token_id for (token_id,) in struct.iter_unpack("<I", token_ids)]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    tokens = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(1, len(tokens) - shingle_size + 1)) if tokens else []
    return {tuple(tokens[start : start + shingle_size]) for start in starts}


def brute_force_classes(texts: Sequence[str | None], shingle_size: int) -> list[int]:
    """Label each text with the lowest index in its connected component (Jaccard >= 0.8)."""
    shingle_sets, labels = [shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_spans(
    texts: Sequence[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by windows that repeat in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + window_size] for i in range(len(data) - window_size + 1)]
        for data in encoded
    ]
    counts = Counter(itertools.chain.from_iterable(windows))
    spans = []
    for data, doc_windows in zip(encoded, windows):
        covered = bytearray(len(data))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                covered[start : start + window_size] = b"x" * window_size
        spans.append([match.span() for match in re.finditer(b"x+", covered)])
    return spans

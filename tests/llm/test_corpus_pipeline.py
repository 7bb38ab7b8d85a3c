"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm.queries import BYTE_BPE_FILE
from shelfcast.llm.token_ids import resolve_tokenizer_path
from tests.llm.corpus import (
    apply_random_edits,
    random_text,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, output_dir, texts, labels):
    rows = [
        (doc_id, text, "en", None, text and len(text) or None) for doc_id, text in texts
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows), "row key kept length token_ids _edges"
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return docs


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(15)
    clean_texts = {doc_id: random_text(rng, 100) for doc_id in range(400)} | {
        400: random_text(rng, 50_000)
    }
    low_quality_texts = {
        doc_id: random_text(rng, 30).replace(" ", "### ") for doc_id in range(500, 520)
    }
    repeated_span = random_text(rng, 60)
    unique_prefixes = {601: f"{random_text(rng, 60)}x", 602: f"{random_text(rng, 60)}y"}
    texts = [
        *clean_texts.items(),
        *low_quality_texts.items(),
        (7, clean_texts[7]),
        (700, None),
        (701, ""),
        (702, "short"),
    ]
    texts += [(800, clean_texts[1]), (801, apply_random_edits(rng, clean_texts[2], 1))]
    texts += [
        (doc_id, f"{text} {repeated_span}") for doc_id, text in unique_prefixes.items()
    ]
    labels = [(doc_id, 1) for doc_id in clean_texts] + [
        (doc_id, 0) for doc_id in range(500, 510)
    ]
    docs = write_corpus(spark, tmp_path, texts, labels)

    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, outputs[-1] if outputs else docs, str(tmp_path)).write.parquet(
            f"{tmp_path}/{name}"
        )
        outputs.append(spark.read.parquet(f"{tmp_path}/{name}"))
    filtered, deduplicated, trimmed, packed = outputs

    expected = clean_texts | unique_prefixes
    assert filtered.dtypes == deduplicated.dtypes == trimmed.dtypes == docs.dtypes
    assert [row[0] for row in collect_sorted_rows(filtered, "doc_id")] == sorted(
        [*expected, 7, 800, 801]
    )
    assert [row[0] for row in collect_sorted_rows(deduplicated, "doc_id")] == list(
        expected
    )
    assert collect_sorted_rows(trimmed, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]
    token_ids_by_doc = {}
    for doc_id, _, token_ids in collect_sorted_rows(
        packed, "doc_id", "piece", "token_ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(unpack_token_ids(token_ids))
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_BPE_FILE)))
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == expected


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

"""Text metrics for the quality rules, computed using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.common.fence import with_optimizer_barrier
from shelfcast.llm.columns import nest_row, unnest_row

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW_WORDS = 5

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}]"


def measure_quality(docs_df: DataFrame) -> DataFrame:
    """Add quality metrics computed over the full ``text``. Words are split on ASCII whitespace.

    * ``n_words``, ``word_chars``: the number of words and of code points in them
    * ``n_symbols`` (``#*$%&|<>``), ``n_capitals``, ``n_non_letters``: counts among those code points
    * ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    * ``n_repeat_words``: words covered by a repeated 5-gram, including its first occurrence
    * ``base_failed``: fewer than ten words, or more than 20% of them repeated

    Null text is treated as empty: its counts are 0 and it fails the base checks. Rows are processed
    independently, so there is no shuffle and duplicates are preserved. Other columns are preserved
    unless they collide with a metric column.
    """
    text = F.coalesce("text", F.lit(""))
    split_df = nest_row(
        docs_df,
        words=F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
    )
    # Optimizer barriers avoid recomputing each array in the higher-order functions that index it.
    ngrams_df = with_optimizer_barrier(split_df, "words", "lines").select(
        "row",
        _array_size("words").alias("n_words"),
        _array_size("lines").alias("n_lines"),
        (_array_size("lines") - _array_size(F.array_distinct("lines"))).alias(
            "n_dup_lines"
        ),
        F.concat_ws("", "words").alias("characters"),
        _word_ngrams(F.col("words")).alias("windows"),
    )
    metrics = {
        "n_words": F.col("n_words"),
        "word_chars": F.length("characters"),
        "n_symbols": F.regexp_count("characters", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.col("n_dup_lines"),
        "n_repeat_words": _count_words_in_repeats(F.col("windows")),
        "n_lines": F.col("n_lines"),
        "n_capitals": F.regexp_count("characters", F.lit(_UPPERCASE_PATTERN)),
        "n_non_letters": F.regexp_count("characters", F.lit(_NON_LETTER_PATTERN)),
    }
    metrics_df = ngrams_df.select(
        "row", *[expr.cast("long").alias(name) for name, expr in metrics.items()]
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    flagged_df = with_optimizer_barrier(metrics_df, *metrics).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )
    return unnest_row(flagged_df, *metrics, "base_failed")


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")


def _word_ngrams(words: Column) -> Column:
    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *[words[start + offset] for offset in range(REPEAT_WINDOW_WORDS)]
        )

    last_start = F.size(words) - REPEAT_WINDOW_WORDS
    ngrams = F.transform(F.sequence(F.lit(0), last_start), build_ngram)
    return F.when(last_start >= 0, ngrams).otherwise(F.array())


def _count_words_in_repeats(ngrams: Column) -> Column:
    """Count the words covered by repeated n-grams, skipping the sort when there are none."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            neighbours = [
                F.get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            ]
            return entry["window"].isin(*neighbours)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def add_coverage(acc: Column, start: Column) -> Column:
        end = start + REPEAT_WINDOW_WORDS
        num_words = acc["words"] + end - F.greatest(start, acc["end"])
        return F.struct(num_words.alias("words"), end.alias("end"))

    indexed_ngrams = F.transform(
        ngrams, lambda x, i: F.struct(x.alias("window"), i.alias("start"))
    )
    # A single-element transform binds the sorted array to a variable, so it is sorted only once.
    starts = F.transform(F.array(F.sort_array(indexed_ngrams)), find_duplicate_starts)[
        0
    ]
    initial_state = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
    return F.when(all_distinct, 0).otherwise(
        F.aggregate(starts, initial_state, add_coverage)["words"]
    )

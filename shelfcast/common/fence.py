"""Optimizer barriers that prevent redundant computation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_optimizer_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown and column pruning on ``columns`` without changing the data.

    Both optimizations usually help, with two exceptions: a filter pushed below an expensive
    expression evaluates it twice, and two consumers that prune a DataFrame differently cannot
    reuse its shuffles. The barrier is a single-row generator, so it supports whole-stage codegen,
    preserves partitioning on the other columns and works on streaming DataFrames.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns))))


def select_for_shuffle_reuse(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``sku_id`` and ``columns`` behind a barrier so query branches can reuse shuffles."""
    return with_optimizer_barrier(df.select("sku_id", *columns), *columns)

"""Deterministic ``train``/``test`` splits of feature rows.

The split functions scan their input more than once, so pass a materialized table.
"""

import datetime
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.common.ranking import with_running_totals
from shelfcast.functions.dates import date_literal
from shelfcast.operators.cleaning import SKU_DATE_KEY
from shelfcast.operators.ledger import sku_date_window
from shelfcast.settings import DEFAULT_MODEL


def get_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(F.col("split") == "train")


def get_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(F.col("split") == "test")


def with_holdout_positions(
    features_df: DataFrame, test_share: float = DEFAULT_MODEL.test_share
) -> DataFrame:
    """Add a ``position`` ordered by SKU and date, and a ``split`` that holds out the last rows.

    Only the per-SKU counts are sorted globally; rows are numbered within each SKU.
    """
    position = F.col("rows_before") + F.row_number().over(sku_date_window())
    return (
        features_df.join(_compute_sku_offsets(features_df, test_share), "sku_id")
        .withColumn("position", position)
        .select(
            *features_df.columns,
            "position",
            _split_label(F.col("position") > F.col("train_rows")),
        )
    )


def holdout_split(
    features_df: DataFrame, test_share: float = DEFAULT_MODEL.test_share
) -> DataFrame:
    """Add the same ``split`` as `with_holdout_positions` by comparing with the first test key.

    The key is collected eagerly, once, so later passes over the result need no shuffle.
    """
    rows_to_skip = F.col("train_rows") - F.col("rows_before")
    boundary_sku = (
        _compute_sku_offsets(features_df, test_share)
        .filter((rows_to_skip >= 0) & (rows_to_skip < F.col("rows")))
        .select("sku_id", rows_to_skip.alias("rows_to_skip"))
        .collect()
    )
    if not boundary_sku:
        return features_df.select("*", _split_label(F.lit(True)))
    ((sku_id, offset),) = boundary_sku
    first_date = collect_sorted_dates(features_df.filter(F.col("sku_id") == sku_id))[
        offset
    ]
    first_test_key = F.struct(
        F.lit(sku_id).alias("sku_id"), date_literal(first_date).alias("date")
    )
    return features_df.select(
        "*", _split_label(F.struct(*SKU_DATE_KEY) >= first_test_key)
    )


def split_by_date(
    features_df: DataFrame, test_share: float = DEFAULT_MODEL.test_share
) -> DataFrame:
    """Add a ``split`` holding out the latest ``test_share`` of dates. No date spans both splits."""
    first_date = get_first_test_date(collect_sorted_dates(features_df), test_share)
    return features_df.select(
        "*", _split_label(F.col("date") >= date_literal(first_date))
    )


def get_first_test_date(
    dates: list[datetime.date], test_share: float
) -> datetime.date | None:
    """Return the first date in the last ``test_share`` of sorted dates, rounding the count up."""
    num_test_dates = math.ceil(len(dates) * _to_fraction(test_share))
    return dates[-num_test_dates] if dates else None


def collect_sorted_dates(df: DataFrame, date_col: str = "date") -> list[datetime.date]:
    """Collect a column's distinct dates in order. Low cardinality keeps the result small."""
    return sorted(row[0] for row in df.select(date_col).distinct().collect())


def _compute_sku_offsets(features_df: DataFrame, test_share: float) -> DataFrame:
    """Return each SKU's count (``rows``), offset (``rows_before``) and global ``train_rows``."""
    counts_df = features_df.groupBy("sku_id").agg(F.count("*").alias("rows"))
    train_share = 1 - _to_fraction(test_share)
    train_rows = F.expr(
        f"total_rows * {train_share.numerator} div {train_share.denominator}"
    )
    return with_running_totals(counts_df, [], "sku_id", ["rows"]).select(
        "sku_id",
        "rows",
        (F.col("running_rows") - F.col("rows")).alias("rows_before"),
        train_rows.alias("train_rows"),
    )


def _to_fraction(share: float) -> Fraction:
    # Avoid floating-point error: 100 * 0.07 is slightly above 7 and would round up to 8.
    return Fraction(share).limit_denominator(10_000)


def _split_label(is_test: Column) -> Column:
    return F.when(is_test, "test").otherwise("train").alias("split")

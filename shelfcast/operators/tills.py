"""Cleaning and aggregation of till (point-of-sale) records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.common.fence import with_optimizer_barrier
from shelfcast.functions import cells, dates
from shelfcast.settings import HORIZON_DAYS


def clean_till_records(records: DataFrame) -> DataFrame:
    """Return deduplicated records that have a SKU, a valid date and a finite number of units."""
    is_valid = (
        F.col("date").isNotNull()
        & (F.col("sku_id") != "")
        & (F.abs("units_sold") < float("inf"))
    )
    parsed = records.select(
        "record_id",
        cells.strip_padding(F.col("sku_id")).alias("sku_id"),
        dates.parse_iso_date(F.col("sale_date")).alias("date"),
        "units_sold",
    )
    # Resent records are identical in every column, so distinct() is enough to deduplicate them.
    return with_optimizer_barrier(parsed, "sku_id", "date").filter(is_valid).distinct()


def aggregate_daily_sales(clean_records: DataFrame) -> DataFrame:
    """Sum units sold, net of refunds, and count records per SKU and day."""
    return _aggregate_sales(clean_records, "date")


def trailing_sales(
    clean_records: DataFrame, window_days: int = HORIZON_DAYS
) -> DataFrame:
    """Aggregate sales per SKU over trailing ``window_days``-day windows, keyed by ``end_date``."""
    exploded = clean_records.withColumn(
        "ahead", F.explode(F.lit(list(range(window_days))))
    )
    return _aggregate_sales(
        exploded.withColumn("end_date", F.date_add("date", "ahead")), "end_date"
    )


def _aggregate_sales(records: DataFrame, date_col: str) -> DataFrame:
    return records.groupBy("sku_id", date_col).agg(
        F.sum("units_sold").alias("sales"), F.count("*").alias("record_count")
    )

"""The sales ledger: one row per SKU and count date, with sales inferred from stock movements."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.ordering import implied_sales
from shelfcast.operators import cleaning
from shelfcast.operators.cleaning import SKU_DATE_KEY, SNAPSHOT_SCHEMA

LEDGER_SCHEMA = f"{SNAPSHOT_SCHEMA}, supply double, prev_stock double, sales double"


def sku_date_window() -> WindowSpec:
    """Return a per-SKU window ordered by date. One row per day keeps its size bounded."""
    return Window.partitionBy("sku_id").orderBy("date")


def sku_cumulative_window() -> WindowSpec:
    """Return a per-SKU window from the earliest row through the current row."""
    return sku_date_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def join_supplies(snapshots: DataFrame, supplies: DataFrame) -> DataFrame:
    """Add the same-day ``supply`` to each snapshot, or 0 if none. Other deliveries are ignored."""
    # Joining on SKU and date would shuffle inputs already partitioned by SKU, and the per-SKU
    # window would shuffle them back. Each SKU's map is bounded by the number of dates, and a hash
    # join preserves the sort order of the snapshots.
    supply_by_date = F.map_from_entries(
        F.collect_list(F.struct("date", "supply"))
    ).alias("deliveries")
    supplies_by_sku = (
        supplies.filter(F.col("date").isNotNull()).groupBy("sku_id").agg(supply_by_date)
    )
    joined_df = snapshots.join(supplies_by_sku.hint("shuffle_hash"), "sku_id", "left")
    supply = F.zeroifnull(F.try_element_at("deliveries", "date"))
    return joined_df.select(*snapshots.columns, supply.alias("supply"))


def with_previous_stock(snapshots: DataFrame) -> DataFrame:
    """Add ``prev_stock``, the SKU's previous stock count regardless of any date gap."""
    return snapshots.withColumn("prev_stock", F.lag("stock").over(sku_date_window()))


def infer_sales(snapshots: DataFrame) -> DataFrame:
    """Add ``prev_stock`` and ``sales`` to snapshots that have ``stock`` and ``supply``."""
    sales = implied_sales(F.col("prev_stock"), F.col("stock"), F.col("supply"))
    return with_previous_stock(snapshots).withColumn("sales", sales)


def sales_ledger(snapshots: DataFrame, supplies: DataFrame) -> DataFrame:
    """Build the ledger from snapshots and daily delivery totals. Date gaps are not filled."""
    return infer_sales(join_supplies(snapshots, supplies))


def build_ledger_from_rows(stock_rows: DataFrame, supply_rows: DataFrame) -> DataFrame:
    """Build the ledger directly from raw sheet lines."""
    return sales_ledger(*cleaning.build_snapshots_and_supplies(stock_rows, supply_rows))


def gap_aware_ledger(snapshots: DataFrame, supplies: DataFrame) -> DataFrame:
    """Build a ledger that includes all deliveries since the previous count, not just same-day ones.

    ``ledger_sales`` is the standard ledger's estimate, which understates sales when a delivery
    arrives on a day without a count. Deliveries before the first or after the last count are
    ignored.
    """
    # Unlike a full join on SKU and date, this needs no shuffle if both are partitioned by SKU.
    daily_df = (
        snapshots.select(*SKU_DATE_KEY, "stock")
        .unionByName(supplies, allowMissingColumns=True)
        .groupBy(*SKU_DATE_KEY)
        .agg(F.max("stock").alias("stock"), F.max("supply").alias("supply"))
    )
    has_count = F.col("stock").isNotNull()
    num_prior_counts = F.count("stock").over(sku_cumulative_window()) - has_count.cast(
        "long"
    )
    periods = (
        daily_df.withColumn("period", num_prior_counts)
        .groupBy("sku_id", "period")
        .agg(
            F.max("date").alias("date"),
            F.max("stock").alias("stock"),
            F.zeroifnull(F.sum(F.when(has_count, F.col("supply")))).alias("day_supply"),
            F.zeroifnull(
                F.sum(F.when(has_count | (F.col("period") > 0), F.col("supply")))
            ).alias("supply"),
        )
        .filter(has_count)
    )
    gap_days = F.datediff("date", F.lag("date").over(sku_date_window()))
    ledger_sales = implied_sales(
        F.col("prev_stock"), F.col("stock"), F.col("day_supply")
    )
    return infer_sales(periods).select(
        *SKU_DATE_KEY,
        gap_days.alias("gap_days"),
        "stock",
        "prev_stock",
        "supply",
        "sales",
        ledger_sales.alias("ledger_sales"),
    )

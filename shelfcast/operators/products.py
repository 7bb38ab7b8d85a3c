"""Metrics per product (SKU and name) and the latest state of each SKU.

The ledger is already partitioned by SKU, so these transformations do not shuffle it again.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.common.fence import select_for_shuffle_reuse
from shelfcast.common.ranking import first_per_group
from shelfcast.functions.ordering import is_overstock, velocity_class
from shelfcast.operators.cleaning import deduplicate_stock_lines, main_snapshots


def calendar_subquery(df: DataFrame) -> Column:
    """Return a scalar subquery with the distinct date count (``days``) and the ``last_date``."""
    summary = F.struct(F.count("date").alias("days"), F.max("date").alias("last_date"))
    return df.select("date").distinct().select(summary).scalar()


def product_sales(ledger: DataFrame) -> DataFrame:
    """Sum ``sales`` per SKU and product name."""
    return ledger.groupBy("sku_id", "product").agg(F.sum("sales").alias("sales"))


def with_sales_rate(totals: DataFrame, calendar: Column) -> DataFrame:
    """Add ``sales_per_day``, averaged over all ledger dates rather than only the SKU's own."""
    return totals.withColumn("sales_per_day", F.col("sales") / calendar["days"])


def compute_product_velocity(ledger: DataFrame) -> DataFrame:
    """Compute total sales, daily sales rate and velocity class per SKU and product name."""
    ledger = select_for_shuffle_reuse(ledger, "date", "product", "sales")
    sales_rates = with_sales_rate(product_sales(ledger), calendar_subquery(ledger))
    return sales_rates.withColumn("category", velocity_class(F.col("sales")))


def aggregate_by_product_name(ledger: DataFrame, *period_columns: str) -> DataFrame:
    """Return total ``sales`` and the latest ``date`` and ``stock`` per SKU, name and period.

    The result can be passed to `build_sku_positions` in place of the ledger.
    """
    return ledger.groupBy("sku_id", "product", *period_columns).agg(
        F.sum("sales").alias("sales"),
        F.max("date").alias("date"),
        F.max_by("stock", "date").alias("stock"),
    )


def build_sku_positions(ledger: DataFrame) -> DataFrame:
    """Return one row per SKU and current or former ``name``, with the ``sales`` under that name.

    Every row has the SKU's latest ``last_date``, ``product`` and ``stock``, and the
    ``current_sales`` under its latest name. ``is_current`` flags the row for that name.
    """
    latest_first_window = (
        Window.partitionBy("sku_id")
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_record = F.first(F.struct("date", "product", "stock", "sales")).over(
        latest_first_window
    )
    return (
        aggregate_by_product_name(ledger)
        .withColumn("latest", latest_record)
        .select(
            "sku_id",
            F.col("latest.date").alias("last_date"),
            "latest.product",
            "latest.stock",
            F.col("latest.sales").alias("current_sales"),
            F.col("product").alias("name"),
            "sales",
            (F.col("date") == F.col("latest.date")).alias("is_current"),
        )
    )


def build_positions_and_calendar(ledger: DataFrame) -> tuple[DataFrame, Column]:
    """Return the SKU positions and the `calendar_subquery`, computing the ledger only once."""
    ledger = select_for_shuffle_reuse(ledger, "date", "product", "stock", "sales")
    return build_sku_positions(ledger), calendar_subquery(ledger)


def get_current_positions(ledger: DataFrame) -> DataFrame:
    """Return the `build_sku_positions` rows for SKUs counted on the ledger's last date.

    Adds each name's ``sales_per_day`` and the velocity ``category`` of the current name.
    """
    positions, calendar = build_positions_and_calendar(ledger)
    sales_rates = with_sales_rate(
        positions.filter(F.col("last_date") == calendar["last_date"]), calendar
    )
    return sales_rates.withColumn("category", velocity_class(F.col("current_sales")))


def get_current_products(positions: DataFrame) -> DataFrame:
    """Return each SKU in `get_current_positions` once, with its current name's sales and class."""
    return positions.filter("is_current").select(
        "sku_id", "product", "stock", "sales", "category"
    )


def filter_overstocked(products: DataFrame) -> DataFrame:
    """Keep slow-moving products that still have significant stock."""
    return products.filter(is_overstock(F.col("category"), F.col("stock")))


def latest_date_stock(stock_lines: DataFrame) -> DataFrame:
    """Return the snapshots for the latest date in the parsed lines, omitting SKUs not counted then.

    A separate scan finds that date, so only one day's lines are shuffled.
    """
    last_date = stock_lines.agg(F.max("date")).scalar()
    stock_counts = deduplicate_stock_lines(
        stock_lines.filter(F.col("date") == last_date)
    )
    return main_snapshots(stock_counts).select("sku_id", "product", "stock")


def get_latest_stock_per_sku(snapshots: DataFrame) -> DataFrame:
    """Return each SKU's latest snapshot and its age in days as of the latest date overall."""
    snapshots = select_for_shuffle_reuse(snapshots, "date", "product", "stock")
    age_days = F.datediff(calendar_subquery(snapshots)["last_date"], F.col("date"))
    latest_snapshots = first_per_group(snapshots, ["sku_id"], [F.desc("date")])
    return latest_snapshots.select(
        "sku_id", "date", "product", "stock", age_days.alias("age_days")
    )

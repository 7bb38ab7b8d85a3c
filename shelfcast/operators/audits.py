"""Reconciliation checks that identify unreliable inferred sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import dates
from shelfcast.functions.ordering import clip_at_zero, stock_outflow
from shelfcast.operators.cleaning import SKU_DATE_KEY
from shelfcast.operators.ledger import sku_cumulative_window


def find_snapshot_conflicts(stock_counts: DataFrame) -> DataFrame:
    """Find conflicting stock counts for the same SKU, date and time of day.

    Expects the output of `cleaning.deduplicate_stock_lines`. ``chosen_stock`` is the value used in
    the ledger, or null if a higher-priority time of day was selected.
    """
    stock_by_load_order = F.struct("file_name", "row_idx", "stock")
    distinct_values = stock_counts.groupBy(*SKU_DATE_KEY, "time_of_day", "stock").agg(
        F.max(stock_by_load_order).alias("last")
    )
    time_of_day_stats = distinct_values.groupBy(*SKU_DATE_KEY, "time_of_day").agg(
        F.count("*").alias("value_count"),
        F.min("stock").alias("min_stock"),
        F.max("stock").alias("max_stock"),
        F.max("last")["stock"].alias("last_stock"),
    )
    priority = dates.stock_count_priority(F.col("time_of_day"))
    is_top_priority = priority == F.max(priority).over(
        Window.partitionBy(*SKU_DATE_KEY)
    )
    return time_of_day_stats.select(
        "date",
        "sku_id",
        "time_of_day",
        "value_count",
        "min_stock",
        "max_stock",
        F.when(is_top_priority, F.col("last_stock")).alias("chosen_stock"),
    ).filter(F.col("value_count") > 1)


def find_unmatched_supplies(
    stock_lines: DataFrame, supply_lines: DataFrame
) -> DataFrame:
    """Find daily delivery totals that the ledger omits because they have no same-day stock count.

    Each row includes the SKU's previous and next count dates.
    """
    count_dates = stock_lines.select(*SKU_DATE_KEY, F.col("date").alias("count_date"))
    deliveries = supply_lines.select(*SKU_DATE_KEY, "supply")
    daily_df = (
        count_dates.unionByName(deliveries, allowMissingColumns=True)
        .groupBy(*SKU_DATE_KEY)
        .agg(F.max("count_date").alias("count_date"), F.sum("supply").alias("supply"))
    )
    # A growing frame in descending order takes linear time; a shrinking frame would be quadratic.
    reverse_window = (
        Window.partitionBy("sku_id")
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nearest_count_dates = {
        "prev_count_date": F.max("count_date").over(sku_cumulative_window()),
        "next_count_date": F.min("count_date").over(reverse_window),
    }
    unmatched_df = daily_df.withColumns(nearest_count_dates).filter(
        F.col("count_date").isNull()
    )
    return unmatched_df.select("date", "sku_id", "supply", *nearest_count_dates)


def stock_balance_check(ledger: DataFrame) -> DataFrame:
    """Reconcile each SKU: opening stock + supplied - sales + unexplained gain = closing stock.

    A gain is a stock increase that deliveries do not explain. The ledger masks it by reporting
    zero sales for that day.
    """
    has_prev_stock = F.col("prev_stock").isNotNull()
    gain = clip_at_zero(
        -stock_outflow(F.col("prev_stock"), F.col("stock"), F.col("supply"))
    )
    return ledger.groupBy("sku_id").agg(
        F.min_by("stock", "date").alias("opening_stock"),
        F.sum(F.when(has_prev_stock, F.col("supply")).otherwise(0.0)).alias("supplied"),
        F.sum("sales").alias("sales"),
        F.sum(gain).alias("unexplained_gain"),
        F.count_if(gain > 0).alias("gain_rows"),
        F.max_by("stock", "date").alias("closing_stock"),
    )


def reconcile_sales(ledger: DataFrame, recorded_sales: DataFrame) -> DataFrame:
    """Compare inferred sales with daily point-of-sale records over each SKU's ledger date range."""
    ledger_totals = ledger.groupBy("sku_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("sales").alias("inferred_sales"),
    )
    in_date_range = (F.col("date") > F.col("first_date")) & (
        F.col("date") <= F.col("last_date")
    )
    found_in = (
        F.when(F.count("date") == 0, "ledger")
        .when(F.count("first_date") == 0, "records")
        .otherwise("both")
    )
    return (
        ledger_totals.join(recorded_sales, "sku_id", "full")
        .groupBy("sku_id")
        .agg(
            found_in.alias("found_in"),
            F.zeroifnull(F.max("inferred_sales")).alias("inferred_sales"),
            F.sum(F.when(in_date_range, F.col("sales")).otherwise(0.0)).alias(
                "recorded_sales"
            ),
            F.sum(F.when(in_date_range, 0.0).otherwise(F.zeroifnull("sales"))).alias(
                "outside_sales"
            ),
        )
        .withColumn("difference", F.col("inferred_sales") - F.col("recorded_sales"))
    )

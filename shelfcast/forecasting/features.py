"""Model features derived from the ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.common.storage import materialize
from shelfcast.functions.dates import week_start
from shelfcast.operators.cleaning import SKU_DATE_KEY
from shelfcast.operators.ledger import sku_date_window
from shelfcast.session import NARROW_ROW_DEFAULTS, temporary_settings

LAG_FEATURES = ("lag_1", "lag_2")
CALENDAR_FEATURES = (*LAG_FEATURES, "prev_stock", "supply")
MODEL_INPUT_COLUMNS = [*SKU_DATE_KEY, *LAG_FEATURES, "sales"]

# Cap rows per file to keep scoring parallel: feature rows compress to a few bytes, and a file with
# one row group is scored by a single task.
ROWS_PER_WEEKLY_FILE = 100_000


def with_lags(ledger: DataFrame) -> DataFrame:
    """Add lagged sales from each SKU's two previous rows, regardless of date gaps."""
    return ledger.withColumns(
        {
            name: F.lag("sales", offset).over(sku_date_window())
            for offset, name in enumerate(LAG_FEATURES, 1)
        }
    )


def drop_missing_lags(lagged_df: DataFrame) -> DataFrame:
    """Drop rows with a null lag, i.e. the first two rows of each SKU."""
    return lagged_df.dropna(subset=list(LAG_FEATURES))


def build_lag_features(ledger: DataFrame) -> DataFrame:
    """Add the two lag features and keep only the ledger rows that have both."""
    return drop_missing_lags(with_lags(ledger))


def materialize_features(ledger: DataFrame) -> DataFrame:
    """Materialize the key, lags and sales from `build_lag_features` for reuse during training."""
    with temporary_settings(ledger.sparkSession, NARROW_ROW_DEFAULTS):
        return materialize(
            build_lag_features(ledger).select(*MODEL_INPUT_COLUMNS), "features"
        )


def materialize_lagged_ledger(ledger: DataFrame) -> DataFrame:
    """Materialize the `with_lags` columns needed for training and recommendations."""
    lagged_df = with_lags(ledger).select(*MODEL_INPUT_COLUMNS, "product", "stock")
    with temporary_settings(ledger.sparkSession, NARROW_ROW_DEFAULTS):
        return materialize(lagged_df, "ledger")


def materialize_by_week(features: DataFrame) -> DataFrame:
    """Materialize the model inputs partitioned by ``week_start`` to allow partition pruning."""
    weekly_df = features.select(
        *MODEL_INPUT_COLUMNS, week_start(F.col("date")).alias("week_start")
    )
    with temporary_settings(features.sparkSession, NARROW_ROW_DEFAULTS):
        return materialize(
            weekly_df, "weekly-features", ["week_start"], ROWS_PER_WEEKLY_FILE
        )


def get_latest_lags(lagged_df: DataFrame) -> DataFrame:
    """Build next-day model inputs from `with_lags` output for each SKU with at least two rows."""
    grouped_by_sku = lagged_df.filter(F.col("lag_1").isNotNull()).groupBy("sku_id")
    return grouped_by_sku.agg(
        F.max("date").alias("last_date"),
        F.max_by("stock", "date").alias("stock"),
        F.max_by("sales", "date").alias("lag_1"),
        F.max_by("lag_1", "date").alias("lag_2"),
    )


def calendar_demand_features(ledger: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Return ledger days with recorded sales for that day and the two previous calendar days.

    Each SKU's first two calendar days are excluded. Sales default to 0 on days without records.
    """
    combined_df = ledger.select(*SKU_DATE_KEY, "prev_stock", "supply").unionByName(
        sales_df.select(*SKU_DATE_KEY, F.col("sales").alias("recorded")),
        allowMissingColumns=True,
    )
    # A single window pass over the union avoids a separate join for each of the three days.
    day_window = Window.partitionBy("sku_id").orderBy("day")
    sales_exprs = {
        name: F.zeroifnull(
            F.sum("recorded").over(day_window.rangeBetween(-offset, -offset))
        )
        for offset, name in enumerate(("sales", *LAG_FEATURES))
    }
    is_ledger_row = F.col("supply").isNotNull()
    first_ledger_day = F.min(F.when(is_ledger_row, F.col("day"))).over(day_window)
    return (
        combined_df.withColumn("day", F.unix_date("date"))
        .withColumns({**sales_exprs, "days_known": F.col("day") - first_ledger_day})
        .filter(is_ledger_row & (F.col("days_known") >= len(LAG_FEATURES)))
        .select(*SKU_DATE_KEY, *CALENDAR_FEATURES, "sales")
    )

"""Per-SKU exponential smoothing, as an alternative to the global demand model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALPHAS = [tenths / 10 for tenths in range(1, 10)]

# MAE values within this tolerance are treated as equal.
_ERROR_TOLERANCE = 1e-9


def fit_exponential_smoothing(ledger_df: DataFrame) -> DataFrame:
    """Return the best alpha, its MAE and the final level per SKU. Ties use the smallest alpha.

    Each SKU's first row is excluded because its sales are 0 by definition; at least two more rows
    are required. The recurrence runs in the JVM over a series with at most one value per day.
    """
    sales_by_date = F.sort_array(F.collect_list(F.struct("date", "sales")))["sales"]
    series_df = (
        ledger_df.filter(F.col("prev_stock").isNotNull())
        .groupBy("sku_id")
        .agg(F.count("*").alias("row_count"), sales_by_date.alias("series"))
        .filter(F.col("row_count") >= 2)
    )
    fits = F.array(*[_smooth_series(F.col("series"), alpha) for alpha in ALPHAS])
    min_mae = F.array_min(F.col("fits.mae"))
    best_fit = F.filter("fits", lambda fit: fit["mae"] - min_mae <= _ERROR_TOLERANCE)[0]
    mae = F.col("best.mae")
    fitted_df = series_df.withColumn("fits", fits).withColumn("best", best_fit)
    return fitted_df.select(
        "sku_id",
        "row_count",
        "best.alpha",
        F.when(mae < _ERROR_TOLERANCE, 0.0).otherwise(mae).alias("mae"),
        F.col("best.level").alias("predicted_sales"),
    )


def _smooth_series(series: Column, alpha: float) -> Column:
    """Apply exponential smoothing and return a struct of ``alpha``, ``mae`` and ``level``."""
    num_steps = F.size(series) - 1

    def update_state(state: Column, sales: Column) -> Column:
        return F.struct(
            (alpha * sales + (1 - alpha) * state["level"]).alias("level"),
            (state["error"] + F.abs(sales - state["level"])).alias("error"),
        )

    def finish(state: Column) -> Column:
        mae = (state["error"] / num_steps).alias("mae")
        return F.struct(F.lit(alpha).alias("alpha"), mae, state["level"].alias("level"))

    initial_state = F.struct(series[0].alias("level"), F.lit(0.0).alias("error"))
    return F.aggregate(
        F.slice(series, 2, num_steps), initial_state, update_state, finish
    )

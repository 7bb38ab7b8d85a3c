"""Gap filling for per-key time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.common.fence import with_optimizer_barrier


def forward_fill(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Forward-fill each row across the dates in ``df`` until the next row with the same keys.

    Adds ``as_of_date`` and ``day_number``, its 1-based index among those dates. Rows must be unique
    by ``keys`` and ``date_col``. Each output row is generated once, without a range join.
    """
    df = with_optimizer_barrier(df, *[name for name in df.columns if name not in keys])
    # Four-digit years limit the calendar to under 3.7 million rows, regardless of input size.
    indexed_dates = F.posexplode(F.array_sort(F.collect_set(date_col))).alias(
        "day_index", "as_of_date"
    )
    calendar_df = F.broadcast(df.select(date_col).distinct().select(indexed_dates))
    indexed_df = df.join(calendar_df.toDF("own_index", date_col), date_col)

    next_index = F.lead("own_index").over(Window.partitionBy(*keys).orderBy(date_col))
    num_days = calendar_df.select(F.count("*").cast("int")).scalar()
    return (
        indexed_df.withColumn("last_index", F.coalesce(next_index, num_days) - 1)
        .withColumn("day_index", F.explode(F.sequence("own_index", "last_index")))
        .join(calendar_df, "day_index")
        .select(*df.columns, "as_of_date", (F.col("day_index") + 1).alias("day_number"))
    )

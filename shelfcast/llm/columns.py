"""Helpers for adding columns to arbitrary DataFrames without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name."""
    name = unique_column_name(df, "_record")
    struct_df = df.withColumn(name, struct_col)
    return (
        struct_df.drop(*struct_df.schema[name].dataType.names)
        .select("*", f"{name}.*")
        .drop(name)
    )


def nest_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add temporary columns without name collisions."""
    aliased_cols = [column.alias(name) for name, column in temp_cols.items()]
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unnest_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo `nest_row` and append ``result_cols``, replacing original columns of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*[F.col("row")[name].alias(name) for name in names], *result_cols)


def text_or_empty(col_name: str) -> Column:
    """Sanitize text for Python, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(col_name), F.lit(""))


def bytes_or_empty(col_name: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(col_name, F.lit("")).cast("binary")

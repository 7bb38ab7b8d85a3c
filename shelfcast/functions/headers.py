"""Header validation for the sheets in each landing folder."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.cells import PADDING

STOCKS = "stocks"
SUPPLIES = "supplies"

# Required headers per folder. Sheets missing any of them are skipped.
REQUIRED_HEADERS = {
    STOCKS: ("sku_id", "product", "qty"),
    SUPPLIES: ("sku_id", "count"),
}


def is_landing_folder(folder: Column) -> Column:
    """Return whether this folder is ingested. Subfolders, such as archives, are excluded."""
    return folder.isin(*REQUIRED_HEADERS)


def normalize_headers(header_cells: Column) -> Column:
    """Trim and lowercase header names for comparison."""
    names = F.transform(
        header_cells, lambda cell: F.lower(F.btrim(cell, F.lit(PADDING)))
    )
    return F.coalesce(names, F.array().cast("array<string>"))


def missing_columns(folder: Column, names: Column) -> Column:
    """Return the missing required headers, sorted and comma-separated, or null if there are none.

    ``names`` is the output of `normalize_headers`.
    """
    required = F.create_map(
        *[
            F.lit(item)
            for key, headers in REQUIRED_HEADERS.items()
            for item in (key, sorted(headers))
        ]
    )
    return F.nullif(
        F.array_join(F.array_except(required[folder], names), ","), F.lit("")
    )

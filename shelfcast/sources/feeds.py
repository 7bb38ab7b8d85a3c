"""Parquet input feeds in a data directory and their schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.common.storage import Folder

MAX_BYTES_PER_BATCH = 4 << 30


@dataclass(frozen=True)
class Feed:
    """An input table stored in a data directory as a file or folder named ``<name>.parquet``."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all currently available rows as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream rows as files arrive, processing any backlog in size-limited micro-batches."""
        basename = f"{self.name}.parquet"
        if basename not in Folder(spark, data_dir).names():
            raise FileNotFoundError(f"the feed {self.path(data_dir)} does not exist")
        reader = spark.readStream.schema(self.schema)
        # Spark requires a literal streaming path to be a directory; a glob can also match a file.
        glob_pattern = f"{data_dir}/{{{basename}}}"
        return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(
            glob_pattern
        )


# Lines from the stock count and delivery sheets, with raw cell values.
STOCK_ROWS = Feed(
    "stock_rows",
    "file_name string, row_idx bigint, sku_id string, product string, qty string, "
    "arrived_at timestamp_ntz",
)
SUPPLY_ROWS = Feed(
    "supply_rows",
    "file_name string, row_idx bigint, sku_id string, supply_count string, "
    "arrived_at timestamp_ntz",
)
# The header row of each stock count and delivery sheet.
SHEET_HEADERS = Feed(
    "sheet_headers",
    "file_name string, folder string, headers array<string>, arrived_at timestamp_ntz",
)
# Raw binary files from the drop folders.
WORKBOOK_FILES = Feed(
    "workbook_files",
    "file_name string, folder string, file_bytes binary, arrived_at timestamp_ntz",
)
# Point-of-sale records from the tills. May contain duplicates.
TILL_RECORDS = Feed(
    "till_records",
    "record_id bigint, sku_id string, sale_date string, units_sold double, "
    "arrived_at timestamp_ntz",
)

"""Edge-case rows for every input feed. All data, including malformed text, is synthetic."""

import datetime
import itertools
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ARRIVALS = [
    datetime.datetime(2024, 1, 2, 23, 59, 59),
    datetime.datetime(2024, 3, 31, 2, 30),
]

_FILE_NAMES = [
    "ВеЧеР 05.01.2024.xlsx",
    "вечер 05.01.2024 \N{PACKAGE}.xlsx",
    "вечер 05.01.2024 \N{FULLWIDTH LATIN SMALL LETTER A}.xlsx",
    "вечер-утро 106.01.20245.xlsx",
    "09.01.2024 10.01.2024.xlsx",
    "29.02.2024",
    "утро 03.03.2024.xlsx",
    "вечер 17.05.1024.xlsx",
    "31.02.2024 01.03.2024.xlsx",
    "01.01.0000.xlsx",
    "",
]
_SKUS = [
    "odd",
    "ODD",
    " odd\xa0",
    "\x1codd\n",
    "0",
    "00",
    "\N{PACKAGE}",
    "nan",
    "000000",
    "\t",
    None,
]
_PRODUCTS = [
    None,
    "",
    " ",
    "nan",
    'a,"b"\\',
    "two\r\nlines",
    "Тара оборотная",
    "x" * 5000,
]
_QUANTITIES = [
    None,
    "",
    "-0",
    "+5",
    ".5",
    "5.",
    "1E3",
    "1e999",
    "-7",
    "1,5",
    "7d",
    "NaN",
    " 12\xa0",
]
_HEADERS = [
    None,
    [],
    [None],
    ["\xa0SKU_ID ", "Product", "qty", "qty", "count"],
    ["sku id", "product", "\N{ZERO WIDTH SPACE}qty"],
]
_SALE_DATES = [
    "2024-01-05",
    "2024-01-06",
    "2024-02-29",
    "2024-02-30",
    "2024-1-5",
    "2024-01-05\n",
    None,
]
_UNITS = [1.0, -3.5, 0.0, float("nan"), float("inf"), float("-inf"), None, 2.25]


def write_sample_with_edge_cases(sample_dir: Path, output_dir: Path) -> None:
    """Copy the sample feeds to ``output_dir`` with the edge-case rows appended."""
    for name, rows in _build_edge_case_rows().items():
        feed = pq.read_table(sample_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(feed.schema.names, row)) for row in rows], feed.schema
        )
        pq.write_table(
            pa.concat_tables([feed, edge_cases]), output_dir / f"{name}.parquet"
        )


def _build_edge_case_rows() -> dict[str, list[tuple]]:
    # The list lengths are coprime, so cycling through them together yields varied combinations.
    skus, products, quantities, headers, dates, units, arrivals = map(
        itertools.cycle,
        (_SKUS, _PRODUCTS, _QUANTITIES, _HEADERS, _SALE_DATES, _UNITS, _ARRIVALS),
    )
    files = [(name, next(arrivals)) for name in _FILE_NAMES]
    till_records = [
        (-key, next(skus), next(dates), next(units), next(arrivals))
        for key in range(1, 300)
    ]
    return {
        "stock_rows": [
            (name, row_idx, next(skus), next(products), next(quantities), arrived_at)
            for name, arrived_at in files
            for row_idx in range(2, 40)
        ],
        "supply_rows": [
            (name, row_idx, next(skus), next(quantities), arrived_at)
            for name, arrived_at in [
                *files,
                ("07.01.2024", _ARRIVALS[0]),
                ("30.03.2024", _ARRIVALS[1]),
            ]
            for row_idx in range(2, 20)
        ],
        "sheet_headers": [
            (name, folder, next(headers), arrived_at)
            for name, arrived_at in files[1:]
            for folder in ("stocks", "supplies", "Stocks")
        ],
        "till_records": till_records + till_records[::3],
        "workbook_files": [
            ("_empty 05.01.2024.xlsx", "stocks", b"", _ARRIVALS[0]),
            ("elsewhere 05.01.2024.xlsx", "../stocks", b"", _ARRIVALS[1]),
        ],
    }

"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import datetime
import logging
import sys
from argparse import Namespace
from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from shelfcast.forecasting import features
from shelfcast.functions.headers import STOCKS, SUPPLIES
from shelfcast.operators.reports import preview_recommendations
from shelfcast.plans import (
    analysis,
    daily,
    incremental,
    ingest,
    orders,
    promotion,
    scoring,
)
from shelfcast.queries import catalog
from shelfcast.queries.ledger import sales_ledger
from shelfcast.session import build_session
from shelfcast.settings import DEFAULT_MODEL, HORIZON_DAYS, ModelSettings
from shelfcast.sources import workbooks
from shelfcast.sources.feeds import (
    STOCK_ROWS,
    SUPPLY_ROWS,
    TILL_RECORDS,
    WORKBOOK_FILES,
)
from shelfcast.sources.versioned import compact_all
from shelfcast.streaming import feeds, ledger
from shelfcast.streaming.live_table import LiveTable

# Maps each live table to its builder function and input feeds.
_STREAMS = {
    "clean-stocks": (feeds.live_clean_stocks, [STOCK_ROWS]),
    "daily-supplies": (feeds.live_daily_supplies, [SUPPLY_ROWS]),
    "snapshots": (feeds.live_main_snapshots, [STOCK_ROWS]),
    "arrivals": (feeds.live_arrival_monitor, [STOCK_ROWS]),
    "trailing-sales": (feeds.live_trailing_sales, [TILL_RECORDS]),
    "ledger": (ledger.live_sales_ledger, [STOCK_ROWS, SUPPLY_ROWS]),
    "recommendations": (ledger.live_recommendations, [STOCK_ROWS, SUPPLY_ROWS]),
}


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Turn the workbook folders into five CSV outputs that end in the orders to place."""
    result = daily.run_daily_job(
        spark,
        args.stocks,
        args.supplies,
        args.output,
        args.horizon_days,
        _build_model_settings(args),
    )
    preview_recommendations(result.outputs[daily.RECOMMENDATIONS]).show()


def _run_daily_from_feeds(spark: SparkSession, args: Namespace) -> None:
    """Write the same five outputs from the feeds of lines, or from the feed of workbooks."""
    if args.workbooks:
        ingested = ingest.load_files(
            WORKBOOK_FILES.read(spark, args.data_dir), args.output
        )
        input_dfs = workbooks.stock_rows(ingested), workbooks.supply_rows(ingested)
    else:
        input_dfs = STOCK_ROWS.read(spark, args.data_dir), SUPPLY_ROWS.read(
            spark, args.data_dir
        )
    settings = _build_model_settings(args)
    result = daily.run_daily_job_on_tables(
        *input_dfs, args.output, args.horizon_days, settings
    )
    preview_recommendations(result.outputs[daily.RECOMMENDATIONS]).show()


def _run_analyse(spark: SparkSession, args: Namespace) -> None:
    """Write the analysts' reports and the last date's orders from a saved ledger."""
    outputs = analysis.run_analysis_job(
        spark,
        args.ledger_csv,
        args.output,
        args.horizon_days,
        _build_model_settings(args),
    )
    print(*[f"{args.output}/{name}" for name in outputs], sep="\n")


def _run_ledger(spark: SparkSession, args: Namespace) -> None:
    """Turn the workbook folders into a Parquet ledger, without training a model."""
    ingest.run_ledger_job(spark, args.stocks, args.supplies, args.output)


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a folder of new, late or corrected lines into a stored ledger."""
    lines_df = incremental.kept_lines(
        STOCK_ROWS.read(spark, args.data_dir), SUPPLY_ROWS.read(spark, args.data_dir)
    )
    stored_ledger = incremental.IncrementalLedger(spark, args.table)
    stored_ledger.merge(lines_df)
    if args.compact:
        print(*compact_all(stored_ledger.tables), sep="\n")


def _run_withdraw(spark: SparkSession, args: Namespace) -> None:
    """Take wrongly loaded files back out of a stored ledger."""
    folders, _, names = zip(*[file.partition("/") for file in args.files])
    if not set(folders) <= {STOCKS, SUPPLIES}:
        raise ValueError(f"name each file as {STOCKS}/NAME or {SUPPLIES}/NAME")
    files_df = spark.createDataFrame(pa.table({"folder": folders, "file_name": names}))
    incremental.withdraw_from_ledger(files_df, args.table).groupBy(
        "change"
    ).count().show()


def _run_orders(spark: SparkSession, args: Namespace) -> None:
    """Bring the table of open orders up to date."""
    actions_df = orders.sync_open_orders(
        sales_ledger(spark, args.data_dir), args.table, args.horizon_days
    )
    actions_df.groupBy("action").count().show()
    if args.compact:
        print(*orders.get_open_orders_table(spark, args.table).compact(), sep="\n")


def _history(spark: SparkSession, args: Namespace) -> None:
    """Store the order list of every past date, or redo one date."""
    orders.store_history(
        sales_ledger(spark, args.data_dir), args.table, args.date, args.horizon_days
    )


def _run_simulate(spark: SparkSession, args: Namespace) -> None:
    """Store what stock and stock-outs would have been had every order been placed."""
    orders.run_policy_simulation(
        sales_ledger(spark, args.data_dir), args.output, args.horizon_days
    )


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Train the demand model and save it."""
    features_df = features.materialize_features(sales_ledger(spark, args.data_dir))
    scoring.run_training_job(features_df, args.model, _build_model_settings(args))


def _run_score(spark: SparkSession, args: Namespace) -> None:
    """Forecast every SKU's next day with a saved model."""
    lagged_df = features.with_lags(sales_ledger(spark, args.data_dir))
    scoring.run_scoring_job(lagged_df, args.model, args.output)


def _run_promote(spark: SparkSession, args: Namespace) -> None:
    """Check the serving model on the new weeks; retrain and promote if it got worse."""
    features_df = features.build_lag_features(sales_ledger(spark, args.data_dir))
    promotion.run_promotion_job(features_df, args.registry, _build_model_settings(args))


def _run_watch(spark: SparkSession, args: Namespace) -> None:
    """Append the lines of each new workbook to a raw table."""
    folders = {STOCKS: args.stocks, SUPPLIES: args.supplies}
    _run_live_table(feeds.live_workbook_intake(spark, folders, args.table), args)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current as files land in the feeds."""
    job, inputs = _STREAMS[args.live_table]
    _run_live_table(
        job(*[feed.stream(spark, args.data_dir) for feed in inputs], args.table), args
    )


def _run_stream_forecasts(spark: SparkSession, args: Namespace) -> None:
    """Keep a saved model's next-day forecasts current as files land in the feeds."""
    streams = [feed.stream(spark, args.data_dir) for feed in (STOCK_ROWS, SUPPLY_ROWS)]
    _run_live_table(
        ledger.live_next_day_forecast(*streams, args.table, args.model), args
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and show its first rows or save all of them."""
    result_df = catalog()[args.name].run(spark, args.data_dir)
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        result_df.show()


_OPTIONS = {
    "name": {
        "choices": catalog(),
        "metavar": "NAME",
        "help": "see the command 'queries'",
    },
    "live_table": {"choices": _STREAMS},
    "files": {
        "nargs": "+",
        "metavar": "FOLDER/NAME",
        "help": "such as stocks/01.02.2024.xlsx",
    },
    "--workbooks": {"action": "store_true", "help": "decode the feed workbook_files"},
    "--stocks": {"required": True, "help": "folder of stock count workbooks"},
    "--supplies": {"required": True, "help": "folder of delivery workbooks"},
    "--data-dir": {"required": True, "help": "folder of the Parquet feeds"},
    "--ledger-csv": {
        "required": True,
        "help": f"the daily job's output {daily.LEDGER}",
    },
    "--output": {"required": True, "help": "folder in which the outputs are replaced"},
    "--table": {"required": True, "help": "folder of the table to maintain"},
    "--model": {"required": True, "help": "folder of the saved model"},
    "--registry": {"required": True, "help": "folder of the model registry"},
    "--save-to": {"help": "new folder for the result, as Parquet"},
    "--date": {
        "type": datetime.date.fromisoformat,
        "help": "the one date to redo, as yyyy-mm-dd",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes'; else catch up once"
    },
    "--compact": {
        "action": "store_true",
        "help": "then fold the versions; list what can go",
    },
    "--horizon-days": {
        "type": int,
        "default": HORIZON_DAYS,
        "help": "days an order should cover",
    },
    "--trees": {"type": int, "default": DEFAULT_MODEL.trees},
    "--max-depth": {"type": int, "default": DEFAULT_MODEL.max_depth},
    "--seed": {"type": int, "default": DEFAULT_MODEL.seed},
    "--test-share": {"type": float, "default": DEFAULT_MODEL.test_share},
}
_STREAM_OPTIONS = ["--table", "--every", "--compact"]
_MODEL_OPTIONS = ["--trees", "--max-depth", "--seed", "--test-share"]

_COMMANDS = {
    "daily": (
        _run_daily,
        ["--stocks", "--supplies", "--output", "--horizon-days", *_MODEL_OPTIONS],
    ),
    "daily-from-feeds": (
        _run_daily_from_feeds,
        ["--data-dir", "--workbooks", "--output", "--horizon-days", *_MODEL_OPTIONS],
    ),
    "analyse": (
        _run_analyse,
        ["--ledger-csv", "--output", "--horizon-days", *_MODEL_OPTIONS],
    ),
    "ledger": (_run_ledger, ["--stocks", "--supplies", "--output"]),
    "merge": (_run_merge, ["--data-dir", "--table", "--compact"]),
    "withdraw": (_run_withdraw, ["files", "--table"]),
    "orders": (_run_orders, ["--data-dir", "--table", "--horizon-days", "--compact"]),
    "history": (_history, ["--data-dir", "--table", "--date", "--horizon-days"]),
    "simulate": (_run_simulate, ["--data-dir", "--output", "--horizon-days"]),
    "train": (_run_train, ["--data-dir", "--model", *_MODEL_OPTIONS]),
    "score": (_run_score, ["--data-dir", "--model", "--output"]),
    "promote": (_run_promote, ["--data-dir", "--registry", *_MODEL_OPTIONS]),
    "watch": (_run_watch, ["--stocks", "--supplies", "--table", "--every"]),
    "stream": (_run_stream, ["live_table", "--data-dir", *_STREAM_OPTIONS]),
    "stream-forecasts": (
        _run_stream_forecasts,
        ["--data-dir", "--model", *_STREAM_OPTIONS],
    ),
    "query": (_run_query, ["name", "--data-dir", "--save-to"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        print(
            *[f"{name:32}{query.purpose}" for name, query in catalog().items()],
            sep="\n",
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        args.run(build_session(args.local_cores), args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"shelfcast: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfcast", description="Inventory replenishment on Spark."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run here; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, compact=False)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _build_model_settings(args: Namespace) -> ModelSettings:
    return ModelSettings(args.trees, args.seed, args.test_share, args.max_depth)


def _run_live_table(table: LiveTable, args: Namespace) -> None:
    if args.every:
        table.start(args.every).awaitTermination()
    else:
        table.catch_up()
    if args.compact:
        print(*table.compact(), sep="\n")

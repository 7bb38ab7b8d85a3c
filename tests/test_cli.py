"""CLI tests, run on the shared SparkSession."""

import pytest

from shelfcast.cli import main
from shelfcast.plans.orders import get_open_orders_table
from shelfcast.queries.ledger import DAILY_SUPPLIES_SQL, SALES_LEDGER_SQL
from tests.support import DropFolders, assert_same_table, run_sql

pytestmark = pytest.mark.usefixtures("spark")


def run(command, *args, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([command, *args, *flags])


def test_queries_command_lists_descriptions(capsys):
    assert run("queries") == 0
    assert "What to order today" in capsys.readouterr().out


def test_query_command_writes_parquet(spark, data_dir, tmp_path):
    assert (
        run("query", "daily_supplies", data_dir=data_dir, save_to=tmp_path / "result")
        == 0
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/result"), run_sql(DAILY_SUPPLIES_SQL, data_dir)
    )


def test_daily_command_prints_order_preview(tmp_path, capsys):
    drop_folders = DropFolders(tmp_path)
    for day_number in range(1, 5):
        drop_folders.add_count(day_number, ["007", "Tea", 20 - 4 * day_number])
    paths = {
        "stocks": drop_folders.stocks,
        "supplies": drop_folders.supplies,
        "output": drop_folders.output,
    }
    assert run("daily", **paths, horizon_days=10, trees=2) == 0
    assert "|increase_order|26.0|" in capsys.readouterr().out.replace(" ", "")


def test_missing_folder_exits_with_error_message(tmp_path, capsys):
    assert (
        run("ledger", stocks=tmp_path / "missing", supplies=tmp_path, output=tmp_path)
        == 1
    )
    assert run("stream", "arrivals", data_dir=tmp_path, table=tmp_path / "live") == 1
    assert capsys.readouterr().err.count("does not exist") == 2


def test_train_then_repeated_score_writes_one_forecast_per_sku(
    spark, data_dir, tmp_path
):
    assert (
        run("train", data_dir=data_dir, model=tmp_path / "model", trees=2, max_depth=2)
        == 0
    )
    for _ in range(2):
        assert (
            run("score", data_dir=data_dir, model=tmp_path / "model", output=tmp_path)
            == 0
        )
    skus = [row.sku_id for row in spark.read.parquet(f"{tmp_path}/forecasts").collect()]
    assert len(skus) == len(set(skus)) > 0


def test_open_orders_match_last_day_of_history(spark, data_dir, tmp_path):
    options = {"data_dir": data_dir, "horizon_days": 14}
    assert run("orders", "--compact", table=tmp_path / "orders", **options) == 0
    assert run("history", table=tmp_path / "history", date="2024-03-03", **options) == 0
    last_day_df = spark.read.parquet(f"{tmp_path}/history").filter(
        "recommended_order > 0"
    )
    open_orders_df = (
        get_open_orders_table(spark, f"{tmp_path}/orders").read().drop("product")
    )
    assert_same_table(last_day_df.select(*open_orders_df.columns), open_orders_df)

"""Tests for the physical plan properties that keep the core queries scalable."""

import re

import pytest

from shelfcast.queries import catalog

QUERIES = catalog()


def get_executed_plan(df):
    """Run ``df`` and return its executed operators, one per line, excluding AQE initial plans."""
    df.toArrow()
    lines, skip_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().split("\n"):
        tree_prefix = re.match(r"[ :]*[+:]- ", line)
        if not tree_prefix or (skip_depth and tree_prefix.end() > skip_depth):
            continue
        skip_depth = tree_prefix.end() if "== Initial Plan ==" in line else None
        lines.append(line[tree_prefix.end() :])
    return "\n".join(lines)


@pytest.mark.parametrize(
    "name",
    [
        "sales_ledger",
        "baseline_recommendations",
        "risk_recommendations",
        "sku_order_list",
        "gap_aware_ledger",
        "stock_balance_check",
        "daily_inventory_health",
        "order_cover_backtest",
    ],
)
def test_ledger_is_built_once_without_extra_shuffles(
    spark, data_dir, many_partitions, name
):
    plan = get_executed_plan(QUERIES[name].run(spark, data_dir))
    # Three shuffles: stock lines by SKU, the delivery aggregation, and its totals by SKU.
    assert (
        len(re.findall(r"^Exchange hashpartitioning\(sku_id", plan, re.MULTILINE)) == 3
    )
    assert plan.count("FileScan") == 2
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|arrived_at", plan)


def test_partial_aggregation_precedes_each_shuffle(spark, data_dir):
    plan = get_executed_plan(QUERIES["main_snapshots"].run(spark, data_dir))
    exchange_children = re.findall(r"^Exchange .*\n(.*)", plan, re.MULTILINE)
    assert len(exchange_children) == 2
    assert all(
        re.search("partial_|Partial", operator) for operator in exchange_children
    )


def test_latest_date_filter_is_applied_before_first_shuffle(spark, data_dir):
    plan = get_executed_plan(QUERIES["latest_date_stock"].run(spark, data_dir))
    (date_filter,) = re.finditer(r"Filter .*date#\d+ = Subquery", plan)
    assert plan.rindex("Exchange hashpartitioning(sku_id") < date_filter.start()
    assert re.search(r"FileScan parquet \[file_name#\d+,sku_id#\d+\]", plan)

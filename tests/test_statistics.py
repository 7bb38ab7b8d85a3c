"""Tests for distributed running totals, statistics and sketches against brute-force results."""

import numpy as np
import pytest

from shelfcast.common.ranking import with_running_totals
from shelfcast.forecasting.drift import weekly_drift
from shelfcast.operators import statistics
from shelfcast.operators.sketches import (
    build_daily_sketches,
    find_frequent_skus,
    estimate_weekly_sku_counts,
)
from shelfcast.queries import intake, ledger, sketches
from tests.support import day, make_ledger, collect_sorted_rows, run_sql, table


def test_running_totals_accumulate_across_range_partitions(spark, many_partitions):
    rows = [
        (group, key, key % 7)
        for group, size in (("a", 400), ("b", 3))
        for key in range(size)
    ]
    result = with_running_totals(
        table(spark, "g string, k int, n long", rows), ["g"], "k", ["n"]
    )
    expected = [
        (
            group,
            key,
            sum(n for g, k, n in rows if g == group and k <= key),
            sum(n for g, _, n in rows if g == group),
        )
        for group, key, _ in rows
    ]
    assert collect_sorted_rows(result, "g", "k", "running_n", "total_n") == expected


def test_statistics_match_numpy(spark, many_partitions):
    rng = np.random.default_rng(1)
    samples = {
        "four": [1, 2, 3, 4],
        "far from zero": 1e6 + rng.normal(size=501),
        "mostly zero": [0] * 300 + list(rng.integers(-5, 50, 202)),
    }
    rows = [
        (name, float(value)) for name, values in samples.items() for value in values
    ]
    rows += [("single", 7), ("four", None)]
    summary = statistics.describe(
        table(spark, "name string, x double", rows), "name", "x"
    )
    result = {name: stats for name, *stats in summary.collect()}

    assert result.pop("single") == [1, 7, None, 7, 7, 7, 7, 7]
    for name, values in samples.items():
        percentiles = np.percentile(values, [0, 25, 50, 75, 100])
        expected = [len(values), np.mean(values), np.std(values, ddof=1), *percentiles]
        assert result[name] == pytest.approx(expected, rel=1e-9)


def test_describe_returns_all_measures_for_empty_ledger(spark):
    summary = statistics.describe_measures(make_ledger(spark, []))
    assert collect_sorted_rows(summary) == [
        (name, 0, *[None] * 7) for name in ("sales", "stock", "supply")
    ]


@pytest.mark.parametrize("weeks", [[], [3], [-500, *range(9), 12, 13]])
def test_drift_is_exact_for_high_cardinality_values(spark, many_partitions, weeks):
    rng = np.random.default_rng(4)
    samples = [rng.normal(week % 3, 1, (20 + week % 7, 3)).round(3) for week in weeks]
    samples = [np.c_[sample[:, :2], sample[:, 2].round()] for sample in samples]
    rows = [
        (day(7 * w + 2), *row)
        for w, sample in zip(weeks, samples)
        for row in sample.tolist()
    ]

    expected = []
    for index, week in list(enumerate(weeks))[1:]:
        for column, measure in enumerate(["sales", "stock", "supply"]):
            current, past = (
                samples[index][:, column],
                np.concatenate(samples[:index])[:, column],
            )
            ks_distance = max(
                abs((current <= x).mean() - (past <= x).mean())
                for x in [*current, *past]
            )
            stats = [
                pytest.approx(stat)
                for stat in (current.mean(), past.mean(), ks_distance)
            ]
            expected.append(
                (day(7 * week + 1), measure, len(current), len(past), *stats)
            )
    features = table(
        spark, "date date, sales double, stock double, supply double", rows
    )
    assert collect_sorted_rows(weekly_drift(features)) == expected


def test_weekly_estimates_are_close_to_exact_counts(spark, data_dir):
    exact = run_sql(
        f"""
        SELECT coalesce(strftime(week, '%Y-%m-%d'), 'all') AS period, count(*) AS lines,
               count(DISTINCT sku_id) AS skus, count(DISTINCT product) AS products
        FROM (SELECT *, date_trunc('week', date) AS week FROM ({ledger.KEPT_STOCK_LINES_SQL}))
        GROUP BY ROLLUP (week) ORDER BY period
        """,
        data_dir,
    )
    assert collect_sorted_rows(sketches.approx_weekly_sku_counts(spark, data_dir)) == [
        (
            period,
            line_count,
            *[pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts],
        )
        for period, line_count, *distinct_counts in map(dict.values, exact.to_pylist())
    ]


def test_daily_sketches_stay_small_and_count_empty_product_name(spark):
    lines = spark.range(200_000).selectExpr(
        "date'2024-01-01' date", "string(id) sku_id", "'' product"
    )
    daily_sketches = build_daily_sketches(lines)
    assert len(daily_sketches.first().skus) < 20_000
    overall = estimate_weekly_sku_counts(daily_sketches).where("period = 'all'")
    assert collect_sorted_rows(overall) == [
        ("all", 200_000, pytest.approx(200_000, rel=0.05), 1)
    ]


def test_approx_quartiles_are_within_rank_error_bounds(spark, data_dir):
    exact = run_sql(ledger.SALES_LEDGER_SQL, data_dir)
    quartiles = collect_sorted_rows(sketches.approx_measure_quartiles(spark, data_dir))
    assert len(quartiles) == 9
    for measure, percentile, count, value in quartiles:
        values = exact[measure].to_numpy()
        assert count == len(values) and value in values
        assert (values < value).sum() <= (percentile / 100 + 0.005) * count + 1
        assert (values <= value).sum() >= (percentile / 100 - 0.005) * count - 1


def test_finds_frequent_skus_when_cardinality_exceeds_sketch_capacity(spark):
    sku_expr = """CASE WHEN id % 3 = 0 THEN ' crate' WHEN id % 150 IN (1, 2, 4) THEN 'two percent'
                   WHEN id % 150 = 5 THEN 'rare' ELSE string(id) END"""
    lines = spark.range(150_000, numPartitions=4).selectExpr(
        "'stocks' folder", f"{sku_expr} raw_sku"
    )
    assert collect_sorted_rows(find_frequent_skus(lines)) == [
        ("stocks", "crate", pytest.approx(50_000, abs=1_500), 150_000),
        ("stocks", "two percent", pytest.approx(3_000, abs=1_500), 150_000),
    ]


def test_approx_frequent_skus_are_close_to_exact_frequencies(spark, data_dir):
    lines = (
        run_sql(intake.SHEET_LINES_SQL, data_dir).to_pandas().dropna(subset="raw_sku")
    )
    lines = lines.assign(sku_id=lines.raw_sku.str.strip()).query("sku_id != ''")
    shares = lines.groupby("folder").sku_id.value_counts(normalize=True)
    frequent_skus = collect_sorted_rows(sketches.approx_frequent_skus(spark, data_dir))
    assert {row[:2] for row in frequent_skus} >= set(shares[shares >= 0.02].index)
    for folder, sku_id, estimate, total in frequent_skus:
        assert (
            total == (lines.folder == folder).sum() and shares[folder, sku_id] >= 0.01
        )
        assert estimate / total == pytest.approx(shares[folder, sku_id], abs=0.01)

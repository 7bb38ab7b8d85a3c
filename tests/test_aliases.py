"""Tests for SKU alias grouping, checked against a brute-force implementation."""

import random

from shelfcast.operators.aliases import find_sku_alias_groups
from tests.support import collect_sorted_rows, table

PRODUCT_SALES_SCHEMA = "sku_id string, product string, sales double"


def brute_force_groups(rows):
    group_by_sku = {sku: {sku} for sku, _, _ in rows}
    for name in {product for _, product, _ in rows} - {"nan", ""}:
        merged = set().union(
            *[group_by_sku[sku] for sku, product, _ in rows if product == name]
        )
        group_by_sku.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            sku,
            min(group),
            len(group),
            sum(sales for other_sku, _, sales in rows if other_sku in group),
        )
        for sku, group in group_by_sku.items()
    )


def test_groups_match_brute_force_for_chains_shared_names_and_cycles(
    spark, scratch_root
):
    rng = random.Random(3)
    skus = [str(sku) for sku in rng.sample(range(1000), 400)]
    chain_edges = {
        (skus[i + offset], f"link {i}") for i in range(40) for offset in (0, 1)
    }
    star_edges = {(sku, "crate") for sku in skus[100:250]}
    random_edges = {
        (rng.choice(skus[250:]), f"name {rng.randrange(90)}") for _ in range(160)
    }
    rows = [
        (sku, product, rng.randrange(9))
        for sku, product in sorted(chain_edges | star_edges | random_edges)
    ]
    assert collect_sorted_rows(
        find_sku_alias_groups(table(spark, PRODUCT_SALES_SCHEMA, rows))
    ) == brute_force_groups(rows)
    assert len(list(scratch_root.glob("*-links-*"))) == 1


def test_placeholder_names_do_not_link_skus(spark):
    rows = [
        ("1", "nan", 1),
        ("2", "nan", 2),
        ("1", "", 3),
        ("2", "", 4),
        ("3", "A", 0),
        ("4", "a", 0),
    ]
    assert collect_sorted_rows(
        find_sku_alias_groups(table(spark, PRODUCT_SALES_SCHEMA, rows))
    ) == [
        ("1", "1", 1, 4),
        ("2", "2", 1, 6),
        ("3", "3", 1, 0),
        ("4", "4", 1, 0),
    ]

"""Analysis job: build reports, a new model and orders for the latest date from a saved ledger."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.common.concurrency import run_side_by_side
from shelfcast.common.layout import Layout, estimate_num_partitions
from shelfcast.common.storage import materialize
from shelfcast.forecasting.features import drop_missing_lags, with_lags
from shelfcast.forecasting.training import train_demand_model
from shelfcast.operators import products, recommendations, reports, statistics
from shelfcast.operators.ledger import LEDGER_SCHEMA
from shelfcast.settings import DEFAULT_MODEL, HORIZON_DAYS, ModelSettings
from shelfcast.sources.csv_files import read_csv, write_csv

logger = logging.getLogger(__name__)

# Orders for the latest date. This name does not collide with any daily job output, so both jobs
# can share an output directory.
ORDERS_EXPORT = "current_orders"
HOLDOUT_ERROR = "holdout_error"


def run_analysis_job(
    spark: SparkSession,
    ledger_csv: str,
    output_dir: str,
    horizon_days: int = HORIZON_DAYS,
    settings: ModelSettings = DEFAULT_MODEL,
) -> dict[str, DataFrame]:
    """Overwrite one CSV per report in ``output_dir`` and return the reloaded reports by name."""
    saved_ledger = read_csv(spark, ledger_csv, LEDGER_SCHEMA)
    # The line count approximates the record count and avoids parsing the CSV.
    layout = Layout(
        "sku_id", estimate_num_partitions(spark, spark.read.text(ledger_csv).count())
    )
    ledger = materialize(with_lags(layout.gather(saved_ledger)), "ledger")
    task_results = run_side_by_side(
        spark,
        {
            "training": lambda: train_demand_model(drop_missing_lags(ledger), settings),
            "totals": lambda: materialize(
                products.product_sales(ledger), "product-sales"
            ),
            "positions": lambda: materialize(
                products.get_current_positions(ledger), "positions"
            ),
            "statistics": lambda: statistics.describe_measures(ledger),
        },
    )
    training, product_sales, positions, measure_statistics = task_results.values()

    overstock_recs = recommendations.risk_recommendations(positions, horizon_days)
    current_recs = recommendations.build_current_recommendations(
        positions, horizon_days
    )
    orders = recommendations.with_forecast_orders(
        current_recs, training.forecast(), horizon_days
    )
    orders = materialize(orders, "orders")
    comparison = recommendations.compare_orders(orders)

    tables = {
        "ledger_profile": reports.ledger_profile(ledger),
        "measure_statistics": measure_statistics,
        "top_sellers": reports.top_sellers(product_sales),
        "zero_sales_products": reports.zero_sales_products(product_sales),
        "velocity_counts": reports.velocity_counts(product_sales),
        "overstock": overstock_recs,
        "top_risk_by_stock": reports.top_risk_by_stock(positions),
        "top_risk_by_cover": reports.top_risk_by_cover(overstock_recs),
        "top_demand": reports.top_demand(current_recs),
        "decision_counts": reports.decision_counts(current_recs),
        "order_stats_by_decision": reports.order_stats_by_decision(current_recs),
        HOLDOUT_ERROR: training.holdout_error(),
        "order_comparison": comparison,
        "top_disagreement": reports.top_disagreement(comparison),
        ORDERS_EXPORT: orders.drop("difference"),
    }
    write_tasks = {
        name: partial(write_csv, df, f"{output_dir}/{name}", byte_order_mark=False)
        for name, df in tables.items()
    }
    outputs = run_side_by_side(spark, write_tasks)
    logger.info(
        "mean absolute error on the holdout: %.4f", outputs[HOLDOUT_ERROR].first().mae
    )
    return outputs

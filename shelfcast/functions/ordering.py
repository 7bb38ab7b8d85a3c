"""Replenishment rules: implied sales, days of cover, order decisions and order quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days-of-cover thresholds for stopping, reducing or maintaining orders.
NO_ORDER_ABOVE_DAYS = 30
REDUCE_ORDER_ABOVE_DAYS = 10
NORMAL_ORDER_ABOVE_DAYS = 5

# Total units sold below which a product is a slow or a medium mover.
SLOW_BELOW_UNITS = 5
MEDIUM_BELOW_UNITS = 20

# Minimum units on hand for an unsold or slow-moving product to count as overstocked.
OVERSTOCK_FROM_UNITS = 10

# Added to the sales rate in analyst reports to keep days of cover finite for unsold products.
RATE_SMOOTHING = 0.0001


def stock_outflow(prev_stock: Column, stock: Column, supply: Column) -> Column:
    """Return the outflow between two stock counts; negative if stock growth exceeds deliveries."""
    return prev_stock - stock + supply


def implied_sales(prev_stock: Column, stock: Column, supply: Column) -> Column:
    """Infer sales from stock outflow, returning 0 if it is negative or there is no prior count."""
    return clip_at_zero(stock_outflow(prev_stock, stock, supply))


def days_of_cover(stock: Column, rate: Column) -> Column:
    """Return days of cover at the daily sales rate, or infinity if there are no sales."""
    return F.when(rate > 0, stock / rate).otherwise(float("inf"))


def smoothed_days_of_cover(stock: Column, rate: Column) -> Column:
    """Return days of cover smoothed to stay finite, so unsold products can be ranked by stock."""
    return stock / (rate + RATE_SMOOTHING)


def order_decision(cover: Column) -> Column:
    """Map days of cover to a purchasing decision."""
    return (
        F.when(cover > NO_ORDER_ABOVE_DAYS, "no_order")
        .when(cover > REDUCE_ORDER_ABOVE_DAYS, "reduce_order")
        .when(cover > NORMAL_ORDER_ABOVE_DAYS, "normal_order")
        .otherwise("increase_order")
    )


def order_quantity(rate: Column, stock: Column, horizon_days: Column | int) -> Column:
    """Return the unrounded stock shortfall over the horizon, or 0 if the daily rate is null."""
    return clip_at_zero(rate * horizon_days - stock)


def velocity_class(total_sales: Column) -> Column:
    """Classify total units sold as ``no_sales``, ``slow``, ``medium`` or ``fast``."""
    return (
        F.when(total_sales == 0, "no_sales")
        .when(total_sales < SLOW_BELOW_UNITS, "slow")
        .when(total_sales < MEDIUM_BELOW_UNITS, "medium")
        .otherwise("fast")
    )


def is_overstock(category: Column, stock: Column) -> Column:
    """Return whether an unsold or slow-moving product meets the overstock threshold."""
    return category.isin("no_sales", "slow") & (stock >= OVERSTOCK_FROM_UNITS)


def clip_at_zero(amount: Column) -> Column:
    """Replace negative or null amounts with 0."""
    return F.greatest(F.lit(0.0), amount)

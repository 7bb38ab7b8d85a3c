"""Inventory replenishment on Spark: from stock count and delivery sheets to order quantities."""

__version__ = "0.1.0"

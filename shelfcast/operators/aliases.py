"""Group SKU codes that refer to the same item, linked through shared product names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.common.components import connected_components, with_min_per_key
from shelfcast.common.storage import materialize
from shelfcast.functions.cells import UNNAMED_PRODUCT

# Salting spreads a very large alias group across this many tasks to avoid skew.
_NUM_SALT_BUCKETS = 256


def find_sku_alias_groups(product_sales: DataFrame) -> DataFrame:
    """Return each SKU's group ID (the minimum SKU), group size and group sales across all names."""
    product_sales = materialize(product_sales, "product-sales")
    named_products = product_sales.filter(~F.col("product").isin(UNNAMED_PRODUCT, ""))
    # Link each SKU only to the minimum SKU for each of its names, avoiding all-pairs edges.
    edges = with_min_per_key(
        named_products.select("product", "sku_id"), "product", "sku_id"
    )
    components = connected_components(edges.select("sku_id", "least"))

    members = (
        product_sales.groupBy("sku_id")
        .agg(F.sum("sales").alias("sales"))
        .join(components.toDF("sku_id", "root"), "sku_id", "left")
        .select("sku_id", "sales", F.coalesce("root", "sku_id").alias("group_id"))
        .withColumn("salt", F.pmod(F.xxhash64("sku_id"), F.lit(_NUM_SALT_BUCKETS)))
    )
    group_window = Window.partitionBy("group_id")
    group_totals = members.groupBy("group_id", "salt").agg(
        F.sum(F.count("*")).over(group_window).alias("group_size"),
        F.sum(F.sum("sales")).over(group_window).alias("group_sales"),
    )
    return members.join(group_totals, ["group_id", "salt"]).select(
        "sku_id", "group_id", "group_size", "group_sales"
    )

"""Products that are bought together more than once."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import shared_dir


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every set of two or more products that at least two orders contain, with its lift.

    Lift is how much more often the set is bought than if its products were
    chosen independently.  Products bought once, and orders left with a single
    product, can't be part of a set and are dropped before FP-growth, which
    deals the rest out by product and never lists the pairs of an order.  Its
    header, one entry per product that orders share, passes through the driver:
    it grows with the catalogue and not with the orders.
    """
    shared_dir(items.sparkSession)
    bought = items.where("product_id is not null").select("order_id", "product_id").distinct()
    per_product = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).where("buyers > 1")
    baskets = (bought.join(per_product, "product_id").groupBy("order_id")
               .agg(F.collect_list("product_id").alias("products")).where(F.size("products") > 1)
               .select("products").checkpoint())
    # Between one order and two, so that rounding can't move the threshold.
    support = min(1.0, 1.5 / max(1, baskets.count()))
    found = (FPGrowth(itemsCol="products", minSupport=support).fit(baskets).freqItemsets
             .where((F.size("items") > 1) & (F.col("freq") > 1))
             .select(F.array_sort("items").alias("products"), F.col("freq").alias("orders")))
    total = bought.agg(F.count_distinct("order_id")).scalar()
    return (found.select("*", F.explode("products").alias("product_id")).join(per_product, "product_id")
            .groupBy("products", "orders").agg(F.product(F.col("buyers") / total).alias("by_chance"))
            .select("products", "orders", (F.col("orders") / total / F.col("by_chance")).alias("lift")))

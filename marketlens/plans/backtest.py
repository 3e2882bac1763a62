"""Test the late-delivery model month by month, as it would have been used.

Each month's orders are scored by a model that saw only orders purchased and
delivered before the month began.  So later events change no earlier score.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.plans.dataset import labeled_orders
from marketlens.plans.learning import fit_on, score

# Boosting rounds of a monthly model; a model of its own for each month is worth fewer than a final one.
ROUNDS = 12
# Models fitted at the same time; each fit leaves cores idle between its short jobs.
AT_ONCE = 4


def _month(at: str) -> Column:
    return (F.year(at) * 12 + F.month(at) - 1).cast("int")


def backtest(dataset: DataFrame, orders: DataFrame, folder: str, rounds: int = ROUNDS) -> DataFrame:
    """Score each month's labelled orders with a model of the months before it.

    ``dataset`` holds the features and labels, ``orders`` the delivery times.
    A month is tested once late and punctual deliveries are known before it.
    Scores are written to ``folder`` month by month and read back; the driver
    sees one count per pair of months.
    """
    times = orders.select("order_id", _month("order_purchase_timestamp").alias("purchased"),
                          _month("order_delivered_customer_date").alias("delivered"))
    history = (labeled_orders(dataset).join(times, "order_id")
               .where(F.col("purchased").isNotNull() & F.col("delivered").isNotNull()).checkpoint())
    counts = history.groupBy("purchased", "delivered", "is_late").count().collect()

    def test(month: int) -> str | None:
        known = [r for r in counts if max(r.purchased, r.delivered) < month]
        if len({r.is_late for r in known}) < 2:
            return None
        model = fit_on(history.where((F.col("purchased") < month) & (F.col("delivered") < month)), rounds)
        path = os.path.join(folder, f"month-{month // 12}-{month % 12 + 1:02d}")
        (score(model, history.where(F.col("purchased") == month))
         .select("order_id", F.lit(month // 12).alias("purchase_year"), F.lit(month % 12 + 1).alias("purchase_month"),
                 F.col("is_late").cast("int").alias("is_late"),
                 F.lit(sum(r["count"] for r in known)).cast("long").alias("training_orders"), "probability_late")
         .write.parquet(path))
        return path

    with ThreadPoolExecutor(AT_ONCE) as pool:
        paths = [p for p in pool.map(test, sorted({r.purchased for r in counts})) if p]
    spark = dataset.sparkSession
    schema = ("order_id string, purchase_year int, purchase_month int, is_late int, training_orders long, "
              "probability_late double")
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def monthly_quality(scores: DataFrame) -> DataFrame:
    """Per month: scored orders, late ones and the area under the ROC curve (ties half, null without both labels)."""
    month = ["purchase_year", "purchase_month"]
    late = F.count_if(F.col("is_late") == 1)
    levels = scores.groupBy(*month, "probability_late").agg(F.count(F.lit(1)).alias("n"), late.alias("late"))
    below = Window.partitionBy(*month).orderBy("probability_late").rowsBetween(Window.unboundedPreceding, -1)
    punctual = F.col("n") - F.col("late")
    outranked = F.col("late") * (F.coalesce(F.sum(punctual).over(below), F.lit(0)) + punctual / 2)
    return (levels.withColumn("outranked", outranked).groupBy(*month)
            .agg(F.sum("n").alias("orders"), F.sum("late").alias("late_orders"), F.sum("outranked").alias("outranked"))
            .select(*month, "orders", "late_orders", F.try_divide(
                F.col("outranked"), F.col("late_orders") * (F.col("orders") - F.col("late_orders"))).alias("auc")))

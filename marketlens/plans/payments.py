"""When orders were paid: payment delays, and the moment an order was paid in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.time import hours_between


def payment_lag_features(orders: DataFrame, times: DataFrame) -> DataFrame:
    """Per order, hours from purchase to its first and last payment, and from there to approval.

    A payment that is reported twice counts once.  A payment dated before the
    purchase gives a negative delay, which is kept.
    """
    paid = (times.where("paid_at is not null").groupBy("order_id")
            .agg(F.count_distinct("payment_sequential").alias("timed_payments"),
                 F.min("paid_at").alias("first_paid"), F.max("paid_at").alias("last_paid")))
    return orders.join(paid, "order_id", "left").select(
        "order_id", F.coalesce("timed_payments", F.lit(0).cast("long")).alias("timed_payments"),
        hours_between("order_purchase_timestamp", "first_paid").alias("first_payment_hours"),
        hours_between("order_purchase_timestamp", "last_paid").alias("last_payment_hours"),
        hours_between("last_paid", "order_approved_at").alias("approval_wait_hours"))


def fully_paid_orders(times: DataFrame, payments: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose payments reach what their items cost, and when they first did.

    ``times`` says when each payment was made and ``payments`` how much it was.
    Repeated rows of a payment or an item count once.  Payments made at the
    same moment count together.
    """
    money = "decimal(22,2)"
    zero = F.lit(0).cast("decimal(12,2)")
    due = (items.dropDuplicates(["order_id", "order_item_id"]).groupBy("order_id")
           .agg(F.sum(F.coalesce("price", zero) + F.coalesce("freight_value", zero)).cast(money).alias("amount_due")))
    keys = ["order_id", "payment_sequential"]
    made = (times.where("paid_at is not null").select(*keys, "paid_at").dropDuplicates(keys)
            .join(payments.where("payment_value is not null").select(*keys, "payment_value").dropDuplicates(keys), keys)
            .groupBy("order_id", "paid_at").agg(F.sum("payment_value").alias("value")))
    so_far = F.sum("value").over(Window.partitionBy("order_id").orderBy("paid_at"))
    return (made.withColumn("paid", so_far.cast(money)).join(due, "order_id").where("paid >= amount_due")
            .groupBy("order_id", "amount_due").agg(F.min(F.struct("paid_at", "paid")).alias("first"))
            .select("order_id", "amount_due", F.col("first.paid").alias("amount_paid"),
                    F.col("first.paid_at").alias("paid_in_full_at")))


# Equivalent SQL (DuckDB dialect).
PAYMENT_LAG_FEATURES_SQL = """
WITH paid AS (
  SELECT order_id, count(*) AS n, min(paid_at) AS first_paid, max(paid_at) AS last_paid
  FROM (SELECT DISTINCT * FROM payment_times WHERE paid_at IS NOT NULL) GROUP BY 1)
SELECT order_id, coalesce(n, 0) AS timed_payments,
       (epoch_us(first_paid) - epoch_us(order_purchase_timestamp)) / 3600e6 AS first_payment_hours,
       (epoch_us(last_paid) - epoch_us(order_purchase_timestamp)) / 3600e6 AS last_payment_hours,
       (epoch_us(order_approved_at) - epoch_us(last_paid)) / 3600e6 AS approval_wait_hours
FROM shop_orders LEFT JOIN paid USING (order_id)
"""

FULLY_PAID_ORDERS_SQL = """
WITH due AS (
  SELECT order_id, CAST(sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS DECIMAL(22,2)) AS amount_due
  FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) GROUP BY 1),
made AS (
  SELECT t.order_id, paid_at, payment_value
  FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM payment_times) t
  JOIN (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments) p
    USING (order_id, payment_sequential)
  WHERE paid_at IS NOT NULL AND payment_value IS NOT NULL),
moments AS (
  SELECT a.order_id, a.paid_at, sum(b.payment_value) AS paid
  FROM (SELECT DISTINCT order_id, paid_at FROM made) a JOIN made b ON b.order_id = a.order_id AND b.paid_at <= a.paid_at
  GROUP BY 1, 2)
SELECT order_id, amount_due, paid AS amount_paid, paid_at AS paid_in_full_at
FROM moments JOIN due USING (order_id) WHERE paid >= amount_due
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY paid_at) = 1
"""

"""How long orders stay undelivered, with orders still under way counted as far as they were followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.time import days_between

PURCHASED, DELIVERED = "order_purchase_timestamp", "order_delivered_customer_date"
SEEN = (PURCHASED, "order_approved_at", "order_delivered_carrier_date", DELIVERED)


def delivery_time_survival(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of orders undelivered after so many days, per customer state.

    An order is followed from purchase to delivery or, without one, to the last
    moment that any order records.  Recent orders thus count as undelivered for
    as long as they were watched and no longer.  Orders without a purchase time
    or delivered before it take no part.  Orders are first counted per state
    and day, so the running totals see one row for each.
    """
    last_seen = orders.agg(F.greatest(*[F.max(c) for c in SEEN])).scalar()
    followed = (orders.join(customers.select("customer_id", "customer_state"), "customer_id")
                .select("customer_state", F.col(DELIVERED).isNotNull().alias("arrived"),
                        days_between(PURCHASED, F.coalesce(DELIVERED, last_seen)).alias("length"))
                .where("length >= 0"))
    per_day = (followed.groupBy("customer_state", F.floor("length").cast("int").alias("days"))
               .agg(F.count(F.lit(1)).alias("ended"), F.count_if("arrived").alias("delivered")))
    state = Window.partitionBy("customer_state")
    return (per_day.withColumn("at_risk", F.sum("ended").over(state.orderBy(F.desc("days"))))
            .withColumn("share_undelivered", F.product(1 - F.col("delivered") / F.col("at_risk"))
                        .over(state.orderBy("days")))
            .where("delivered > 0")
            .select("customer_state", "days", "at_risk", "delivered", "share_undelivered"))


# Equivalent SQL (DuckDB dialect).
DELIVERY_TIME_SURVIVAL_SQL = """
WITH last_seen AS (
  SELECT greatest(max(order_purchase_timestamp), max(order_approved_at), max(order_delivered_carrier_date),
                  max(order_delivered_customer_date)) AS t FROM shop_orders),
followed AS (
  SELECT customer_state, order_delivered_customer_date IS NOT NULL AS arrived,
         epoch_us(coalesce(order_delivered_customer_date, t)) - epoch_us(order_purchase_timestamp) AS us
  FROM shop_orders JOIN customers USING (customer_id), last_seen),
lengths AS (SELECT customer_state, arrived, CAST(us // 86400000000 AS INTEGER) AS days FROM followed WHERE us >= 0),
events AS (
  SELECT customer_state, days, count(*) AS delivered FROM lengths WHERE arrived GROUP BY ALL),
risk AS (
  SELECT e.customer_state, e.days, e.delivered, count(*) AS at_risk
  FROM events e JOIN lengths l ON l.customer_state IS NOT DISTINCT FROM e.customer_state AND l.days >= e.days
  GROUP BY ALL)
SELECT customer_state, days, at_risk, delivered,
       product(1 - delivered / at_risk) OVER (PARTITION BY customer_state ORDER BY days) AS share_undelivered
FROM risk
"""

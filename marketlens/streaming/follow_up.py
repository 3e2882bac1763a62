"""Streams that follow orders after purchase: reviews that never came, and payments in full.

Events of an order may arrive late, out of order or twice.  The streams
therefore keep what such events can't spoil, such as the earliest answer to an
order, and the current result is derived from the stored state.  A late event
corrects what was reported before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.plans.payments import fully_paid_orders
from marketlens.streaming.jobs import latest_per_key, run_until_caught_up

ORDER_ANSWERS = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("deadline", T.TimestampNTZType()), T.StructField("first_answer", T.TimestampNTZType()),
    T.StructField("last_answer", T.TimestampNTZType())])

PAYMENT_TIMES = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("payment_sequential", T.LongType()),
    T.StructField("paid_at", T.TimestampNTZType())])


def order_answers(orders: DataFrame, reviews: DataFrame, days: int = 60) -> DataFrame:
    """Per order, when its review is due and its first and last answers; either side may come first."""
    never = F.lit(None).cast("timestamp_ntz")
    asked = orders.select("order_id", "customer_id", never.alias("answered"), (
        F.col("order_purchase_timestamp") + F.make_dt_interval(F.lit(days))).alias("deadline"))
    answered = reviews.select("order_id", F.lit(None).cast("string").alias("customer_id"),
                              F.col("review_answer_timestamp").alias("answered"), never.alias("deadline"))
    return (asked.unionByName(answered).groupBy("order_id")
            .agg(F.max("customer_id").alias("customer_id"), F.max("deadline").alias("deadline"),
                 F.min("answered").alias("first_answer"), F.max("answered").alias("last_answer")))


def stream_order_answers(orders: DataFrame, reviews: DataFrame, sink: str, checkpoint: str,
                         days: int = 60) -> StreamingQuery:
    """Bring the answers up to date with all orders and reviews that arrived on the two streams."""
    return run_until_caught_up(order_answers(orders, reviews, days), sink, checkpoint)


def unreviewed_orders(spark: SparkSession, sink: str) -> DataFrame:
    """Orders without an answer by their deadline, as far as the latest answer of any order tells the time."""
    known = latest_per_key(spark, sink, ["order_id"], ORDER_ANSWERS)
    now = known.agg(F.max("last_answer")).scalar()
    return (known.where((F.col("deadline") < now)
                        & (F.col("first_answer").isNull() | (F.col("first_answer") > F.col("deadline"))))
            .select("order_id", "customer_id", "deadline"))


def stream_payment_times(reports: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Store when each payment was made, once, however often it is reported."""
    made = reports.groupBy("order_id", "payment_sequential").agg(F.min("paid_at").alias("paid_at"))
    return run_until_caught_up(made, sink, checkpoint)


def fully_paid_so_far(spark: SparkSession, sink: str, payments: DataFrame, items: DataFrame) -> DataFrame:
    """Orders paid in full by the payments reported so far, and when they were."""
    times = latest_per_key(spark, sink, ["order_id", "payment_sequential"], PAYMENT_TIMES)
    return fully_paid_orders(times, payments, items)


# Equivalent SQL (DuckDB dialect), over the whole tables.
UNREVIEWED_ORDERS_SQL = """
SELECT order_id, customer_id, order_purchase_timestamp + INTERVAL 60 DAY AS deadline
FROM shop_orders o
WHERE order_purchase_timestamp + INTERVAL 60 DAY < (SELECT max(review_answer_timestamp) FROM order_reviews)
  AND NOT EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = o.order_id
                  AND r.review_answer_timestamp <= o.order_purchase_timestamp + INTERVAL 60 DAY)
"""

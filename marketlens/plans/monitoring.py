"""Reports for watching sellers, customers, routes, reviews and the model's features over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.time import days_between, late_label
from marketlens.plans.dataset import DATASET_COLUMNS


def _percentile(share: float, value: str) -> Column:
    """The smallest value that at least ``share`` of the non-null values don't exceed."""
    return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {value})").cast("int")


def seller_delivery_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: items, revenue, late share, average days past the dispatch limit and review score.

    Late share and reviews count each of a seller's orders once; revenue and
    dispatch delay count every item row.
    """
    carried = orders.select("order_id", "order_delivered_carrier_date", late_label().alias("is_late"))
    delay = days_between("shipping_limit_date", "order_delivered_carrier_date")
    per_item = (items.join(carried, "order_id", "left").groupBy("seller_id")
                .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"),
                     F.sum(delay).alias("delay"), F.count(delay).alias("delays")))
    scores = (reviews.where(F.col("review_score").between(1, 5)).groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("score")))
    per_order = (items.select("seller_id", "order_id").distinct().join(carried, "order_id", "left")
                 .join(scores, "order_id", "left").groupBy("seller_id")
                 .agg(F.count("is_late").alias("labelled_orders"), F.sum("is_late").alias("late"),
                      F.sum("reviews").alias("reviews"), F.sum("score").alias("score")))
    both = per_item.unionByName(per_order, allowMissingColumns=True)
    sums = both.groupBy("seller_id").agg(*[F.sum(c).alias(c) for c in both.columns if c != "seller_id"])
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return sums.select(
        "seller_id", count("items"), F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        count("labelled_orders"), F.try_divide("late", "labelled_orders").alias("late_share"),
        F.try_divide("delay", "delays").alias("average_dispatch_delay_days"), count("reviews"),
        F.try_divide("score", "reviews").cast("double").alias("average_review_score"))


def feature_drift_by_month(dataset: DataFrame) -> DataFrame:
    """Per purchase month and model feature: mean, share of nulls and share of zeros."""
    features = DATASET_COLUMNS[DATASET_COLUMNS.index("purchase_day_of_week"):
                               DATASET_COLUMNS.index("maximum_installments") + 1]
    text = {name for name, kind in dataset.dtypes if kind == "string"}
    n = F.count(F.lit(1))
    nothing = F.lit(None).cast("double")
    entries = F.array(*[F.struct(
        F.lit(c).alias("feature"), n.alias("orders"),
        (nothing if c in text else F.avg(F.col(c).cast("double"))).alias("mean"),
        (F.count_if(F.col(c).isNull()) / n).alias("null_share"),
        (nothing if c in text else F.count_if(F.col(c) == 0) / n).alias("zero_share")) for c in features])
    return (dataset.groupBy("purchase_year", "purchase_month").agg(entries.alias("features"))
            .select("purchase_year", "purchase_month", F.inline("features")))


def review_text_profile(reviews: DataFrame) -> DataFrame:
    """Per review score: share of reviews with a title or a message, and quartiles of message length."""
    title = F.coalesce(F.col("review_comment_title") != "", F.lit(False))
    message = F.coalesce(F.col("review_comment_message") != "", F.lit(False))
    length = F.when(message, F.length("review_comment_message"))
    share = lambda c: F.count_if(c) / F.count(F.lit(1))
    return (reviews.withColumn("length", length).groupBy("review_score")
            .agg(F.count(F.lit(1)).alias("reviews"), share(title).alias("title_share"),
                 share(message).alias("message_share"), share(title | message).alias("text_share"),
                 *[_percentile(p / 100, "length").alias(f"length_p{p}") for p in (25, 50, 75, 90)]))


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How many of the people who first bought in a month buy in each later month."""
    bought = F.col("order_purchase_timestamp")
    months = (orders.where(bought.isNotNull())
              .select("customer_id", (F.year(bought) * 12 + F.month(bought) - 1).alias("month"))
              .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
              .where(F.col("customer_unique_id").isNotNull())
              .select("customer_unique_id", "month").distinct())
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    counts = (months.withColumn("cohort", first).groupBy("cohort", "month")
              .agg(F.count(F.lit(1)).alias("buyers")))
    # One row per pair of months; the cohort's own month holds all its people.
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("buyers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_later"), "cohort_size", "buyers",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"))


def delivery_promise_by_lane(items: DataFrame, orders: DataFrame, customers: DataFrame,
                             sellers: DataFrame) -> DataFrame:
    """Per seller state and customer state, the days within which nine in ten deliveries arrive."""
    arrived = days_between("order_purchase_timestamp", "order_delivered_customer_date")
    promised = days_between("order_purchase_timestamp", "order_estimated_delivery_date")
    delivered = (orders.select("order_id", "customer_id", late_label().alias("is_late"),
                               promised.alias("promised"), F.ceil(arrived).alias("days"))
                 .where(F.col("days").isNotNull())
                 .join(customers.select("customer_id", "customer_state"), "customer_id"))
    lanes = (items.select("order_id", "seller_id").join(sellers.select("seller_id", "seller_state"), "seller_id")
             .select("order_id", "seller_state").distinct())
    return (lanes.join(delivered, "order_id").groupBy("seller_state", "customer_state")
            .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if(F.col("is_late") == 1).alias("late_orders"),
                 F.avg("promised").alias("average_promised_days"), _percentile(0.9, "days").alias("days_to_promise")))


def review_word_scores(reviews: DataFrame) -> DataFrame:
    """Per word of the review messages: reviews that contain it, their mean score and their share of low scores.

    A word is a run of letters and combining marks in lower case; accents stay
    as they are.  Only reviews with a message and a score from 1 to 5 count.
    """
    found = F.regexp_extract_all("review_comment_message", F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    words = (reviews.where(F.col("review_score").between(1, 5) & F.col("review_comment_message").isNotNull())
             .select("review_score", F.explode(F.array_distinct(F.transform(found, F.lower))).alias("word")))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("average_score"),
                                     F.avg((F.col("review_score") <= 2).cast("int")).alias("low_score_share"))


# Equivalent SQL (DuckDB dialect, tables as views under their stored names).
REVIEW_WORD_SCORES_SQL = r"""
SELECT word, count(*) AS reviews, avg(review_score) AS average_score,
       avg(CASE WHEN review_score <= 2 THEN 1 ELSE 0 END) AS low_score_share
FROM (SELECT review_score, unnest(list_distinct(list_transform(
        regexp_extract_all(review_comment_message, '[\p{L}\p{M}]+'), lambda w: lower(w)))) AS word
      FROM order_reviews WHERE review_score BETWEEN 1 AND 5 AND review_comment_message IS NOT NULL)
GROUP BY word
"""

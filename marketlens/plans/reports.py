"""Analytics over the marketplace tables: geography, sellers, categories, lateness.

Plans aggregate before they join wherever the grain allows (items are rolled
up per order before meeting orders), never collect a group's values, and
leave join strategy to adaptive execution: small sides are broadcast from
their measured size at run time, large ones shuffle and skewed partitions
are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.geo import haversine_km
from marketlens.functions.text import city_key
from marketlens.functions.time import days_between, hours_between, late_label
from marketlens.plans.dataset import ML_ORDER_DATASET_SQL, labeled_orders
from marketlens.session import shared_dir


def _rows():
    return F.count(F.lit(1))


def _share(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def _money_or_zero(col: str):
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(22,2)"))


# ---------------------------------------------------------------- catalogue and geography

def products_english_category(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Each product with the English name of its category (exact match, else null)."""
    return (products.select("product_id", "product_category_name")
            .join(translation.select("product_category_name", "product_category_name_english"),
                  "product_category_name", "left")
            .select("product_id", "product_category_name", "product_category_name_english"))


def geolocation_per_prefix(geo: DataFrame) -> DataFrame:
    """One coordinate per ZIP prefix: mean of complete pairs, most frequent state.

    A single scan feeds a two-level aggregate: first per (prefix, state), which
    also splits a busy prefix across its states, then per prefix.  The modal
    state is the minimum of (-count, state), so ties go to the smallest name.
    """
    pair = F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull()
    level1 = (geo.where(F.col("geolocation_zip_code_prefix").isNotNull())
              .groupBy("geolocation_zip_code_prefix", "geolocation_state")
              .agg(_rows().alias("n"),
                   F.sum(F.when(pair, F.col("geolocation_lat"))).alias("slat"),
                   F.sum(F.when(pair, F.col("geolocation_lng"))).alias("slng"),
                   F.count_if(pair).alias("npair")))
    modal = F.min(F.when(F.col("geolocation_state").isNotNull(),
                         F.struct((-F.col("n")).alias("neg"), F.col("geolocation_state").alias("s"))))
    return (level1.groupBy("geolocation_zip_code_prefix")
            .agg(F.sum("n").alias("geo_rows"),
                 F.try_divide(F.sum("slat"), F.sum("npair")).alias("latitude"),
                 F.try_divide(F.sum("slng"), F.sum("npair")).alias("longitude"),
                 modal.alias("m"))
            .select(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                    "geo_rows", "latitude", "longitude", F.col("m.s").alias("state")))


def _with_coordinates(df: DataFrame, zip_col: str, per_prefix: DataFrame,
                      lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    coords = per_prefix.select(F.col("zip_code_prefix").alias(zip_col),
                               F.col("latitude").alias(lat), F.col("longitude").alias(lng))
    return df.join(coords, zip_col, "left")


def customer_coordinates(customers: DataFrame, geo: DataFrame) -> DataFrame:
    return _with_coordinates(customers.select("customer_id", "customer_zip_code_prefix"),
                             "customer_zip_code_prefix", geolocation_per_prefix(geo)).select(
        "customer_id", "customer_zip_code_prefix", "latitude", "longitude")


def seller_coordinates(sellers: DataFrame, geo: DataFrame) -> DataFrame:
    return _with_coordinates(sellers.select("seller_id", "seller_zip_code_prefix"),
                             "seller_zip_code_prefix", geolocation_per_prefix(geo)).select(
        "seller_id", "seller_zip_code_prefix", "latitude", "longitude")


def seller_customer_distance(items: DataFrame, orders: DataFrame, customers: DataFrame,
                             sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """Haversine km between seller and customer prefix coordinates, per item row.

    Coordinates are resolved on the small sides first (one row per order
    with a customer record, one per seller), so the item rows, the largest
    input, meet only two joins: on ``order_id`` and on ``seller_id``.  The
    per-prefix coordinates (one row per ZIP prefix) are checkpointed to the
    shared folder once, so the geolocation table, the largest of all, is
    scanned and aggregated once for both sides.
    """
    shared_dir(geo.sparkSession)
    per_prefix = geolocation_per_prefix(geo).checkpoint()
    order_points = _with_coordinates(
        orders.select("order_id", "customer_id")
        .join(customers.select("customer_id", "customer_zip_code_prefix"), "customer_id"),
        "customer_zip_code_prefix", per_prefix, "c_lat", "c_lng").select(
        "order_id", "c_lat", "c_lng")
    seller_points = _with_coordinates(
        sellers.select("seller_id", "seller_zip_code_prefix"),
        "seller_zip_code_prefix", per_prefix, "s_lat", "s_lng").select(
        "seller_id", "s_lat", "s_lng")
    located = (items.select("order_id", "order_item_id", "seller_id")
               .join(order_points, "order_id")
               .join(seller_points, "seller_id"))
    return located.select(
        "order_id", "order_item_id", "seller_id",
        haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
        .alias("distance_km"))


def city_name_variants(geo: DataFrame) -> DataFrame:
    """Raw city spellings grouped by a case-, accent- and space-blind key.

    Rows are first counted per (state, raw spelling); only those distinct
    spellings pass through the Python normaliser, then regroup by key.
    """
    spellings = (geo.where(F.col("geolocation_city").isNotNull()
                           & F.col("geolocation_state").isNotNull())
                 .groupBy("geolocation_state", "geolocation_city").agg(_rows().alias("n")))
    return (spellings.withColumn("city_key", city_key("geolocation_city"))
            .groupBy("geolocation_state", "city_key")
            .agg(_rows().alias("spellings"), F.sum("n").alias("rows")))


# ---------------------------------------------------------------- customers and orders

def repeat_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People with at least two distinct orders across their customer records."""
    return (orders.select("order_id", "customer_id", "order_purchase_timestamp")
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
            .groupBy("customer_unique_id")
            .agg(F.count_distinct("order_id").alias("number_of_orders"),
                 F.min("order_purchase_timestamp").alias("first_purchase"),
                 F.max("order_purchase_timestamp").alias("last_purchase"))
            .where(F.col("number_of_orders") >= 2))


def order_status_summary(orders: DataFrame) -> DataFrame:
    """Orders per stored status and their share of all order rows."""
    total = orders.count()
    return (orders.groupBy("order_status").agg(_rows().alias("orders"))
            .select("order_status", "orders",
                    F.try_divide(F.col("orders").cast("double"), F.lit(float(total)))
                    .alias("share")))


def monthly_order_volume(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, items and item revenue per purchase month; items rolled up first."""
    per_order = items.groupBy("order_id").agg(_rows().alias("n_items"),
                                              F.sum("price").alias("revenue"))
    months = (orders.where(F.col("order_purchase_timestamp").isNotNull())
              .select("order_id",
                      F.year("order_purchase_timestamp").alias("purchase_year"),
                      F.month("order_purchase_timestamp").alias("purchase_month")))
    return (months.join(per_order, "order_id", "left")
            .groupBy("purchase_year", "purchase_month")
            .agg(_rows().alias("orders"),
                 F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("items"),
                 _money_or_zero("revenue").cast("decimal(22,2)").alias("item_revenue")))


def delivery_days_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    delivered = (orders.where(F.col("order_purchase_timestamp").isNotNull()
                              & F.col("order_delivered_customer_date").isNotNull())
                 .select("customer_id",
                         days_between("order_purchase_timestamp",
                                      "order_delivered_customer_date").alias("d")))
    return (delivered.join(customers.select("customer_id", "customer_state"), "customer_id")
            .groupBy("customer_state")
            .agg(_rows().alias("delivered_orders"), F.avg("d").alias("average_delivery_days"),
                 F.max("d").alias("max_delivery_days")))


def order_lifecycle_durations(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        hours_between("order_purchase_timestamp", "order_approved_at").alias("approval_hours"),
        days_between("order_approved_at", "order_delivered_carrier_date").alias("handling_days"),
        days_between("order_delivered_carrier_date",
                     "order_delivered_customer_date").alias("transit_days"),
        days_between("order_purchase_timestamp",
                     "order_delivered_customer_date").alias("total_days"),
        days_between("order_estimated_delivery_date",
                     "order_delivered_customer_date").alias("delay_days"))


# ---------------------------------------------------------------- lateness

def late_rate_by_state(dataset: DataFrame) -> DataFrame:
    return (labeled_orders(dataset).groupBy("customer_state")
            .agg(_rows().alias("labelled_orders"),
                 F.count_if(F.col("is_late") == 1).alias("late_orders"))
            .withColumn("late_share", _share("late_orders", "labelled_orders")))


def late_rate_by_seller(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct labelled orders per seller and how many were late."""
    labelled = (orders.select("order_id", late_label().alias("is_late"))
                .where(F.col("is_late").isNotNull()))
    pairs = (items.where(F.col("seller_id").isNotNull())
             .select("seller_id", "order_id").distinct())
    return (pairs.join(labelled, "order_id")
            .groupBy("seller_id")
            .agg(_rows().alias("labelled_orders"),
                 F.count_if(F.col("is_late") == 1).alias("late_orders"))
            .withColumn("late_share", _share("late_orders", "labelled_orders")))


def monthly_late_share(orders: DataFrame) -> DataFrame:
    est = F.col("order_estimated_delivery_date")
    return (orders.where(est.isNotNull())
            .select(F.year(est).alias("estimate_year"), F.month(est).alias("estimate_month"),
                    late_label().alias("is_late"))
            .where(F.col("is_late").isNotNull())
            .groupBy("estimate_year", "estimate_month")
            .agg(_rows().alias("labelled_orders"),
                 F.count_if(F.col("is_late") == 1).alias("late_orders"))
            .withColumn("late_share", _share("late_orders", "labelled_orders")))


def review_score_by_lateness(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    scored = reviews.where(F.col("review_score").between(1, 5)).select("order_id", "review_score")
    return (scored.join(orders.select("order_id", late_label().alias("is_late")), "order_id")
            .groupBy("is_late")
            .agg(_rows().alias("reviews"),
                 F.avg(F.col("review_score").cast("double")).alias("average_score"),
                 F.count_if(F.col("review_score") <= 2).alias("low"))
            .select("is_late", "reviews", "average_score",
                    _share("low", "reviews").alias("low_score_share")))


# ---------------------------------------------------------------- sellers, categories, payments

def top_sellers_by_revenue(items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sellers with most item revenue; a per-task top-n then one merge."""
    per_seller = (items.where(F.col("seller_id").isNotNull())
                  .groupBy("seller_id")
                  .agg(_money_or_zero("price").alias("revenue"), _rows().alias("items")))
    order = [F.desc("revenue"), F.asc("seller_id")]
    top = per_seller.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "seller_id", "revenue", "items")


def seller_dispatch_delays(items: DataFrame, orders: DataFrame) -> DataFrame:
    handed = (orders.where(F.col("order_delivered_carrier_date").isNotNull())
              .select("order_id", "order_delivered_carrier_date"))
    return (items.where(F.col("seller_id").isNotNull()
                        & F.col("shipping_limit_date").isNotNull())
            .select("order_id", "seller_id", "shipping_limit_date")
            .join(handed, "order_id")
            .groupBy("seller_id")
            .agg(_rows().alias("dispatched_items"),
                 F.count_if(F.col("order_delivered_carrier_date")
                            > F.col("shipping_limit_date")).alias("late_dispatches"))
            .withColumn("late_share", _share("late_dispatches", "dispatched_items")))


def category_revenue(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    english = products_english_category(products, translation).select(
        "product_id", "product_category_name_english")
    return (items.select("order_id", "product_id", "price", "freight_value")
            .join(english, "product_id", "left")
            .groupBy("product_category_name_english")
            .agg(_rows().alias("items"), F.count_distinct("order_id").alias("orders"),
                 _money_or_zero("price").alias("revenue"),
                 _money_or_zero("freight_value").alias("freight")))


def payment_type_profile(payments: DataFrame) -> DataFrame:
    return payments.groupBy("payment_type").agg(
        _rows().alias("payments"), F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("total_value"),
        F.avg(F.col("payment_installments").cast("double")).alias("average_installments"))


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from item prices plus freight (both rolled up first)."""
    zero = F.lit(0).cast("decimal(22,2)")
    item_tot = items.groupBy("order_id").agg(
        (F.coalesce(F.sum("price"), zero) + F.coalesce(F.sum("freight_value"), zero))
        .cast("decimal(22,2)").alias("item_total"))
    pay_tot = payments.groupBy("order_id").agg(
        F.coalesce(F.sum("payment_value"), zero).alias("payment_total"))
    both = (orders.select("order_id").join(item_tot, "order_id", "left")
            .join(pay_tot, "order_id", "left")
            .select("order_id",
                    F.coalesce("item_total", zero).alias("item_total"),
                    F.coalesce("payment_total", zero).alias("payment_total")))
    return (both.where(F.col("item_total") != F.col("payment_total"))
            .withColumn("difference",
                        (F.col("payment_total") - F.col("item_total")).cast("decimal(23,2)")))


# ---------------------------------------------------------------- reviews and item rows

def latest_review_per_order(reviews: DataFrame) -> DataFrame:
    """Per order, the review answered last (null answers earliest), with its row count.

    A ``max`` over a struct ordered (answered?, answer time, created?, creation
    time, review id, rest) is an ordinary partial aggregate: no window sorts
    all of an order's reviews and no group is collected.
    """
    pick = F.max(F.struct(
        F.col("review_answer_timestamp").isNotNull().alias("a0"),
        F.col("review_answer_timestamp").alias("a1"),
        F.col("review_creation_date").isNotNull().alias("c0"),
        F.col("review_creation_date").alias("c1"),
        F.col("review_id").isNotNull().alias("r0"),
        F.col("review_id").alias("review_id"),
        F.col("review_score").alias("review_score"),
        F.col("review_comment_title").alias("review_comment_title"),
        F.col("review_comment_message").alias("review_comment_message")))
    return (reviews.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(pick.alias("p"), _rows().alias("reviews_for_order"))
            .select("order_id", "p.review_id", "p.review_score", "p.review_comment_title",
                    "p.review_comment_message", F.col("p.c1").alias("review_creation_date"),
                    F.col("p.a1").alias("review_answer_timestamp"), "reviews_for_order"))


def item_rows_dedup(items: DataFrame) -> DataFrame:
    """Distinct item rows over all columns (nulls equal); copies collapse map-side."""
    return items.dropDuplicates()


# Equivalent SQL (DuckDB dialect, tables as views under their stored names).
_LATE_CASE = """CASE WHEN order_delivered_customer_date IS NULL THEN NULL
            WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1
            ELSE 0 END"""

PRODUCTS_ENGLISH_CATEGORY_SQL = """
SELECT p.product_id, p.product_category_name, t.product_category_name_english
FROM products p LEFT JOIN category_translation t
  ON p.product_category_name = t.product_category_name
"""

GEOLOCATION_PER_PREFIX_SQL = """
WITH g AS (SELECT * FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL),
s AS (SELECT geolocation_zip_code_prefix AS z, geolocation_state AS st, count(*) AS n
      FROM g WHERE geolocation_state IS NOT NULL GROUP BY 1, 2),
m AS (SELECT z, st FROM (SELECT z, st, row_number() OVER (PARTITION BY z ORDER BY n DESC, st) AS rn
                         FROM s) WHERE rn = 1)
SELECT g.geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS geo_rows,
       avg(CASE WHEN geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
                THEN geolocation_lat END) AS latitude,
       avg(CASE WHEN geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
                THEN geolocation_lng END) AS longitude,
       any_value(m.st) AS state
FROM g LEFT JOIN m ON g.geolocation_zip_code_prefix = m.z
GROUP BY 1
"""

CUSTOMER_COORDINATES_SQL = f"""
SELECT c.customer_id, c.customer_zip_code_prefix, g.latitude, g.longitude
FROM customers c LEFT JOIN ({GEOLOCATION_PER_PREFIX_SQL}) g
  ON c.customer_zip_code_prefix = g.zip_code_prefix
"""

SELLER_COORDINATES_SQL = f"""
SELECT s.seller_id, s.seller_zip_code_prefix, g.latitude, g.longitude
FROM sellers s LEFT JOIN ({GEOLOCATION_PER_PREFIX_SQL}) g
  ON s.seller_zip_code_prefix = g.zip_code_prefix
"""

SELLER_CUSTOMER_DISTANCE_SQL = f"""
WITH g AS ({GEOLOCATION_PER_PREFIX_SQL})
SELECT i.order_id, i.order_item_id, i.seller_id,
       2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(gc.latitude) - radians(gs.latitude)) / 2), 2)
           + cos(radians(gs.latitude)) * cos(radians(gc.latitude))
             * pow(sin((radians(gc.longitude) - radians(gs.longitude)) / 2), 2)))) AS distance_km
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
JOIN sellers s ON i.seller_id = s.seller_id
LEFT JOIN g gc ON c.customer_zip_code_prefix = gc.zip_code_prefix
LEFT JOIN g gs ON s.seller_zip_code_prefix = gs.zip_code_prefix
"""

REPEAT_BUYERS_SQL = """
SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS number_of_orders,
       min(o.order_purchase_timestamp) AS first_purchase,
       max(o.order_purchase_timestamp) AS last_purchase
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY 1 HAVING count(DISTINCT o.order_id) >= 2
"""

ORDER_STATUS_SUMMARY_SQL = """
SELECT order_status, count(*) AS orders,
       count(*) / (SELECT count(*) FROM shop_orders)::DOUBLE AS share
FROM shop_orders GROUP BY 1
"""

MONTHLY_ORDER_VOLUME_SQL = """
WITH per_order AS (SELECT order_id, count(*) AS n, sum(price) AS rev
                   FROM order_items GROUP BY order_id)
SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
       CAST(month(o.order_purchase_timestamp) AS INTEGER) AS purchase_month,
       count(*) AS orders, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS items,
       CAST(coalesce(sum(p.rev), 0) AS DECIMAL(22,2)) AS item_revenue
FROM shop_orders o LEFT JOIN per_order p ON o.order_id = p.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
"""

DELIVERY_DAYS_BY_STATE_SQL = """
SELECT c.customer_state, count(*) AS delivered_orders, avg(d) AS average_delivery_days,
       max(d) AS max_delivery_days
FROM (SELECT customer_id,
             (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
                 / 86400e6 AS d
      FROM shop_orders
      WHERE order_purchase_timestamp IS NOT NULL
        AND order_delivered_customer_date IS NOT NULL) o
JOIN customers c ON o.customer_id = c.customer_id
GROUP BY 1
"""

ORDER_LIFECYCLE_DURATIONS_SQL = """
SELECT order_id,
       (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3600e6 AS approval_hours,
       (epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 86400e6 AS handling_days,
       (epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)) / 86400e6
           AS transit_days,
       (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6
           AS total_days,
       (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400e6
           AS delay_days
FROM shop_orders
"""

LATE_RATE_BY_SELLER_SQL = f"""
WITH lab AS (SELECT order_id, {_LATE_CASE} AS is_late FROM shop_orders),
pairs AS (SELECT DISTINCT seller_id, order_id FROM order_items WHERE seller_id IS NOT NULL)
SELECT p.seller_id, count(*) AS labelled_orders,
       count(CASE WHEN l.is_late = 1 THEN 1 END) AS late_orders,
       count(CASE WHEN l.is_late = 1 THEN 1 END)::DOUBLE / count(*) AS late_share
FROM pairs p JOIN lab l ON p.order_id = l.order_id
WHERE l.is_late IS NOT NULL
GROUP BY 1
"""

MONTHLY_LATE_SHARE_SQL = f"""
SELECT CAST(year(order_estimated_delivery_date) AS INTEGER) AS estimate_year,
       CAST(month(order_estimated_delivery_date) AS INTEGER) AS estimate_month,
       count(*) AS labelled_orders,
       count(CASE WHEN is_late = 1 THEN 1 END) AS late_orders,
       count(CASE WHEN is_late = 1 THEN 1 END)::DOUBLE / count(*) AS late_share
FROM (SELECT order_estimated_delivery_date, {_LATE_CASE} AS is_late FROM shop_orders)
WHERE is_late IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
GROUP BY 1, 2
"""

REVIEW_SCORE_BY_LATENESS_SQL = f"""
SELECT l.is_late, count(*) AS reviews, avg(r.review_score::DOUBLE) AS average_score,
       count(CASE WHEN r.review_score <= 2 THEN 1 END)::DOUBLE / count(*) AS low_score_share
FROM order_reviews r
JOIN (SELECT order_id, {_LATE_CASE} AS is_late FROM shop_orders) l ON r.order_id = l.order_id
WHERE r.review_score BETWEEN 1 AND 5
GROUP BY 1
"""

TOP_SELLERS_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS INTEGER) AS rank,
       seller_id, revenue, items
FROM (SELECT seller_id, CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue,
             count(*) AS items
      FROM order_items WHERE seller_id IS NOT NULL GROUP BY 1)
ORDER BY revenue DESC, seller_id
LIMIT 10
"""

SELLER_DISPATCH_DELAYS_SQL = """
SELECT i.seller_id, count(*) AS dispatched_items,
       count(CASE WHEN o.order_delivered_carrier_date > i.shipping_limit_date THEN 1 END)
           AS late_dispatches,
       count(CASE WHEN o.order_delivered_carrier_date > i.shipping_limit_date THEN 1 END)::DOUBLE
           / count(*) AS late_share
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE i.seller_id IS NOT NULL AND i.shipping_limit_date IS NOT NULL
  AND o.order_delivered_carrier_date IS NOT NULL
GROUP BY 1
"""

CATEGORY_REVENUE_SQL = """
SELECT t.product_category_name_english, count(*) AS items, count(DISTINCT i.order_id) AS orders,
       CAST(coalesce(sum(i.price), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(sum(i.freight_value), 0) AS DECIMAL(22,2)) AS freight
FROM order_items i
LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
GROUP BY 1
"""

PAYMENT_TYPE_PROFILE_SQL = """
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       CAST(sum(payment_value) AS DECIMAL(22,2)) AS total_value,
       avg(payment_installments::DOUBLE) AS average_installments
FROM order_payments GROUP BY 1
"""

PAYMENT_RECONCILIATION_SQL = """
WITH it AS (SELECT order_id,
                   CAST(coalesce(sum(price), 0) + coalesce(sum(freight_value), 0)
                        AS DECIMAL(22,2)) AS item_total
            FROM order_items GROUP BY order_id),
pt AS (SELECT order_id, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(22,2)) AS payment_total
       FROM order_payments GROUP BY order_id)
SELECT o.order_id, CAST(coalesce(it.item_total, 0) AS DECIMAL(22,2)) AS item_total,
       CAST(coalesce(pt.payment_total, 0) AS DECIMAL(22,2)) AS payment_total,
       CAST(coalesce(pt.payment_total, 0) - coalesce(it.item_total, 0) AS DECIMAL(23,2))
           AS difference
FROM shop_orders o
LEFT JOIN it ON o.order_id = it.order_id
LEFT JOIN pt ON o.order_id = pt.order_id
WHERE coalesce(it.item_total, 0) <> coalesce(pt.payment_total, 0)
"""

LATEST_REVIEW_PER_ORDER_SQL = """
SELECT order_id, review_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp, n AS reviews_for_order
FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS n,
             row_number() OVER (PARTITION BY order_id
                                ORDER BY review_answer_timestamp DESC NULLS LAST,
                                         review_creation_date DESC NULLS LAST,
                                         review_id DESC NULLS LAST) AS rn
      FROM order_reviews WHERE order_id IS NOT NULL)
WHERE rn = 1
"""

ITEM_ROWS_DEDUP_SQL = "SELECT DISTINCT * FROM order_items"

LATE_RATE_BY_STATE_SQL = f"""
SELECT customer_state, count(*) AS labelled_orders,
       count(CASE WHEN is_late = 1 THEN 1 END) AS late_orders,
       count(CASE WHEN is_late = 1 THEN 1 END)::DOUBLE / count(*) AS late_share
FROM ({ML_ORDER_DATASET_SQL}) WHERE is_late IS NOT NULL
GROUP BY 1
"""

CITY_NAME_VARIANTS_SQL = """
WITH keyed AS (
  SELECT geolocation_state, geolocation_city,
         regexp_replace(trim(lower(strip_accents(geolocation_city)), ' \t\n\r'), '\\s+', ' ', 'g')
             AS city_key
  FROM geolocation
  WHERE geolocation_city IS NOT NULL AND geolocation_state IS NOT NULL)
SELECT geolocation_state, city_key, count(DISTINCT geolocation_city) AS spellings,
       count(*) AS rows
FROM keyed GROUP BY 1, 2
"""

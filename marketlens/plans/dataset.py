"""The order feature dataset: one row per order with its customer record.

Plan shape: orders join customers on ``customer_id`` first; the item and
payment rollups are each aggregated on ``order_id`` and then left-joined.
Both rollups come out of their shuffle hash-partitioned on ``order_id``,
so the two left joins share one partitioning and add only the exchange of
the (orders x customers) side.  Rolling up before joining is required for
correctness: joining items and payments first would multiply them.
Zero-fill happens after the joins, so the rollups themselves keep nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.time import calendar_columns, late_label, promised_delivery_days
from marketlens.operators.rollups import order_item_features, payment_features

ITEM_MEASURES: tuple[tuple[str, str], ...] = (
    ("number_of_items", "int"),
    ("unique_products", "int"),
    ("number_of_sellers", "int"),
    ("total_item_price", "decimal(22,2)"),
    ("average_item_price", "double"),
    ("maximum_item_price", "decimal(12,2)"),
    ("total_freight", "decimal(22,2)"),
)

PAYMENT_MEASURES: tuple[tuple[str, str], ...] = (
    ("payment_records", "int"),
    ("total_payment_value", "decimal(22,2)"),
    ("maximum_installments", "int"),
)

DATASET_COLUMNS: tuple[str, ...] = (
    "order_id", "customer_id", "customer_unique_id", "order_purchase_timestamp",
    "purchase_year", "purchase_month", "purchase_day_of_week", "purchase_hour",
    "promised_delivery_days", "customer_zip_code_prefix", "customer_city", "customer_state",
    *(n for n, _ in ITEM_MEASURES), *(n for n, _ in PAYMENT_MEASURES), "is_late",
)


def zero_fill(name: str, dtype: str) -> Column:
    """Replace a null measure by zero of the same type."""
    return F.coalesce(F.col(name), F.lit(0).cast(dtype)).cast(dtype).alias(name)


def order_features(orders: DataFrame) -> DataFrame:
    """Per-order columns derived from the order row alone (calendar, promise, label)."""
    return orders.select(
        "order_id", "customer_id", "order_purchase_timestamp",
        *calendar_columns("order_purchase_timestamp"),
        promised_delivery_days().alias("promised_delivery_days"),
        late_label().alias("is_late"),
    )


def order_customer_base(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order-level columns joined to the customer record: the dataset without rollups."""
    return order_features(orders).join(
        customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                         "customer_city", "customer_state"),
        "customer_id", "inner")


def attach_rollups(base: DataFrame, items: DataFrame, payments: DataFrame,
                   co_partitioned: bool = True) -> DataFrame:
    """Left-join the item and payment rollups to the base rows and zero-fill them."""
    item_rollup = order_item_features(items, co_partitioned)
    pay_rollup = payment_features(payments).select(
        "order_id", *(n for n, _ in PAYMENT_MEASURES))
    joined = (base.join(item_rollup, "order_id", "left")
              .join(pay_rollup, "order_id", "left"))
    return joined.select(
        "order_id", "customer_id", "customer_unique_id", "order_purchase_timestamp",
        "purchase_year", "purchase_month", "purchase_day_of_week", "purchase_hour",
        "promised_delivery_days", "customer_zip_code_prefix", "customer_city",
        "customer_state",
        *(zero_fill(n, t) for n, t in ITEM_MEASURES),
        *(zero_fill(n, t) for n, t in PAYMENT_MEASURES),
        F.col("is_late").cast("int").alias("is_late"),
    )


def ml_order_dataset(orders: DataFrame, customers: DataFrame, items: DataFrame,
                     payments: DataFrame, co_partitioned: bool = False) -> DataFrame:
    """Orders x customers, plus zero-filled item and payment rollups and the label.

    Pass ``co_partitioned=True`` when orders, items and payments come from
    tables bucketed alike on ``order_id`` (see ``plans.layout``): the rollups
    and their joins then run without shuffling those tables.
    """
    return attach_rollups(order_customer_base(orders, customers), items, payments,
                          co_partitioned)


def labeled_orders(dataset: DataFrame) -> DataFrame:
    """Dataset rows with a known label: the training set."""
    return dataset.where(F.col("is_late").isNotNull())


def target_distribution(dataset: DataFrame) -> DataFrame:
    """Orders per known label."""
    return (labeled_orders(dataset).groupBy("is_late")
            .agg(F.count(F.lit(1)).alias("order_count")))


def target_report(dataset: DataFrame) -> DataFrame:
    """Label counts named Late (1) or On Time (anything else), sorted by label."""
    return (target_distribution(dataset)
            .select("is_late",
                    F.when(F.col("is_late") == 1, "Late").otherwise("On Time").alias("label"),
                    "order_count")
            .orderBy(F.asc_nulls_last("is_late")))


def calendar_features(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", *calendar_columns("order_purchase_timestamp"))


def promised_days(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", promised_delivery_days().alias("promised_delivery_days"))


def late_labels(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", late_label().alias("is_late"))


# Equivalent SQL (DuckDB dialect, tables as views under their stored names).
def order_item_features_sql(items: str = "order_items") -> str:
    return f"""
SELECT order_id,
       CAST(count(*) AS INTEGER) AS number_of_items,
       CAST(count(DISTINCT product_id) AS INTEGER) AS unique_products,
       CAST(count(DISTINCT seller_id) AS INTEGER) AS number_of_sellers,
       CAST(sum(price) AS DECIMAL(22,2)) AS total_item_price,
       CAST(sum(price) AS DOUBLE) / NULLIF(count(price), 0) AS average_item_price,
       max(price) AS maximum_item_price,
       CAST(sum(freight_value) AS DECIMAL(22,2)) AS total_freight
FROM {items} GROUP BY order_id
"""


def payment_features_sql(payments: str = "order_payments") -> str:
    return f"""
SELECT order_id,
       CAST(count(*) AS INTEGER) AS payment_records,
       CAST(sum(payment_value) AS DECIMAL(22,2)) AS total_payment_value,
       max(payment_installments) AS maximum_installments,
       CAST(count(CASE WHEN payment_type = 'credit_card' THEN 1 END) AS INTEGER) AS credit_card_payments,
       CAST(count(CASE WHEN payment_type = 'voucher' THEN 1 END) AS INTEGER) AS voucher_payments,
       CAST(count(CASE WHEN payment_type = 'boleto' THEN 1 END) AS INTEGER) AS boleto_payments,
       CAST(count(CASE WHEN payment_type = 'debit_card' THEN 1 END) AS INTEGER) AS debit_card_payments
FROM {payments} GROUP BY order_id
"""


def ml_order_dataset_sql(orders: str = "shop_orders", customers: str = "customers",
                         items: str = "order_items", payments: str = "order_payments") -> str:
    return f"""
WITH items AS ({order_item_features_sql(items)}),
     pays AS ({payment_features_sql(payments)})
SELECT o.order_id, o.customer_id, c.customer_unique_id, o.order_purchase_timestamp,
       CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
       CAST(month(o.order_purchase_timestamp) AS INTEGER) AS purchase_month,
       CAST(dayofweek(o.order_purchase_timestamp) AS INTEGER) AS purchase_day_of_week,
       CAST(hour(o.order_purchase_timestamp) AS INTEGER) AS purchase_hour,
       (epoch_us(o.order_estimated_delivery_date) - epoch_us(o.order_purchase_timestamp))
           / 86400e6 AS promised_delivery_days,
       c.customer_zip_code_prefix, c.customer_city, c.customer_state,
       coalesce(i.number_of_items, 0) AS number_of_items,
       coalesce(i.unique_products, 0) AS unique_products,
       coalesce(i.number_of_sellers, 0) AS number_of_sellers,
       coalesce(i.total_item_price, 0) AS total_item_price,
       coalesce(i.average_item_price, 0) AS average_item_price,
       coalesce(i.maximum_item_price, 0) AS maximum_item_price,
       coalesce(i.total_freight, 0) AS total_freight,
       coalesce(p.payment_records, 0) AS payment_records,
       coalesce(p.total_payment_value, 0) AS total_payment_value,
       coalesce(p.maximum_installments, 0) AS maximum_installments,
       CASE WHEN o.order_delivered_customer_date IS NULL THEN NULL
            WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1
            ELSE 0 END AS is_late
FROM {orders} o
JOIN {customers} c ON o.customer_id = c.customer_id
LEFT JOIN items i ON o.order_id = i.order_id
LEFT JOIN pays p ON o.order_id = p.order_id
"""


ORDER_ITEM_FEATURES_SQL = order_item_features_sql()
PAYMENT_FEATURES_SQL = payment_features_sql()
ML_ORDER_DATASET_SQL = ml_order_dataset_sql()

LABELED_ORDERS_SQL = f"SELECT * FROM ({ML_ORDER_DATASET_SQL}) WHERE is_late IS NOT NULL"

TARGET_DISTRIBUTION_SQL = f"""
SELECT is_late, count(*) AS order_count FROM ({ML_ORDER_DATASET_SQL})
WHERE is_late IS NOT NULL GROUP BY is_late
"""

TARGET_REPORT_SQL = f"""
SELECT is_late, CASE WHEN is_late = 1 THEN 'Late' ELSE 'On Time' END AS label, order_count
FROM ({TARGET_DISTRIBUTION_SQL}) ORDER BY is_late
"""

CALENDAR_FEATURES_SQL = """
SELECT order_id,
       CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month,
       CAST(dayofweek(order_purchase_timestamp) AS INTEGER) AS purchase_day_of_week,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS purchase_hour
FROM shop_orders
"""

PROMISED_DELIVERY_DAYS_SQL = """
SELECT order_id,
       (epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp))
           / 86400e6 AS promised_delivery_days
FROM shop_orders
"""

LATE_LABEL_SQL = """
SELECT order_id,
       CASE WHEN order_delivered_customer_date IS NULL THEN NULL
            WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1
            ELSE 0 END AS is_late
FROM shop_orders
"""

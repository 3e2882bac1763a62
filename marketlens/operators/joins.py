"""Order-level joins: customers, items and the two rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.rollups import payment_features


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner N:1 join on customer_id; orders without a customer record drop out."""
    return (orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
            .join(customers.select("customer_id", "customer_city", "customer_state"),
                  "customer_id", "inner")
            .select("order_id", "order_status", "order_purchase_timestamp",
                    "customer_city", "customer_state"))


def orders_with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Inner 1:N join: one row per item whose order exists."""
    return (orders.select("order_id", "order_status")
            .join(items.select("order_id", "product_id", "seller_id", "price", "freight_value"),
                  "order_id", "inner")
            .select("order_id", "order_status", "product_id", "seller_id", "price",
                    "freight_value"))


def orders_with_item_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every order with its item rollup; rolled up before joining so nothing multiplies."""
    rollup = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("number_of_items"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
        F.count_distinct("product_id").alias("unique_products"),
        F.count_distinct("seller_id").alias("number_of_sellers"),
    )
    return (orders.select("order_id", "order_status", "order_purchase_timestamp")
            .join(rollup, "order_id", "left")
            .select("order_id", "order_status", "order_purchase_timestamp",
                    "number_of_items", F.col("total_price").alias("total_item_price"),
                    "total_freight", "unique_products", "number_of_sellers"))


def orders_with_payment_features(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order with its payment rollup; unpaid orders keep null measures."""
    rollup = payment_features(payments)
    return orders.select("order_id").join(rollup, "order_id", "left")


def orphan_rows(child: DataFrame, parent: DataFrame, key: str,
                parent_key: str | None = None) -> DataFrame:
    """Child rows whose key is null or matches no parent key (all child columns).

    Written as a left anti join, which keeps null keys because null never
    matches; Spark does not derive an anti join from a left join plus a
    null test, so this form avoids materialising the joined rows.
    """
    pk = parent_key or key
    keys = parent.select(F.col(pk).alias(key))
    return child.join(keys, key, "left_anti").select(*child.columns)


# Equivalent SQL (DuckDB dialect, tables as views under their stored names).
ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.order_id, o.order_status, o.order_purchase_timestamp, c.customer_city, c.customer_state
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
"""

ORDERS_WITH_ITEMS_SQL = """
SELECT o.order_id, o.order_status, i.product_id, i.seller_id, i.price, i.freight_value
FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
"""

ORDERS_WITH_ITEM_FEATURES_SQL = """
WITH r AS (SELECT order_id, count(*) AS number_of_items,
                  CAST(sum(price) AS DECIMAL(22,2)) AS total_item_price,
                  CAST(sum(freight_value) AS DECIMAL(22,2)) AS total_freight,
                  count(DISTINCT product_id) AS unique_products,
                  count(DISTINCT seller_id) AS number_of_sellers
           FROM order_items GROUP BY order_id)
SELECT o.order_id, o.order_status, o.order_purchase_timestamp, r.number_of_items,
       r.total_item_price, r.total_freight, r.unique_products, r.number_of_sellers
FROM shop_orders o LEFT JOIN r ON o.order_id = r.order_id
"""

ORDERS_WITH_PAYMENT_FEATURES_SQL = """
WITH r AS (SELECT order_id,
                  CAST(count(*) AS INTEGER) AS payment_records,
                  CAST(sum(payment_value) AS DECIMAL(22,2)) AS total_payment_value,
                  max(payment_installments) AS maximum_installments,
                  CAST(count(CASE WHEN payment_type = 'credit_card' THEN 1 END) AS INTEGER) AS c1,
                  CAST(count(CASE WHEN payment_type = 'voucher' THEN 1 END) AS INTEGER) AS c2,
                  CAST(count(CASE WHEN payment_type = 'boleto' THEN 1 END) AS INTEGER) AS c3,
                  CAST(count(CASE WHEN payment_type = 'debit_card' THEN 1 END) AS INTEGER) AS c4
           FROM order_payments GROUP BY order_id)
SELECT o.order_id, r.payment_records, r.total_payment_value, r.maximum_installments,
       r.c1 AS credit_card_payments, r.c2 AS voucher_payments, r.c3 AS boleto_payments,
       r.c4 AS debit_card_payments
FROM shop_orders o LEFT JOIN r ON o.order_id = r.order_id
"""

ORPHAN_ROWS_SQL = """
SELECT i.* FROM order_items i
WHERE i.order_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
"""

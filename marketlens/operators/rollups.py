"""Per-order rollups of item and payment rows.

Every rollup is one ``groupBy("order_id").agg(...)``: Spark aggregates
partially before the shuffle, so a hot order id costs one partial row per
map task.  Distinct counts use ``count_distinct``, which Spark plans as a
two-level aggregation (distinct pairs first), so no group's values are
ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Payment types counted by the payment rollup, as (output column, exact stored text).
PAYMENT_TYPE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("credit_card_payments", "credit_card"),
    ("voucher_payments", "voucher"),
    ("boleto_payments", "boleto"),
    ("debit_card_payments", "debit_card"),
)


def _rows():
    return F.count(F.lit(1))


def mean_of_money(col: str):
    """Exact decimal sum over the non-null count, as a double (null when none)."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def order_totals(items: DataFrame) -> DataFrame:
    """Item count, total price and total freight per order id (null ids grouped)."""
    return items.groupBy("order_id").agg(
        _rows().alias("number_of_items"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
    )


def order_distinct_counts(items: DataFrame) -> DataFrame:
    """Distinct non-null products and sellers per order id."""
    return items.groupBy("order_id").agg(
        F.count_distinct("product_id").alias("unique_products"),
        F.count_distinct("seller_id").alias("number_of_sellers"),
    )


def order_item_features(items: DataFrame, co_partitioned: bool = False) -> DataFrame:
    """The item rollup: counts, distinct counts, sums, mean and maximum price.

    With ``co_partitioned`` (items already hash-partitioned on ``order_id``,
    e.g. read from tables bucketed on it) items are first summed per product
    and per seller of an order, then per order.  Both steps keep the input's
    partitioning, so the whole rollup reads the items once and runs without a
    shuffle, whereas ``count_distinct`` expands rows and must repartition them.
    """
    if co_partitioned:
        return _item_features_co_partitioned(items)
    return items.groupBy("order_id").agg(
        _rows().cast("int").alias("number_of_items"),
        F.count_distinct("product_id").cast("int").alias("unique_products"),
        F.count_distinct("seller_id").cast("int").alias("number_of_sellers"),
        F.sum("price").alias("total_item_price"),
        mean_of_money("price").alias("average_item_price"),
        F.max("price").alias("maximum_item_price"),
        F.sum("freight_value").alias("total_freight"),
    )


def _item_features_co_partitioned(items: DataFrame) -> DataFrame:
    """Count every item under its product and under its seller; only the former carries its amounts."""
    entries = F.array(
        F.struct(F.lit(True).alias("_of_product"), F.col("product_id").alias("_id"), "price", "freight_value"),
        F.struct(F.lit(False).alias("_of_product"), F.col("seller_id").alias("_id"),
                 F.lit(None).alias("price"), F.lit(None).alias("freight_value")))
    per_id = items.select("order_id", F.inline(entries)).groupBy("order_id", "_of_product", "_id").agg(
        _rows().alias("_rows"), F.count("price").alias("_prices"), F.sum("price").alias("_price"),
        F.max("price").alias("_highest"), F.sum("freight_value").alias("_freight"))
    of_product, known = F.col("_of_product"), F.col("_id").isNotNull()
    # A sum of sums has a wider type than the sum it stands for.
    price, freight = [F.sum(c).cast(per_id.schema[c].dataType) for c in ("_price", "_freight")]
    return per_id.groupBy("order_id").agg(
        F.sum(F.when(of_product, F.col("_rows"))).cast("int").alias("number_of_items"),
        F.count_if(of_product & known).cast("int").alias("unique_products"),
        F.count_if(~of_product & known).cast("int").alias("number_of_sellers"),
        price.alias("total_item_price"),
        F.try_divide(price.cast("double"), F.sum("_prices")).alias("average_item_price"),
        F.max("_highest").alias("maximum_item_price"),
        freight.alias("total_freight"),
    )


def _type_counts():
    return [F.count_if(F.col("payment_type") == v).cast("int").alias(name)
            for name, v in PAYMENT_TYPE_COLUMNS]


def payment_type_counts(payments: DataFrame) -> DataFrame:
    """Rows per exact payment type per order; other types and nulls count nowhere."""
    return payments.groupBy("order_id").agg(*_type_counts())


def payment_features(payments: DataFrame) -> DataFrame:
    """The payment rollup: row count, total value, most installments and type counts."""
    return payments.groupBy("order_id").agg(
        _rows().cast("int").alias("payment_records"),
        F.sum("payment_value").alias("total_payment_value"),
        F.max("payment_installments").cast("int").alias("maximum_installments"),
        *_type_counts(),
    )


# Equivalent SQL (DuckDB dialect, tables as views under their stored names).
ORDER_TOTALS_SQL = """
SELECT order_id, count(*) AS number_of_items,
       CAST(sum(price) AS DECIMAL(22,2)) AS total_price,
       CAST(sum(freight_value) AS DECIMAL(22,2)) AS total_freight
FROM order_items GROUP BY order_id
"""

ORDER_DISTINCT_COUNTS_SQL = """
SELECT order_id, count(DISTINCT product_id) AS unique_products,
       count(DISTINCT seller_id) AS number_of_sellers
FROM order_items GROUP BY order_id
"""

PAYMENT_TYPE_COUNTS_SQL = """
SELECT order_id,
       CAST(count(CASE WHEN payment_type = 'credit_card' THEN 1 END) AS INTEGER) AS credit_card_payments,
       CAST(count(CASE WHEN payment_type = 'voucher' THEN 1 END) AS INTEGER) AS voucher_payments,
       CAST(count(CASE WHEN payment_type = 'boleto' THEN 1 END) AS INTEGER) AS boleto_payments,
       CAST(count(CASE WHEN payment_type = 'debit_card' THEN 1 END) AS INTEGER) AS debit_card_payments
FROM order_payments GROUP BY order_id
"""

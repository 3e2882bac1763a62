"""Profiles of keys, duplicates and join fan-out, exact and approximate.

Every profile is a global or grouped aggregate: each map task reduces its
rows to partial counts before anything moves, so a profile over a huge
table shuffles a few rows per task (exact distinct counts shuffle the
distinct values, hash-partitioned, never gathered into one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.quality import in_listed_order


def _rows():
    return F.count(F.lit(1))


def order_count(orders: DataFrame) -> DataFrame:
    return orders.agg(_rows().alias("number_of_orders"))


def key_profile(frames: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows against distinct non-null keys, one row per (name, frame, key column)."""
    return in_listed_order([
        df.agg(_rows().alias("total_rows"), F.count_distinct(key).alias("unique_keys"))
        .select(F.lit(name).alias("table_name"), "total_rows", "unique_keys")
        for name, df, key in frames])


def composite_key_profile(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows against distinct key tuples; a tuple with nulls still counts.

    ``count(DISTINCT a, b)`` would skip tuples holding a null, so the key is
    wrapped in a struct, which is itself never null.
    """
    return df.agg(_rows().alias("total_rows"),
                  F.count_distinct(F.struct(*key)).alias("unique_rows"))


def review_key_profile(reviews: DataFrame) -> DataFrame:
    """Several candidate keys of the review table checked in one pass."""
    return reviews.agg(_rows().alias("total_rows"),
                       F.count_distinct("review_id").alias("unique_review_ids"),
                       F.count_distinct("order_id").alias("unique_order_ids"))


def join_fanout(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order rows before, and joined rows after, the 1:N join to items.

    The joined count is computed without materialising the join: rows are
    counted per order id on both sides and the products summed, in one
    aggregate over the per-order counts.
    """
    item_counts = items.groupBy("order_id").agg(_rows().alias("n_items"))
    order_counts = orders.groupBy("order_id").agg(_rows().alias("n_orders"))
    return (order_counts.join(item_counts, "order_id", "left")
            .agg(F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("number_of_orders"),
                 F.coalesce(F.sum(F.col("n_orders") * F.coalesce(F.col("n_items"), F.lit(0))),
                            F.lit(0)).cast("bigint").alias("rows_after_join")))


def exact_duplicate_profile(frames: list[tuple[str, DataFrame]]) -> DataFrame:
    """Rows, distinct rows (all columns, nulls equal) and repeats per table."""
    parts = []
    for name, df in frames:
        parts.append(df.agg(_rows().alias("rows"),
                            F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "rows", "distinct_rows",
                             (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")))
    return in_listed_order(parts)


def preview(df: DataFrame, n: int = 10, order_by: str | None = None) -> DataFrame:
    """Any ``n`` rows; ordered by a unique key when a repeatable sample is wanted."""
    return (df.orderBy(order_by) if order_by else df).limit(n)


# Relative standard deviation of the HyperLogLog++ sketches: about 1 %, so
# estimates stay well inside a 5 % error bound.
APPROX_RSD = 0.01


def approx_key_profile(frames: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Exact rows and sketched distinct counts per (table, column)."""
    return in_listed_order([
        df.agg(_rows().alias("total_rows"),
               F.approx_count_distinct(col, APPROX_RSD).cast("double").alias("approx_distinct"))
        .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                "total_rows", "approx_distinct")
        for table, col, df in frames])


def approx_distinct_by_group(df: DataFrame, group: str, value: str,
                             rows_name: str, approx_name: str) -> DataFrame:
    """Exact rows and a sketched distinct count of ``value`` per group."""
    return df.groupBy(group).agg(
        _rows().alias(rows_name),
        F.approx_count_distinct(value, APPROX_RSD).cast("double").alias(approx_name))


def approx_quantiles(values: DataFrame, column: str, probabilities: list[float],
                     accuracy: int = 100_000) -> DataFrame:
    """Greenwald-Khanna quantile estimates, one row per probability.

    ``percentile_approx`` keeps a mergeable summary per partition, so the
    estimate is computed in one pass without sorting; its rank error is at
    most ``count / accuracy``.
    """
    est = values.agg(F.percentile_approx(column, probabilities, accuracy).alias("q"))
    return est.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in probabilities]).alias("probability"),
        F.col("q").cast("array<double>").alias("value"))).alias("z")).select(
        F.col("z.probability").alias("probability"), F.col("z.value").alias("value"))


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with their share.

    Counting is a partial-then-final aggregate: each task pre-counts its own
    rows, so even a value that holds a third of the table costs one partial
    row per task.  The share uses exact counts, so it meets any tolerance,
    and at most ``1 / min_share`` values can qualify.  The table's row count
    is one scalar taken first.
    """
    total = df.count()
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(_rows().alias("n"))
    if total == 0:
        return counts.select(column, F.lit(None).cast("double").alias("approx_share")).where(
            F.lit(False))
    return (counts.where(F.col("n") >= F.lit(min_share * total))
            .select(column, (F.col("n") / F.lit(float(total))).alias("approx_share")))


# Equivalent SQL (DuckDB dialect, tables as views under their stored names).
ORDER_COUNT_SQL = "SELECT count(*) AS number_of_orders FROM shop_orders"

KEY_PROFILE_SQL = """
SELECT 'shop_orders' AS table_name, count(*) AS total_rows, count(DISTINCT order_id) AS unique_keys
FROM shop_orders
UNION ALL
SELECT 'customers', count(*), count(DISTINCT customer_id) FROM customers
UNION ALL
SELECT 'products', count(*), count(DISTINCT product_id) FROM products
"""

COMPOSITE_KEY_PROFILE_SQL = """
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items))
           AS unique_rows
FROM order_items
"""

REVIEW_KEY_PROFILE_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT review_id) AS unique_review_ids,
       count(DISTINCT order_id) AS unique_order_ids
FROM order_reviews
"""

JOIN_FANOUT_SQL = """
SELECT (SELECT count(*) FROM shop_orders) AS number_of_orders,
       (SELECT count(*) FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id)
           AS rows_after_join
"""

EXACT_DUPLICATE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows, "
    f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) "
    f"AS repeated_rows"
    for name in ("customers", "geolocation", "products", "sellers", "category_translation",
                 "shop_orders", "order_items", "order_payments", "order_reviews"))

PREVIEW_SQL = "SELECT * FROM shop_orders ORDER BY order_id LIMIT 10"

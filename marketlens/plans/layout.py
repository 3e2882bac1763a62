"""Physical layouts: order tables bucketed alike on order_id, and dataset snapshots.

Bucketing the four order tables on ``order_id`` with one bucket count lets
later joins and per-order rollups on ``order_id`` read co-partitioned files
with no shuffle.  Rows are hash-partitioned on the bucket key before the
write, with the same hash Spark uses for buckets, so each task writes one
file per bucket instead of one per (task, bucket).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.quality import in_listed_order
from marketlens.session import read_if_stored, sql_string
from marketlens.plans.dataset import DATASET_COLUMNS, ITEM_MEASURES, PAYMENT_MEASURES

ORDER_TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews")
PURCHASE_MONTH = "purchase_month"

_BUCKET_ID = r"_([0-9]+)\.c[0-9]+"


def write_clustered(spark: SparkSession, frames: dict[str, DataFrame], root: str,
                    buckets: int, database: str) -> list[str]:
    """Write the order tables bucketed on order_id; orders also split by purchase month."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} "
              f"LOCATION {sql_string(os.path.join(root, '_catalog'))}")
    names = []
    for name in ORDER_TABLES:
        df = frames[name]
        if name == "shop_orders":
            df = df.withColumn(PURCHASE_MONTH,
                               F.substring(F.col("order_purchase_timestamp").cast("string"), 1, 7))
        writer = (df.repartition(buckets, "order_id").write.mode("overwrite")
                  .format("parquet").option("path", os.path.join(root, name))
                  .bucketBy(buckets, "order_id").sortBy("order_id"))
        if name == "shop_orders":
            writer = writer.partitionBy(PURCHASE_MONTH)
        writer.saveAsTable(f"{database}.{name}")
        names.append(name)
    return names


def bucket_report(spark: SparkSession, database: str) -> DataFrame:
    """Per stored table: rows, and order ids whose rows sit in more than one bucket."""
    parts = []
    for name in ORDER_TABLES:
        stored = spark.table(f"{database}.{name}")
        bucket = F.regexp_extract(F.col("_metadata.file_name"), _BUCKET_ID, 1)
        per_order = (stored.select("order_id", bucket.alias("b"))
                     .groupBy("order_id").agg(F.count(F.lit(1)).alias("n"),
                                              F.count_distinct("b").alias("buckets")))
        parts.append(per_order.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count_if(F.col("buckets") > 1).alias("orders_split"))
            .select(F.lit(name).alias("table_name"), "row_count", "orders_split"))
    return in_listed_order(parts)


def clustered_layout(spark: SparkSession, frames: dict[str, DataFrame], root: str,
                     buckets: int | None = None) -> DataFrame:
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    database = f"layout_{uuid.uuid4().hex[:10]}"
    write_clustered(spark, frames, root, buckets, database)
    return bucket_report(spark, database)


def read_clustered(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The bucketed order tables written by :func:`write_clustered`, by name and with their own columns."""
    return {name: spark.table(f"{database}.{name}").drop(PURCHASE_MONTH) for name in ORDER_TABLES}


def write_dataset_snapshot(dataset: DataFrame, folder: str) -> str:
    """Write the dataset split by (purchase_year, purchase_month) into a new version folder.

    Each write goes to a fresh version folder.  Once it has committed, a row with
    the next number is added to the ``_CURRENT`` list, so a rewrite replaces the
    whole earlier content, readers never see a partial one, and a stop at any
    moment leaves the earlier version published.
    Rows are gathered by month before the write, in pieces of bounded size, so
    a month gets a few full files rather than one from every task.
    """
    version = os.path.join(folder, f"v-{uuid.uuid4().hex[:12]}")
    (dataset.hint("rebalance", "purchase_year", "purchase_month")
     .write.mode("error").option("compression", "zstd").partitionBy("purchase_year", "purchase_month").parquet(version))
    spark = dataset.sparkSession
    pointers = os.path.join(folder, "_CURRENT")
    earlier = read_if_stored(spark, pointers)
    number = 1 if earlier is None else earlier.agg(F.max("number")).first()[0] + 1
    spark.createDataFrame([(version, number)], "version string, number bigint").write.mode("append").parquet(pointers)
    return version


def read_dataset_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The published snapshot, with the dataset's column order and types."""
    version = spark.read.parquet(os.path.join(folder, "_CURRENT")).agg(F.max_by("version", "number")).first()[0]
    stored = spark.read.parquet(version)
    types = dict(ITEM_MEASURES + PAYMENT_MEASURES)
    types.update({"purchase_year": "int", "purchase_month": "int"})
    return stored.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                           for c in DATASET_COLUMNS])


# Equivalent SQL (DuckDB dialect, tables as views under their stored names).
CLUSTERED_LAYOUT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, CAST(0 AS BIGINT) AS orders_split "
    f"FROM {name}" for name in ORDER_TABLES)

"""Keep an order dataset current as item and payment rows arrive in batches.

Every batch writes only folders of its own: the rows it brought, filed by the
purchase month of their order, and the dataset rows of the orders it touches,
recomputed from all rows received so far.  Reading takes each order's row that
rests on the most received rows.  A stop at any point therefore loses nothing
that was there before, and running the batch again completes it.  A batch reads
the months its orders fall in and no others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.plans.dataset import DATASET_COLUMNS, attach_rollups, order_customer_base, order_features
from marketlens.session import stored

BATCH = "batch"
MONTH = "month"
RECEIVED = "rows_received"
SOURCE = "source"


class IncrementalDataset:
    """A stored order dataset under ``root`` maintained by per-batch merges."""

    def __init__(self, spark: SparkSession, root: str, orders: DataFrame, customers: DataFrame,
                 item_schema: T.StructType, payment_schema: T.StructType):
        self.spark = spark
        self.orders = orders
        self.customers = customers
        self.schemas = {"order_items": item_schema, "order_payments": payment_schema}
        self.table = os.path.join(root, "dataset")
        self.base = os.path.join(root, "base")
        self.lists = os.path.join(root, "lists")
        self.received = os.path.join(root, "received")

    def initialize(self) -> None:
        """Store the order-and-customer columns by purchase month, and the dataset before any batch.

        Repeated rows of an order are filed together under its first month; 0 stands for no purchase time.
        """
        base = order_customer_base(self.orders, self.customers)
        own = F.coalesce(F.col("purchase_year") * 100 + F.col("purchase_month"), F.lit(0)).cast("int")
        repeated = stored(order_features(self.orders).groupBy("order_id")
                          .agg(F.count(F.lit(1)).alias("_n"), F.min(own).alias("_first"))
                          .where("_n > 1").select("order_id", "_first"), self.lists)
        (base.join(repeated, "order_id", "left").withColumn(MONTH, F.coalesce("_first", own)).drop("_first")
         .hint("rebalance", MONTH).write.mode("error").option("compression", "zstd").partitionBy(MONTH).parquet(self.base))
        # Spark plans no join with rows that it knows to be none.
        nothing = [self.spark.createDataFrame([], s).limit(0) for s in self.schemas.values()]
        first = attach_rollups(self.spark.read.parquet(self.base).drop(MONTH), *nothing)
        (first.withColumn(RECEIVED, F.lit(0).cast("long")).write.mode("error").option("compression", "zstd")
         .parquet(os.path.join(self.table, f"{BATCH}=-1")))

    def _record(self, batch_id: int, items: DataFrame, payments: DataFrame) -> None:
        """File a batch's rows under its id, by table and by the month of their order (none for unknown orders).

        Both tables look their months up together, so the stored orders are read once.
        """
        months = self.spark.read.parquet(self.base).groupBy("order_id").agg(F.min(MONTH).alias(MONTH))
        items, payments = [rows.select(*self.schemas[name].fieldNames(), F.lit(name).alias(SOURCE))
                           for name, rows in (("order_items", items), ("order_payments", payments))]
        (items.unionByName(payments, allowMissingColumns=True).join(months, "order_id", "left")
         .hint("rebalance", SOURCE, MONTH).write.mode("overwrite").option("compression", "zstd")
         .partitionBy(SOURCE, MONTH).parquet(os.path.join(self.received, f"{BATCH}={batch_id}")))

    def _received(self, fields: list[T.StructField]) -> DataFrame:
        """These columns of all rows received so far, with their batch, table and month."""
        filed = [T.StructField(BATCH, T.IntegerType()), T.StructField(SOURCE, T.StringType()),
                 T.StructField(MONTH, T.IntegerType())]
        return self.spark.read.schema(T.StructType([*fields, *filed])).parquet(self.received)

    def rows_received(self, name: str) -> DataFrame:
        """All rows of a table received so far, with their batch and month."""
        return self._received(self.schemas[name].fields).where(F.col(SOURCE) == name).drop(SOURCE)

    def apply_batch(self, batch_id: int, items: DataFrame, payments: DataFrame) -> None:
        """Record one batch and write the dataset rows of the orders it touches."""
        self._record(batch_id, items, payments)
        everything = {name: self.rows_received(name) for name in self.schemas}
        touched = (self._received([self.schemas["order_items"]["order_id"]])
                   .where((F.col(BATCH) == batch_id) & F.col(MONTH).isNotNull()).select("order_id", MONTH))
        # One small number per purchase month that the batch touches.
        months = [r[0] for r in touched.select(MONTH).distinct().collect()]
        ids = touched.select("order_id").distinct()
        of_touched = [rows.where(F.col(MONTH).isin(months)).drop(BATCH, MONTH).join(ids, "order_id", "left_semi")
                      for rows in everything.values()]
        base = (self.spark.read.parquet(self.base).where(F.col(MONTH).isin(months)).drop(MONTH)
                .join(ids, "order_id", "left_semi"))
        merged = attach_rollups(base, *of_touched)
        # Each received row counts in one of the two rollups.
        received = (F.col("number_of_items") + F.col("payment_records")).cast("long")
        (merged.withColumn(RECEIVED, received).write.mode("overwrite").option("compression", "zstd")
         .parquet(os.path.join(self.table, f"{BATCH}={batch_id}")))

    def read(self) -> DataFrame:
        """The current dataset: each order as it was written with the most received rows."""
        newest = Window.partitionBy("order_id").orderBy(F.desc(RECEIVED), F.desc(BATCH))
        return (self.spark.read.parquet(self.table).withColumn("place", F.rank().over(newest))
                .where("place = 1").select(*DATASET_COLUMNS))

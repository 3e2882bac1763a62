"""Streaming jobs: running counts, per-order totals, daily counts and deduplication.

Sources are folders of Parquet files that arrive over time, read with
``readStream`` (files are taken in arrival order, ``maxFilesPerTrigger`` at
a time).  Aggregates run in ``update`` mode and no watermark is set, so a
row that arrives long after newer ones still updates its own group: the
groups here (labels, days, orders) are kept in the state store for good,
which is bounded for labels and days and grows with orders for per-order
totals (use the RocksDB state store provider at scale).

Results go to an *upsert log*: each micro-batch writes its changed groups
to ``<sink>/batch_id=<n>``, overwriting that folder, so a batch replayed
after a failure rewrites the same rows instead of adding new ones.  The
current result is the row of the latest batch per key; ``compact_upsert_log``
folds old batches into a snapshot so reads stay proportional to the state,
not to the number of batches run.  Progress lives in
the checkpoint folder; restarting with the same checkpoint resumes without
counting any row twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.time import late_label
from marketlens.session import read_if_stored

BATCH = "batch_id"


def read_arrivals(spark: SparkSession, source: str, schema: T.StructType,
                  files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _upsert_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"{BATCH}={batch_id}"))
    return write


def run_until_caught_up(stream: DataFrame, sink: str, checkpoint: str, mode: str = "update",
                        upsert: bool = True) -> StreamingQuery:
    """Process every file available now, then stop (resumable from ``checkpoint``)."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if upsert:
        writer = writer.foreachBatch(_upsert_writer(sink))
    else:
        writer = writer.format("parquet").option("path", sink)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


SNAPSHOTS = "_snapshots"


def _current_snapshot(spark: SparkSession, sink: str) -> tuple[str, int] | None:
    pointers = read_if_stored(spark, os.path.join(sink, SNAPSHOTS, "_CURRENT"))
    if pointers is None:
        return None
    path, upto = pointers.agg(F.max_by("path", "upto"), F.max("upto")).first()
    return path, int(upto)


def _log_rows(spark: SparkSession, sink: str, keys: list[str], values: list[str]) -> DataFrame | None:
    """Snapshot rows plus the batches written after it (older folders are pruned)."""
    log = read_if_stored(spark, sink)
    snap = _current_snapshot(spark, sink)
    if snap is None:
        return log
    snapshot = spark.read.parquet(snap[0])
    if log is None:
        return snapshot
    newer = log.where(F.col(BATCH) > snap[1]).select(*keys, *values, BATCH)
    return snapshot.select(*keys, *values, BATCH).unionByName(newer)


def latest_per_key(spark: SparkSession, sink: str, keys: list[str],
                   schema: T.StructType) -> DataFrame:
    """Current state of an upsert log: the latest batch's row for each key."""
    values = [f.name for f in schema.fields if f.name not in keys]
    log = _log_rows(spark, sink, keys, values)
    if log is None:
        return spark.createDataFrame([], schema)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values]).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields])


def compact_upsert_log(spark: SparkSession, sink: str, keys: list[str],
                       schema: T.StructType) -> str:
    """Fold the log into a snapshot so readers stop scanning old batch folders.

    The snapshot holds the latest row per key tagged with the newest batch id
    it covers; it is written to a new folder and then published by adding it to
    a list whose newest entry counts.  Readers combine it with the batch folders written after it
    (older ones are skipped by partition pruning); the stream keeps writing
    batch folders as before.  Old folders are left for the operator to remove.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    log = _log_rows(spark, sink, keys, values)
    if log is None:
        return ""
    upto = log.agg(F.max(BATCH)).collect()[0][0]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("v"))
    path = os.path.join(sink, SNAPSHOTS, f"v-{uuid.uuid4().hex[:12]}")
    latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values],
                  F.lit(upto).cast("int").alias(BATCH)).write.mode("error").parquet(path)
    spark.createDataFrame([(path, int(upto))], "path string, upto bigint") \
        .write.mode("append").parquet(os.path.join(sink, SNAPSHOTS, "_CURRENT"))
    return path


# ---------------------------------------------------------------- the four jobs

LABEL_COUNTS = T.StructType([T.StructField("is_late", T.IntegerType()),
                             T.StructField("order_count", T.LongType())])

ORDER_TOTALS = T.StructType([T.StructField("order_id", T.StringType()),
                             T.StructField("number_of_items", T.LongType()),
                             T.StructField("total_price", T.DecimalType(22, 2)),
                             T.StructField("total_freight", T.DecimalType(22, 2))])

DAILY_ORDERS = T.StructType([T.StructField("purchase_date", T.DateType()),
                             T.StructField("orders", T.LongType()),
                             T.StructField("delivered_orders", T.LongType())])


def label_counts(orders: DataFrame) -> DataFrame:
    return orders.groupBy(late_label().alias("is_late")).agg(
        F.count(F.lit(1)).alias("order_count"))


def item_order_totals(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("number_of_items"),
        F.sum("price").alias("total_price"), F.sum("freight_value").alias("total_freight"))


def daily_orders(orders: DataFrame) -> DataFrame:
    ts: Column = F.col("order_purchase_timestamp")
    return (orders.where(ts.isNotNull())
            .groupBy(F.to_date(ts).alias("purchase_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("order_delivered_customer_date").isNotNull())
                 .alias("delivered_orders")))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Exact repeats dropped, however late they arrive (state keyed by the whole row)."""
    return rows.dropDuplicates()


def stream_label_counts(spark: SparkSession, source: str, schema: T.StructType, sink: str,
                        checkpoint: str, files_per_trigger: int | None = None) -> StreamingQuery:
    return run_until_caught_up(label_counts(read_arrivals(spark, source, schema,
                                                          files_per_trigger)), sink, checkpoint)


def stream_order_totals(spark: SparkSession, source: str, schema: T.StructType, sink: str,
                        checkpoint: str, files_per_trigger: int | None = None) -> StreamingQuery:
    return run_until_caught_up(item_order_totals(read_arrivals(spark, source, schema,
                                                               files_per_trigger)), sink, checkpoint)


def stream_daily_orders(spark: SparkSession, source: str, schema: T.StructType, sink: str,
                        checkpoint: str, files_per_trigger: int | None = None) -> StreamingQuery:
    return run_until_caught_up(daily_orders(read_arrivals(spark, source, schema,
                                                          files_per_trigger)), sink, checkpoint)


def stream_distinct_rows(spark: SparkSession, source: str, schema: T.StructType, sink: str,
                         checkpoint: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Append distinct rows to a Parquet table (the file sink commits exactly once)."""
    return run_until_caught_up(distinct_rows(read_arrivals(spark, source, schema,
                                                           files_per_trigger)),
                               sink, checkpoint, mode="append", upsert=False)

"""An orders table kept current from exports that arrive late, out of order or twice.

Merging an export only adds its rows to a log, so it costs what the export
holds, and a merge that was stopped can simply be run again.  Reading takes
each order's row from the newest export that held it.  ``compact`` folds the log
into one row per order; what was folded is not read again.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.time import late_label
from marketlens.model import ORDERS
from marketlens.session import read_if_stored

COLUMNS = [name for name, _ in ORDERS.loaded_columns]


class OrderUpdates:
    """Exports merged under ``root``; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = os.path.join(root, "log")
        self.folded = os.path.join(root, "folded")

    def _newest_fold(self) -> tuple[int, str | None]:
        folds = read_if_stored(self.spark, os.path.join(self.folded, "_CURRENT"))
        return (0, None) if folds is None else tuple(folds.agg(F.max("number"), F.max_by("path", "number")).first())

    def merge(self, export: DataFrame, as_of: dt.date) -> None:
        """Add the orders of the export made at ``as_of``; merging it again changes nothing."""
        (export.select(*COLUMNS, F.array(F.lit(as_of)).alias("held_by")).write.mode("append")
         .parquet(os.path.join(self.log, f"fold={self._newest_fold()[0] + 1}")))

    def _versions(self) -> DataFrame:
        """Per order: its ``newest`` row with the export it came from, and all exports that held it."""
        number, path = self._newest_fold()
        log = read_if_stored(self.spark, self.log)
        rows = [] if log is None else [log.where(F.col("fold") > number).drop("fold")]
        if path is not None:
            rows.append(self.spark.read.parquet(path))
        if not rows:
            raise ValueError("no export has been merged yet")
        rows = rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])
        # Equal exports give equal rows; should one come again with other rows, the largest row counts.
        newest = F.max(F.struct(F.array_max("held_by").alias("as_of"), *COLUMNS))
        return rows.groupBy("order_id").agg(
            newest.alias("newest"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("held_by")))).alias("held_by"))

    def read(self) -> DataFrame:
        """One row per order, with its late label, how many exports held it and the newest of them."""
        return self._versions().select(*[F.col(f"newest.{c}").alias(c) for c in COLUMNS], "held_by").select(
            *COLUMNS, late_label().alias("is_late"), F.size("held_by").alias("exports"),
            F.array_max("held_by").alias("last_export"))

    def compact(self) -> None:
        """Fold everything merged so far into one row per order, and publish it once it is written."""
        path = os.path.join(self.folded, f"v-{uuid.uuid4().hex[:12]}")
        (self._versions().select(*[F.col(f"newest.{c}").alias(c) for c in COLUMNS], "held_by")
         .write.mode("error").parquet(path))
        (self.spark.createDataFrame([(self._newest_fold()[0] + 1, path)], "number int, path string")
         .write.mode("append").parquet(os.path.join(self.folded, "_CURRENT")))

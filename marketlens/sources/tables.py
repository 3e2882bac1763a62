"""Reading the marketplace tables from a folder of Parquet tables.

A table folder holds one ``<name>.parquet`` per table (file or directory).
Reads are lazy: each query selects only the columns it needs, so Parquet
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.model import LOAD_ORDER, TABLES, stored_schema


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of ``root`` as a lazy DataFrame.

    Tables of the model are read with their declared schema, which spares a
    footer-reading job per table; other tables have their schema inferred.
    """
    table = TABLES.get(name)
    reader = spark.read if table is None else spark.read.schema(stored_schema(table))
    return reader.parquet(table_path(root, name))


class TableSet:
    """Lazy access to the tables of one folder, by stored name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def all(self) -> dict[str, DataFrame]:
        return {t.name: self[t.name] for t in LOAD_ORDER}


def tables(spark: SparkSession, root: str) -> TableSet:
    return TableSet(spark, root)

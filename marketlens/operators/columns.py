"""Profile every column of a set of tables: nulls, distinct values, ranges and text lengths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.model import LOAD_ORDER, stored_schema

NUMBER, TIME, TEXT = "number", "time", "text"


def _kind(data_type: T.DataType) -> str:
    return {T.StringType: TEXT, T.TimestampNTZType: TIME}.get(type(data_type), NUMBER)


def column_profile(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column, also for tables without rows.

    Every value is first counted per column, which merges repeats before they
    are shuffled, and all measures follow from these counts.  Measures that
    don't fit a column's type are null.
    """
    spark = next(iter(frames.values())).sparkSession
    keys = ["table_name", "column_name", "kind"]
    columns = spark.createDataFrame(
        [(name, f.name, _kind(f.dataType)) for name, df in frames.items() for f in df.schema.fields], keys)

    def values(name: str, df: DataFrame) -> DataFrame:
        # Adding 0.0 makes a negative zero the same value as zero.
        plain = lambda f: F.col(f.name) + 0.0 if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                     F.lit(_kind(f.dataType)).alias("kind"), plain(f).cast("string").alias("value"))
            for f in df.schema.fields])))

    counted = (reduce(DataFrame.unionByName, [values(*item) for item in frames.items()])
               .groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n")))
    known, value = F.col("value").isNotNull(), F.col("value")
    number = F.when((F.col("kind") == NUMBER) & (value != "NaN"), value.try_cast("double"))
    time = F.when(F.col("kind") == TIME, value.try_cast("timestamp_ntz"))
    length = F.when(F.col("kind") == TEXT, F.length(value))
    spaced = value.startswith(" ") | value.endswith(" ")
    profile = counted.groupBy(*keys).agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~known, F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"), F.max(F.when(known, F.col("n"))).alias("top_count"),
        F.min(number).alias("minimum"), F.max(number).alias("maximum"),
        F.min(time).alias("earliest"), F.max(time).alias("latest"),
        F.min(length).alias("shortest"), F.max(length).alias("longest"),
        F.sum(F.when(spaced, F.col("n"))).alias("untrimmed_count"))
    counts = ["row_count", "null_count", "distinct_count", "top_count", "untrimmed_count"]
    return (columns.join(profile, keys, "left").fillna(0, counts)
            .withColumn("untrimmed_count", F.when(F.col("kind") == TEXT, F.col("untrimmed_count"))).drop("kind"))


def _profile_sql(table: str, column: str, kind: str) -> str:
    number = f"CASE WHEN NOT isnan(CAST({column} AS DOUBLE)) THEN CAST({column} AS DOUBLE) END"
    measures = {"minimum": (NUMBER, f"min({number})", "DOUBLE"), "maximum": (NUMBER, f"max({number})", "DOUBLE"),
                "earliest": (TIME, f"min({column})", "TIMESTAMP"), "latest": (TIME, f"max({column})", "TIMESTAMP"),
                "shortest": (TEXT, f"min(length({column}))", "INTEGER"),
                "longest": (TEXT, f"max(length({column}))", "INTEGER"),
                "untrimmed_count": (TEXT, f"count(*) FILTER ({column} LIKE ' %' OR {column} LIKE '% ')", "BIGINT")}
    typed = ", ".join(f"CAST({sql if fits == kind else 'NULL'} AS {type_}) AS {name}"
                      for name, (fits, sql, type_) in measures.items())
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
  count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
  (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_count, {typed}
FROM {table}"""


# Equivalent SQL (DuckDB dialect) for the marketplace tables.
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(t.name, f.name, _kind(f.dataType)) for t in LOAD_ORDER for f in stored_schema(t).fields)

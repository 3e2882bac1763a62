"""Remove lines that many sites share: menus, notices, licence lines and other boilerplate.

The number of distinct sites of every line is estimated by HyperLogLog
sketches that the aggregation merges.  Lines whose estimate lies too close to
the threshold to tell are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import join_spread, settled

SKETCH_ERROR = 0.1


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _line_hashes(text: Column) -> Column:
    """Hashes of a text's distinct lines that aren't blank."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "")
    return F.array_distinct(F.transform(lines, _line_hash))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line`` hashes found on ``min_sites`` distinct sites or more, of rows ``(line, site)``."""
    spread = settled(lines.groupBy("line").agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"))
                     .where(F.col("sites") >= min_sites * (1 - 3 * SKETCH_ERROR)), "line-spread")
    sure = F.col("sites") > min_sites * (1 + 3 * SKETCH_ERROR)
    counted = (lines.join(spread.where(~sure).select("line"), "line", "left_semi").distinct()
               .groupBy("line").count().where(F.col("count") >= min_sites))
    return settled(spread.where(sure).select("line").unionByName(counted.select("line")), "shared-lines")


def remove_shared_lines(docs: DataFrame, text_col: str = "text", site_col: str = "source",
                        min_sites: int = 10) -> DataFrame:
    """``(row, text, n_lines, n_removed)``: each document without the lines that many sites share.

    Lines are compared without the spaces around them; blank lines stay.  A
    text of which nothing but blank lines would remain is a copy of a widely
    shared document, and is left whole for document-level deduplication.  A
    null site counts as one site; a null text stays null and has no lines.
    ``row`` holds the document's columns as they were.
    """
    named = docs.select(F.struct("*").alias("row"), F.md5(F.col(text_col)).alias("key"),
                        F.col(text_col).alias("text"),
                        F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"))
    hashed = settled(named.select("key", "site", _line_hashes(F.col("text")).alias("lines")), "line-hashes")
    shared = widespread_lines(hashed.select(F.explode("lines").alias("line"), "site"), min_sites)
    texts = hashed.groupBy("key").agg(F.any_value("lines").alias("lines"))
    found = settled(join_spread(texts.select("key", F.explode("lines").alias("line")), shared, "line")
                    .groupBy("key").agg(F.collect_set("line").alias("shared")), "shared-lines-of-texts")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("shared", _line_hash(x)) | (F.trim(x) == ""))
    cleaned = (join_spread(named, found, "key", "left").withColumn("lines", lines)
               .withColumn("kept", F.when(F.col("shared").isNull(), F.col("lines")).otherwise(kept))
               .withColumn("rest", F.array_join("kept", "\n")))
    whole = F.forall("kept", lambda x: F.trim(x) == "")
    return cleaned.select(
        "row", F.when(whole, F.col("text")).otherwise(F.col("rest")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
        F.when(whole | F.col("text").isNull(), 0).otherwise(F.size("lines") - F.size("kept"))
        .alias("n_removed"))

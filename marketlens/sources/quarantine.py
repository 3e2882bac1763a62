"""Quarantine load: publish the rows that keep the declared constraints, set the rest aside.

Tables are processed parents first.  Within a table every row gets the
first reason that applies, in this order:

* ``repeat``: an exact copy of an earlier row (one copy is kept and assessed);
* ``key_conflict``: distinct rows sharing a primary key (all are set aside);
* ``not_null``: a null key part or required column;
* ``orphan``: a non-null foreign key absent from the parent's published rows;
* ``check``: a review score outside 1..5.

Only hashes and keys are shuffled to find the rows that need a closer look: rows
whose key (or, without one in the file, whose content) occurs several times, and
foreign keys without a published parent.  These lists are stored first, so that
Spark knows their size and, where they are short, sends them to the rows instead
of shuffling whole rows.  Copies among the listed rows are collapsed by one
aggregate over all columns (partial per task, so a hot group of copies costs one
partial row per task); tables that declare no key go through that aggregate as a
whole.  Keys of distinct rows are told by row digests.  The published table and the
quarantine rows are both written from the classified rows.
"""

from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.model import LOAD_ORDER, Table, dependency_levels
from marketlens.operators.quality import any_null, in_listed_order, score_out_of_range
from marketlens.session import stored

COPIES = "_copies"
CONFLICT = "_conflict"
HASH = "_hash"
REASON = "_reason"


def conflicting_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values whose rows aren't all equal; only digests of the rows are moved.

    Rows are told apart by two 64-bit hashes of their values and of which are null.
    """
    row = [*[F.col(c) for c in df.columns], *[F.isnull(c) for c in df.columns]]
    marks = df.select(*key, F.xxhash64(*row).alias("_a"), F.xxhash64(F.lit(1), *row).alias("_b"))
    return (marks.groupBy(*key).agg(*[f(c).alias(f"{c}{i}") for c in ("_a", "_b")
                                      for i, f in enumerate((F.min, F.max))])
            .where("_a0 <> _a1 or _b0 <> _b1").select(*key))


def _flagged(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Rows with a column telling whether their key (nulls included) is in a list of distinct keys."""
    listed = keys.select(*[F.col(c).alias(f"_{c}") for c in keys.columns], F.lit(True).alias("_listed"))
    joined = rows.join(listed, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys.columns], "left")
    return joined.select(*rows.columns, F.col("_listed").isNotNull().alias(flag))


def distinct_rows(table: Table, df: DataFrame, folder: str) -> DataFrame:
    """Every distinct row with its number of copies and whether distinct rows share its key."""
    cols, copies = df.columns, F.count(F.lit(1)).alias(COPIES)
    if not table.primary_key:
        return stored(df.groupBy(*cols).agg(copies), folder).withColumn(CONFLICT, F.lit(False))
    key = [c for c in table.primary_key if c != table.generated_key]
    # A hash that occurs once belongs to a row without copies or rivals; the others are compared in full.
    hashed = df.withColumn(HASH, F.xxhash64(*(key or cols)))
    shared = stored(hashed.groupBy(HASH).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(HASH), folder)
    marked = _flagged(hashed, shared, "_shared")
    alone = marked.where(~F.col("_shared")).select(*cols, F.lit(1).cast("long").alias(COPIES),
                                                   F.lit(False).alias(CONFLICT))
    several = stored(marked.where("_shared").groupBy(*cols).agg(copies), folder)
    if not key:
        return alone.unionByName(several.withColumn(CONFLICT, F.lit(False)))
    conflicts = conflicting_keys(several.select(*cols), key)
    return alone.unionByName(_flagged(several, stored(conflicts, folder), CONFLICT))


def classify(table: Table, df: DataFrame, parents: dict[str, DataFrame], folder: str) -> DataFrame:
    """One row per distinct row: its copies and the reason it is set aside (or null).

    Every table that ``table`` refers to must be among ``parents``.  Lists of
    keys are stored in new folders under ``folder``.
    """
    cols = df.columns
    rows = distinct_rows(table, df, folder)
    not_null = [c for c in table.not_null if c in cols]
    missing = any_null(not_null) if not_null else F.lit(False)
    orphan = F.lit(False)
    for i, fk in enumerate(table.foreign_keys):
        known = parents[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
        lost = (df.select(fk.column).where(F.col(fk.column).isNotNull()).distinct()
                .join(known, fk.column, "left_anti"))
        rows = _flagged(rows, stored(lost, folder), f"_orphan_{i}")
        orphan = orphan | F.col(f"_orphan_{i}")
    check = (score_out_of_range(rows, table.score_check) if table.score_check
             else F.lit(False))
    reason = (F.when(F.col(CONFLICT), "key_conflict").when(missing, "not_null")
              .when(orphan, "orphan").when(check, "check"))
    return rows.select(*cols, COPIES, reason.alias(REASON))


def _load_one(table: Table, raw: DataFrame, parents: dict[str, DataFrame], out_root: str,
              later: ThreadPoolExecutor) -> tuple[str, str, Future]:
    """Classify one table and publish its clean rows; the rest is set aside through ``later``."""
    classified = classify(table, raw, parents, os.path.join(out_root, "_staging", table.name))
    target = os.path.join(out_root, "published", table.name)
    aside = os.path.join(out_root, "quarantine", f"table={table.source}")
    # A row is set aside once for its further copies and once for its own reason.
    entries = F.array(F.struct(F.lit("repeat").alias("reason"), (F.col(COPIES) - 1).alias("occurrences")),
                      F.struct(F.col(REASON).alias("reason"), F.lit(1).cast("bigint").alias("occurrences")))
    set_aside = (classified.where((F.col(COPIES) > 1) | F.col(REASON).isNotNull())
                 .select(F.to_json(F.struct(*raw.columns)).alias("row"), F.inline(entries))
                 .where("reason IS NOT NULL AND occurrences > 0")
                 .select(F.lit(table.source).alias("table_name"), "reason", "occurrences", "row"))
    # No table reads what others set aside, so the next ones needn't wait for this write.
    written = later.submit(set_aside.write.mode("overwrite").option("compression", "zstd").parquet, aside)
    (classified.where(F.col(REASON).isNull()).select(*raw.columns)
     .write.mode("overwrite").option("compression", "zstd").parquet(target))
    return target, aside, written


def quarantine_load(spark: SparkSession, frames: dict[str, DataFrame], out_root: str,
                    tables: tuple[Table, ...] = LOAD_ORDER) -> DataFrame:
    """Classify and publish each table, parents first; one summary row per table.

    Tables of one dependency level do not read each other, so their Spark
    jobs are submitted concurrently; a level starts once its parents are
    published.  The summary is a single job over what was published and set aside.
    """
    published: dict[str, DataFrame] = {}
    folders: dict[str, str] = {}
    asides: list[Future] = []
    with ThreadPoolExecutor(max_workers=len(tables)) as later:
        for level in dependency_levels(tables):
            with ThreadPoolExecutor(max_workers=len(level)) as pool:
                futures = {t.name: pool.submit(_load_one, t, frames[t.name], dict(published), out_root, later)
                           for t in level}
                for name, fut in futures.items():
                    target, folders[name], written = fut.result()
                    asides.append(written)
                    # Read back with the known schema: no footer-reading job per folder.
                    published[name] = spark.read.schema(frames[name].schema).parquet(target)
        for aside in asides:
            aside.result()
    summary = []
    for table in tables:
        kept = published[table.name].select(F.lit(1).cast("bigint").alias("kept"), F.lit(0).cast("bigint").alias("aside"))
        refused = (spark.read.schema("occurrences bigint").parquet(folders[table.name])
                   .select(F.lit(0).cast("bigint").alias("kept"), F.col("occurrences").alias("aside")))
        summary.append(kept.unionByName(refused).agg(
            F.sum(F.col("kept") + F.col("aside")).alias("rows_read"),
            F.coalesce(F.sum("kept"), F.lit(0)).alias("rows_published"),
            F.sum("aside").alias("rows_quarantined"))
            .select(F.lit(table.source).alias("table_name"), "rows_read", "rows_published", "rows_quarantined"))
    return in_listed_order(summary)


def quarantine_ctes(tables: tuple[Table, ...] = LOAD_ORDER) -> tuple[list[str], list[str]]:
    """SQL CTEs ending in ``pub_<table>`` (published rows), and per-table summary selects."""
    ctes, summary = [], []
    for t in tables:
        ctes.append(f"d_{t.name} AS (SELECT DISTINCT * FROM {t.name})")
        key = [c for c in t.primary_key if c != t.generated_key]
        conflict, join = "FALSE", ""
        if key:
            ctes.append(f"k_{t.name} AS (SELECT {', '.join(key)}, count(*) AS n "
                        f"FROM d_{t.name} GROUP BY ALL)")
            on = " AND ".join(f"d.{c} IS NOT DISTINCT FROM k.{c}" for c in key)
            join = f" LEFT JOIN k_{t.name} k ON {on}"
            conflict = "k.n > 1"
        nulls = " OR ".join(f"d.{c} IS NULL" for c in t.not_null if c != t.generated_key) or "FALSE"
        orphan = " OR ".join(
            f"(d.{fk.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pub_{fk.parent} p "
            f"WHERE p.{fk.parent_column} = d.{fk.column}))" for fk in t.foreign_keys) or "FALSE"
        check = (f"d.{t.score_check} IS NOT NULL AND d.{t.score_check} NOT BETWEEN 1 AND 5"
                 if t.score_check else "FALSE")
        ctes.append(f"c_{t.name} AS (SELECT d.*, CASE WHEN {conflict} THEN 'key_conflict' "
                    f"WHEN {nulls} THEN 'not_null' WHEN {orphan} THEN 'orphan' "
                    f"WHEN {check} THEN 'check' END AS reason FROM d_{t.name} d{join})")
        ctes.append(f"pub_{t.name} AS (SELECT * FROM c_{t.name} WHERE reason IS NULL)")
        summary.append(f"SELECT '{t.source}' AS table_name, (SELECT count(*) FROM {t.name}) AS rows_read, "
                       f"(SELECT count(*) FROM pub_{t.name}) AS rows_published, "
                       f"(SELECT count(*) FROM {t.name}) - (SELECT count(*) FROM pub_{t.name}) "
                       f"AS rows_quarantined")
    return ctes, summary


def _quarantine_sql(tables: tuple[Table, ...] = LOAD_ORDER) -> str:
    ctes, summary = quarantine_ctes(tables)
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(summary)


# Equivalent SQL (DuckDB dialect, tables as views under their stored names).
QUARANTINE_LOAD_SQL = _quarantine_sql()

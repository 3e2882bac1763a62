"""Constraint checks as set-based Spark jobs.

Parquet tables enforce no keys, so each declared constraint becomes a query
that finds or counts the violating rows.  Counts of several checks are
unioned into one small report DataFrame, so a whole audit is a single
action whose result is a handful of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.time import seconds_between
from marketlens.model import (AUDITED_PRIMARY_KEYS, FOREIGN_KEYS, LOAD_ORDER, RELATIONSHIPS,
                              TABLES, source_name)


class CheckFailed(ValueError):
    """A validation check failed; the message names the first failing check.

    Where the check is a row of the validation report, ``name`` and ``observed`` are that row's.
    """

    def __init__(self, message: str, name: str | None = None, observed: int | None = None):
        super().__init__(message)
        self.name = name
        self.observed = observed


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def in_listed_order(frames: list[DataFrame]) -> DataFrame:
    """Union one-row reports, keeping list order without a global sort.

    Each part is a single-row aggregate; merging them into one partition
    moves a handful of rows and avoids a range-partitioning sort job.
    """
    tagged = [f.withColumn("_pos", F.lit(i)) for i, f in enumerate(frames)]
    return _union(tagged).coalesce(1).sortWithinPartitions("_pos").drop("_pos")


def any_null(columns: list[str] | tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def not_null_violations(frames: dict[str, DataFrame]) -> DataFrame:
    """Nulls per column explicitly declared NOT NULL: one scan per table, one row per column."""
    parts = []
    for table in LOAD_ORDER:
        cols = list(table.declared_not_null)
        if not cols or table.name not in frames:
            continue
        counts = frames[table.name].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations"))
            for c in cols])).alias("v"))
        parts.append(stacked.select(F.lit(table.source).alias("table_name"),
                                    "v.column_name", "v.violations"))
    return _union(parts)


def primary_key_violations(df: DataFrame, key: list[str] | tuple[str, ...]) -> DataFrame:
    """Key values that repeat or contain a null, with the rows carrying each."""
    return (df.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where((F.col("occurrences") > 1) | any_null(key)))


def primary_key_violation_count(df: DataFrame, key: list[str] | tuple[str, ...]) -> DataFrame:
    """Rows with a null key part or a key that occurs more than once (one row).

    Keys travel as two 64-bit hashes, half as long as the usual ids.
    """
    bad = primary_key_violations(df.select(*key_hashes(*key)), ["_key", "_key2"])
    return bad.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("violations"))


def foreign_key_orphans(child: DataFrame, column: str, parent: DataFrame,
                        parent_column: str) -> DataFrame:
    """Child rows whose non-null key matches no parent key (nulls pass, as in SQL)."""
    keys = parent.select(F.col(parent_column).alias(column))
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def _unmatched(per_key: DataFrame, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows of ``per_key`` whose hashed key matches no parent key.

    Written as a left join plus a null test on a parent marker rather than a
    left anti join: Spark pushes anti joins below aggregates and unions,
    which would undo the per-key pre-aggregation and read the parent once per
    child, while an outer join stays where it is written.  Repeated parent
    keys only multiply matched rows, which the test drops.
    """
    keys = parent.select(*key_hashes(parent_column), F.lit(True).alias("_has_parent"))
    return (per_key.join(keys, ["_key", "_key2"], "left").where(F.col("_has_parent").isNull())
            .drop("_has_parent"))


def count_orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                  null_is_orphan: bool, name: str = "violations") -> DataFrame:
    """One row: child rows whose key matches no parent key.

    Child rows are first counted per key, which Spark does partially in each
    task, so a key held by a third of the table crosses the shuffle as one
    partial count per task; only distinct keys meet the parent.  Null keys
    never match, so they count when ``null_is_orphan``.
    """
    per_key = child.select(*key_hashes(column)).groupBy("_key", "_key2").agg(F.count(F.lit(1)).alias("_n"))
    if not null_is_orphan:
        per_key = per_key.where(F.col("_key").isNotNull())
    return (_unmatched(per_key, parent, parent_column)
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias(name)))


def key_hashes(*columns: str) -> list[Column]:
    """A key's text as two 64-bit hashes; null for a key with a null part."""
    key = [F.col(c).cast("string") for c in columns]
    return [F.when(~any_null(columns), F.xxhash64(*seed, *key)).alias(name)
            for name, seed in (("_key", []), ("_key2", [F.lit(1)]))]


def orphan_report(frames: dict[str, DataFrame],
                  specs: list[tuple[str, str, str, str, str]],
                  null_is_orphan: bool, keep_position: bool = False) -> DataFrame:
    """Orphan counts for many (name, child, column, parent, parent column) checks in one aggregate.

    Each table is scanned once, also one that is child and parent: its key
    columns are unpivoted into tagged (parent, key) rows.  A row tells which of
    the parent's checks it belongs to, or none if the parent itself holds the
    key.  Rows are counted per key, partially in every task, so hot keys
    collapse before the shuffle; the counts of keys that no parent holds are
    then summed per check.  Keys travel as two 64-bit hashes, half as long as
    the usual ids.  Returns ``name`` and ``n`` in the order of ``specs`` (and
    the spec index as ``_pos`` when ``keep_position``).
    """
    parents: dict[tuple[str, str], int] = {}
    checks: list[tuple[int, int]] = []
    entries: dict[str, list[Column]] = {}

    def tag(table: str, column: str, pid: int, check: Column) -> None:
        entries.setdefault(table, []).append(
            F.struct(F.lit(pid).alias("_pid"), *key_hashes(column), check.alias("_check")))

    for _, child, column, parent, parent_column in specs:
        pid = parents.setdefault((parent, parent_column), len(parents))
        checks.append((pid, sum(p == pid for p, _ in checks)))
        tag(child, column, pid, F.lit(checks[-1][1]))
    for (parent, column), pid in parents.items():
        tag(parent, column, pid, F.lit(None).cast("int"))
    tagged = _union([frames[table].select(F.inline(F.array(*keys))) for table, keys in entries.items()])
    if not null_is_orphan:
        tagged = tagged.where(F.col("_key").isNotNull())
    per_key = tagged.groupBy("_pid", "_key", "_key2").agg(
        F.max(F.col("_check").isNull()).alias("_has_parent"),
        *[F.count_if(F.col("_check") == check).alias(f"n{check}") for check in sorted({c for _, c in checks})])
    # A null key matches no parent, not even one whose key is null.
    orphans = per_key.where(F.col("_key").isNull() | ~F.col("_has_parent"))
    sums = orphans.agg(*[
        F.coalesce(F.sum(F.when(F.col("_pid") == pid, F.col(f"n{check}"))), F.lit(0)).cast("bigint").alias(f"n{pos}")
        for pos, (pid, check) in enumerate(checks)])
    report = sums.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(f"n{pos}").alias("n"), F.lit(pos).alias("_pos"))
        for pos, (name, _, _, _, _) in enumerate(specs)])))
    if keep_position:
        return report
    return report.coalesce(1).sortWithinPartitions("_pos").drop("_pos")


def _fk_specs() -> list[tuple[str, str, str, str, str]]:
    return [(fk.name, table, fk.column, fk.parent, fk.parent_column) for table, fk in FOREIGN_KEYS]


def _relationship_specs() -> list[tuple[str, str, str, str, str]]:
    return [(name, child, column, parent, TABLES[parent].primary_key[0])
            for name, child, column, parent in RELATIONSHIPS]


def foreign_key_violations(frames: dict[str, DataFrame]) -> DataFrame:
    """Violations of the six declared foreign keys (null child keys pass)."""
    return orphan_report(frames, _fk_specs(), null_is_orphan=False).select(
        F.col("name").alias("constraint_name"), F.col("n").alias("violations"))


def score_out_of_range(df: DataFrame, column: str = "review_score", low: int = 1,
                       high: int = 5) -> Column:
    c = F.col(column)
    return c.isNotNull() & ~c.between(low, high)


def check_violations(reviews: DataFrame) -> DataFrame:
    """Review rows whose non-null score lies outside 1..5."""
    return reviews.where(score_out_of_range(reviews))


def constraint_audit(frames: dict[str, DataFrame]) -> DataFrame:
    """Every declared key and check with its violation count."""
    parts = []
    for name, table_name, key in AUDITED_PRIMARY_KEYS:
        parts.append(primary_key_violation_count(frames[table_name].select(*key), key).select(
            F.lit(source_name(table_name)).alias("table_name"),
            F.lit(name).alias("constraint_name"),
            F.lit("PRIMARY KEY").alias("constraint_type"), "violations"))
    fk_table = F.create_map(*[x for table_name, fk in FOREIGN_KEYS
                              for x in (F.lit(fk.name), F.lit(source_name(table_name)))])
    parts.append(orphan_report(frames, _fk_specs(), null_is_orphan=False).select(
        fk_table[F.col("name")].alias("table_name"), F.col("name").alias("constraint_name"),
        F.lit("FOREIGN KEY").alias("constraint_type"), F.col("n").alias("violations")))
    reviews = frames["order_reviews"]
    parts.append(reviews.agg(F.count_if(score_out_of_range(reviews)).alias("violations")).select(
        F.lit("order_reviews").alias("table_name"),
        F.lit("review_score_range").alias("constraint_name"),
        F.lit("CHECK").alias("constraint_type"), "violations"))
    return _union(parts)


def table_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Row count of each of the nine tables, in load order."""
    return in_listed_order([
        frames[t.name].agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t.source).alias("table_name"), "row_count")
        for t in LOAD_ORDER])


def relationship_checks(frames: dict[str, DataFrame]) -> DataFrame:
    """Orphans per relationship, counting a null child key as an orphan."""
    return orphan_report(frames, _relationship_specs(), null_is_orphan=True).select(
        F.col("name").alias("relationship"), F.col("n").alias("orphans"),
        (F.col("n") == 0).alias("passed"))


def grain_check(dataset: DataFrame) -> DataFrame:
    """Dataset rows against distinct orders; passes when they are equal."""
    return dataset.agg(F.count(F.lit(1)).alias("rows"),
                       F.count_distinct("order_id").alias("unique_orders")).select(
        "rows", "unique_orders", (F.col("rows") == F.col("unique_orders")).alias("passed"))


def raise_on_failure(report: DataFrame, name_col: str, passed_col: str = "passed",
                     what: str = "check") -> list:
    """Collect a small report and raise ``CheckFailed`` naming its first failed row."""
    rows = report.collect()
    for r in rows:
        if not r[passed_col]:
            raise CheckFailed(f"{what} failed: {r[name_col]} ({r.asDict()})")
    return rows


def require_non_empty(counts: DataFrame) -> list:
    """Raise naming the first table, in load order, with no rows."""
    rows = counts.collect()
    for r in rows:
        if r["row_count"] == 0:
            raise CheckFailed(f"table {r['table_name']} is empty")
    return rows


def require_grain(report: DataFrame) -> list:
    rows = report.collect()
    if rows and not rows[0]["passed"]:
        raise CheckFailed(
            f"dataset has {rows[0]['rows']} rows for {rows[0]['unique_orders']} orders")
    return rows


# Order lifecycle rules: (rule, earlier event, later event); broken when later < earlier.
TIMELINE_RULES: tuple[tuple[str, str, str], ...] = (
    ("approved_before_purchase", "order_purchase_timestamp", "order_approved_at"),
    ("carrier_before_approval", "order_approved_at", "order_delivered_carrier_date"),
    ("delivered_before_carrier", "order_delivered_carrier_date", "order_delivered_customer_date"),
    ("delivered_before_purchase", "order_purchase_timestamp", "order_delivered_customer_date"),
)


def order_timeline_violations(orders: DataFrame) -> DataFrame:
    """One row per order and broken lifecycle rule, with the gap in whole seconds."""
    checks = F.array(*[
        F.struct(F.lit(rule).alias("rule"),
                 F.when(F.col(late) < F.col(early),
                        seconds_between(late, early).cast("bigint")).alias("gap_seconds"))
        for rule, early, late in TIMELINE_RULES])
    return (orders.select("order_id", F.explode(checks).alias("c"))
            .where(F.col("c.gap_seconds").isNotNull())
            .select("order_id", "c.rule", "c.gap_seconds"))


# Equivalent SQL (DuckDB dialect, tables as views under their stored names).
NOT_NULL_VIOLATIONS_SQL = """
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name,
       count(*) FILTER (WHERE customer_unique_id IS NULL) AS violations FROM customers
UNION ALL SELECT 'orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shop_orders
UNION ALL SELECT 'order_items', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'order_item_id', count(*) FILTER (WHERE order_item_id IS NULL)
          FROM order_items
UNION ALL SELECT 'order_items', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM order_items
UNION ALL SELECT 'order_payments', 'order_id', count(*) FILTER (WHERE order_id IS NULL)
          FROM order_payments
UNION ALL SELECT 'order_payments', 'payment_sequential',
          count(*) FILTER (WHERE payment_sequential IS NULL) FROM order_payments
UNION ALL SELECT 'order_reviews', 'order_id', count(*) FILTER (WHERE order_id IS NULL)
          FROM order_reviews
"""

PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT order_id, order_item_id, count(*) AS occurrences
FROM order_items GROUP BY order_id, order_item_id
HAVING count(*) > 1 OR order_id IS NULL OR order_item_id IS NULL
"""

_FK_COUNT_SQL = {
    fk.name: (f"SELECT count(*) FROM {table} c WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
              f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})")
    for table, fk in FOREIGN_KEYS
}

FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS constraint_name, ({sql}) AS violations"
    for name, sql in _FK_COUNT_SQL.items())

CHECK_VIOLATIONS_SQL = """
SELECT * FROM order_reviews
WHERE review_score IS NOT NULL AND (review_score < 1 OR review_score > 5)
"""


def _pk_count_sql(table: str, key: tuple[str, ...]) -> str:
    cols = ", ".join(key)
    nulls = " OR ".join(f"{c} IS NULL" for c in key)
    return (f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} "
            f"GROUP BY {cols} HAVING count(*) > 1 OR {nulls})")


CONSTRAINT_AUDIT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{source_name(t)}' AS table_name, '{n}' AS constraint_name, "
     f"'PRIMARY KEY' AS constraint_type, CAST(({_pk_count_sql(t, k)}) AS BIGINT) AS violations"
     for n, t, k in AUDITED_PRIMARY_KEYS]
    + [f"SELECT '{source_name(t)}' AS table_name, '{fk.name}' AS constraint_name, "
       f"'FOREIGN KEY' AS constraint_type, ({_FK_COUNT_SQL[fk.name]}) AS violations"
       for t, fk in FOREIGN_KEYS]
    + ["SELECT 'order_reviews' AS table_name, 'review_score_range' AS constraint_name, "
       "'CHECK' AS constraint_type, count(*) FILTER (WHERE review_score IS NOT NULL AND "
       "(review_score < 1 OR review_score > 5)) AS violations FROM order_reviews"])

TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.source}' AS table_name, count(*) AS row_count, {i} AS pos FROM {t.name}"
    for i, t in enumerate(LOAD_ORDER))
TABLE_COUNTS_SQL = f"SELECT table_name, row_count FROM ({TABLE_COUNTS_SQL}) ORDER BY pos"

_ORPHAN_COUNT_SQL = {
    name: (f"SELECT count(*) FROM {child} c WHERE c.{column} IS NULL OR NOT EXISTS "
           f"(SELECT 1 FROM {parent} p WHERE p.{TABLES[parent].primary_key[0]} = c.{column})")
    for name, child, column, parent in RELATIONSHIPS
}

RELATIONSHIP_CHECKS_SQL = "SELECT relationship, orphans, orphans = 0 AS passed FROM (" + (
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS relationship, ({sql}) AS orphans, {i} AS pos"
        for i, (name, sql) in enumerate(_ORPHAN_COUNT_SQL.items()))) + ") ORDER BY pos"

ORDER_TIMELINE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT order_id, '{rule}' AS rule, "
    f"CAST(trunc((epoch_us({early}) - epoch_us({late})) / 1e6) AS BIGINT) AS gap_seconds "
    f"FROM shop_orders WHERE {late} < {early}"
    for rule, early, late in TIMELINE_RULES)

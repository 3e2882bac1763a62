"""Quarantine reasons, city-name grouping, layouts, plans, streams and the model split.

Rows are small and made up for the test, apart from the sample-table checks.
"""

import collections
import datetime as dt
import os

import pytest
import unicodedata

from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import jobs
from marketlens.functions.text import city_key_of
from marketlens.model import ForeignKey, Table
from marketlens.plans import layout
from marketlens.plans.dataset import ml_order_dataset
from marketlens.plans.reports import city_name_variants
from marketlens.operators.rollups import order_item_features
from marketlens.sources.quarantine import classify, quarantine_load
from marketlens.sources.tables import tables
from marketlens.streaming import jobs as S
from marketlens.streaming.merge import IncrementalDataset


def test_quarantine_reasons(spark, tmp_path):
    parent = Table("parents", "parents", (("pid", T.StringType()),), primary_key=("pid",))
    child = Table("kids", "kids", (("kid", T.StringType()), ("pid", T.StringType()),
                                   ("score", T.ShortType())),
                  primary_key=("kid",), required=("pid",),
                  foreign_keys=(ForeignKey("fk", "pid", "parents", "pid"),),
                  score_check="score")
    parents = spark.createDataFrame([("p1",), ("p2",), ("p2",)], "pid string")
    kids = spark.createDataFrame(
        [("k1", "p1", 5), ("k1", "p1", 5), ("k1", "p1", 5),   # two repeats, one kept
         ("k2", "p1", 4), ("k2", "p2", 4),                     # key conflict, both
         ("k3", None, 3),                                       # not null
         ("k4", "p9", 3),                                       # orphan
         ("k5", "p2", 9),                                       # check
         ("k6", "p2", None)],                                   # fine: null score passes
        "kid string, pid string, score smallint")
    report = {r["table_name"]: tuple(r)[1:] for r in quarantine_load(
        spark, {"parents": parents, "kids": kids}, str(tmp_path), (parent, child)).collect()}
    assert report == {"parents": (3, 2, 1), "kids": (9, 2, 7)}
    q = spark.read.parquet(str(tmp_path / "quarantine")).where("table_name = 'kids'")
    reasons = collections.Counter()
    for r in q.collect():
        reasons[r["reason"]] += r["occurrences"]
    assert reasons == {"repeat": 2, "key_conflict": 2, "not_null": 1, "orphan": 1, "check": 1}
    published = {r["kid"] for r in spark.read.parquet(str(tmp_path / "published" / "kids")).collect()}
    assert published == {"k1", "k6"}


def test_city_names_group_like_a_plain_python_version(spark, data_root):
    odd = os.path.join(data_root, "odd")
    geo = tables(spark, odd).geolocation
    got = {(r[0], r[1]): (r[2], r[3]) for r in city_name_variants(geo).collect()}
    rows = geo.select("geolocation_state", "geolocation_city").collect()
    spellings, counts = collections.defaultdict(set), collections.Counter()
    for state, city in rows:
        if state is None or city is None:
            continue
        key = (state, city_key_of(city))
        spellings[key].add(city)
        counts[key] += 1
    assert got == {k: (len(spellings[k]), counts[k]) for k in counts}


def test_city_key_folds_case_accents_and_spaces():
    assert city_key_of("  São   PAULO ") == city_key_of("sao paulo") == "sao paulo"
    assert city_key_of(unicodedata.normalize("NFC", "Itajubá")) == "itajuba"


def test_bucketed_tables_join_without_shuffle(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    report = layout.clustered_layout(spark, tables(spark, root).all(), str(tmp_path), buckets=4)
    rows = {r["table_name"]: (r["row_count"], r["orders_split"]) for r in report.collect()}
    assert rows["order_items"] == (tables(spark, root).order_items.count(), 0)
    db = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("layout_")][-1]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(f"{db}.order_items").groupBy("order_id").count().join(
            spark.table(f"{db}.order_payments").groupBy("order_id").count(), "order_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan


def test_snapshot_rewrite_replaces_content(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    t = tables(spark, root)
    ds = ml_order_dataset(t.shop_orders, t.customers, t.order_items, t.order_payments)
    target = str(tmp_path / "snap")
    layout.write_dataset_snapshot(ds.limit(5), target)
    layout.write_dataset_snapshot(ds, target)
    back = layout.read_dataset_snapshot(spark, target)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in ds.schema]
    assert back.exceptAll(ds).count() == 0 and ds.exceptAll(back).count() == 0


def test_dataset_plan_stays_in_the_jvm_and_prunes_columns(spark, data_root):
    df = jobs.ml_order_dataset(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEval" not in plan
    assert "review" not in plan
    items_scan = [line for line in plan.splitlines() if "order_items" in line]
    assert items_scan and all("shipping_limit_date" not in line for line in items_scan)


def test_stream_restart_counts_each_row_once(spark, tmp_path):
    schema = "order_id string, order_delivered_customer_date timestamp_ntz, " \
             "order_estimated_delivery_date timestamp_ntz"
    landing = tmp_path / "landing"
    day = dt.datetime(2018, 1, 10)
    waves = [[("a", day, day), ("b", None, day)], [("c", day, day - dt.timedelta(days=1))],
             [("d", None, None)]]
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    source = os.path.join(str(landing), "*", "*.parquet")
    struct = spark.createDataFrame([], schema).schema
    for k, rows in enumerate(waves):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(landing / f"w{k}"))
        S.stream_label_counts(spark, source, struct, sink, ckpt)
        S.stream_label_counts(spark, source, struct, sink, ckpt)
        if k == 1:
            S.compact_upsert_log(spark, sink, ["is_late"], S.LABEL_COUNTS)
    got = {r["is_late"]: r["order_count"] for r in
           S.latest_per_key(spark, sink, ["is_late"], S.LABEL_COUNTS).collect()}
    assert got == {0: 1, 1: 1, None: 2}
    S.compact_upsert_log(spark, sink, ["is_late"], S.LABEL_COUNTS)
    again = {r["is_late"]: r["order_count"] for r in
             S.latest_per_key(spark, sink, ["is_late"], S.LABEL_COUNTS).collect()}
    assert again == got


def test_incremental_merge_matches_full_dataset(spark, data_root, tmp_path):
    root = os.path.join(data_root, "odd")
    t = tables(spark, root)
    state = IncrementalDataset(spark, str(tmp_path), t.shop_orders, t.customers,
                               t.order_items.schema, t.order_payments.schema)
    state.initialize()
    items = t.order_items.withColumn("_h", F.pmod(F.xxhash64("order_id", "order_item_id"), F.lit(3)))
    pays = t.order_payments.withColumn("_h", F.pmod(F.xxhash64("order_id"), F.lit(3)))
    for k in range(3):
        state.apply_batch(k, items.where(F.col("_h") == k).drop("_h"),
                          pays.where(F.col("_h") == k).drop("_h"))
    state.apply_batch(1, items.where(F.col("_h") == 1).drop("_h"),
                      pays.where(F.col("_h") == 1).drop("_h"))
    full = ml_order_dataset(t.shop_orders, t.customers, t.order_items, t.order_payments)
    got = state.read()
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0


def test_a_stopped_batch_loses_nothing_and_reads_only_its_months(spark, data_root, tmp_path, monkeypatch):
    t = tables(spark, os.path.join(data_root, "sf0.001"))
    state = IncrementalDataset(spark, str(tmp_path), t.shop_orders, t.customers,
                               t.order_items.schema, t.order_payments.schema)
    state.initialize()
    half = F.pmod(F.xxhash64("order_id"), F.lit(2)) == 0
    state.apply_batch(0, t.order_items.where(half), t.order_payments.where(half))
    before = state.read().count()
    with monkeypatch.context() as stop:
        import marketlens.streaming.merge as merge
        stop.setattr(merge, "attach_rollups", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            state.apply_batch(1, t.order_items.where(~half), t.order_payments.where(~half))
    assert state.read().count() == before
    state.apply_batch(1, t.order_items.where(~half), t.order_payments.where(~half))
    full = ml_order_dataset(t.shop_orders, t.customers, t.order_items, t.order_payments)
    assert state.read().exceptAll(full).count() == 0 and full.exceptAll(state.read()).count() == 0


def test_a_batch_may_lack_payments_and_name_unknown_orders(spark, data_root, tmp_path):
    """Rows of no known order are kept, but change nothing; so does a null order id."""
    t = tables(spark, os.path.join(data_root, "sf0.001"))
    state = IncrementalDataset(spark, str(tmp_path), t.shop_orders, t.customers,
                               t.order_items.schema, t.order_payments.schema)
    state.initialize()
    lost = t.order_items.limit(2).withColumn("order_id", F.when(F.col("order_item_id") > 1, F.lit("unknown")))
    items = t.order_items.unionByName(lost)
    state.apply_batch(0, items, t.order_payments.limit(0))
    assert state.rows_received("order_items").drop("batch", "month").exceptAll(items).count() == 0
    assert state.rows_received("order_items").count() == items.count()
    assert state.rows_received("order_payments").count() == 0
    full = ml_order_dataset(t.shop_orders, t.customers, t.order_items, t.order_payments.limit(0))
    assert state.read().exceptAll(full).count() == 0 and full.exceptAll(state.read()).count() == 0


def test_a_batch_looks_up_the_months_of_both_tables_in_one_read(spark, data_root, tmp_path, monkeypatch):
    t = tables(spark, os.path.join(data_root, "sf0.001"))
    state = IncrementalDataset(spark, str(tmp_path), t.shop_orders, t.customers,
                               t.order_items.schema, t.order_payments.schema)
    state.initialize()
    reads, parquet = [], DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths: reads.extend(paths) or parquet(self, *paths))
    state.apply_batch(0, t.order_items, t.order_payments)
    # Once for the months of the orders and once for the rows of the orders themselves.
    assert reads.count(state.base) == 2


def test_item_rollup_of_co_partitioned_rows_reads_them_once(spark, tmp_path):
    """The rows are made up; they hold nulls in every column, a repeated row and an order without amounts."""
    rows = [("a", "p1", "s1", 1.10, 0.5), ("a", "p1", "s2", 2.25, None), ("a", "p2", "s2", None, 0.25),
            ("a", "p1", "s1", 1.10, 0.5), ("b", None, "s1", 3.0, 1.0), ("b", "p1", None, 4.0, 1.0),
            ("c", None, None, None, None), (None, "p1", "s1", 5.0, 2.0), (None, "p3", "s1", 6.0, 2.0)]
    (spark.createDataFrame(rows, "order_id string, product_id string, seller_id string, price double, freight_value double")
     .withColumns({c: F.col(c).cast("decimal(12,2)") for c in ("price", "freight_value")})
     .write.parquet(str(tmp_path / "items")))
    items = spark.read.parquet(str(tmp_path / "items"))
    once, usual = order_item_features(items, co_partitioned=True), order_item_features(items)
    assert once._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert once.dtypes == usual.dtypes
    assert sorted(map(str, once.collect())) == sorted(map(str, usual.collect()))
    assert order_item_features(items.limit(0), co_partitioned=True).count() == 0


def test_new_orders_are_scored_and_states_are_not_limited(spark, data_root, tmp_path):
    """The state codes are made up: three characters, several hundred of them."""
    from marketlens import jobs
    source, folder = os.path.join(data_root, "sf0.01"), str(tmp_path)
    t = tables(spark, source)
    state = F.concat(F.col("customer_state"), F.pmod(F.xxhash64("customer_id"), F.lit(20)).cast("string"))
    (t.customers.withColumn("customer_state", state).write.parquet(f"{folder}/customers.parquet"))
    for name in ("order_items", "order_payments"):
        t[name].write.parquet(f"{folder}/{name}.parquet")
    open_orders = F.col("order_delivered_customer_date").isNull()
    early = F.pmod(F.xxhash64("order_id"), F.lit(2)) == 0
    t.shop_orders.where(~open_orders | early).write.parquet(f"{folder}/shop_orders.parquet")
    path, *_ = jobs.train_late_delivery_model(spark, folder)
    assert spark.read.parquet(f"{folder}/customers.parquet").select("customer_state").distinct().count() > 64
    first = jobs.late_delivery_scoring(spark, folder, path).count()
    t.shop_orders.where(open_orders & ~early).write.mode("append").parquet(f"{folder}/shop_orders.parquet")
    scored = jobs.late_delivery_scoring(spark, folder, path)
    in_transit = jobs.ml_order_dataset(spark, folder).where("is_late is null").count()
    assert first < scored.count() == in_transit


def test_approximate_quartiles_are_close_to_nearest_rank(spark, data_root):
    import math
    root = os.path.join(data_root, "sf0.01")
    got = {r["probability"]: r["value"] for r in jobs.approx_promised_days_quantiles(
        spark, root).collect()}
    values = sorted(r["promised_delivery_days"]
                    for r in jobs.promised_delivery_days(spark, root).collect()
                    if r["promised_delivery_days"] is not None)
    for p, v in got.items():
        exact = values[max(0, math.ceil(p * len(values)) - 1)]
        assert abs(v - exact) <= 0.02 * abs(exact)


def test_tables_rebuild_empties_every_table(spark, data_root):
    rows = jobs.tables_rebuild(spark, os.path.join(data_root, "sf0.001")).collect()
    assert [r["table_name"] for r in rows][0] == "customers" and len(rows) == 9
    assert all(r["rows_before"] > 0 and r["rows_after"] == 0 for r in rows)


def test_dataset_from_bucketed_tables_needs_no_shuffle_of_items(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    t = tables(spark, root)
    db = f"cl_{tmp_path.name[-6:]}".replace("-", "_")
    layout.write_clustered(spark, t.all(), str(tmp_path), 4, db)
    stored = layout.read_clustered(spark, db)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ds = ml_order_dataset(stored["shop_orders"].drop(layout.PURCHASE_MONTH), t.customers,
                              stored["order_items"], stored["order_payments"],
                              co_partitioned=True)
        plan = ds._jdf.queryExecution().executedPlan().toString()
        expected = ml_order_dataset(t.shop_orders, t.customers, t.order_items, t.order_payments)
        assert ds.exceptAll(expected).count() == 0 and expected.exceptAll(ds).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    # Only orders x customers shuffles (customers are keyed by customer_id, not order_id).
    assert len(exchanges) == 3, exchanges
    assert not any("product_id" in line or "seller_id" in line for line in exchanges)


def test_streams_keep_late_rows_and_drop_repeats_across_restarts(spark, tmp_path):
    from decimal import Decimal as D
    items_schema = spark.createDataFrame(
        [], "order_id string, price decimal(12,2), freight_value decimal(12,2)").schema
    orders_schema = spark.createDataFrame(
        [], "order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz"
    ).schema
    waves_items = [[("a", D("1.00"), None), ("b", None, None)],
                   [("a", D("2.50"), D("1.00")), ("b", None, None)],
                   [("a", None, D("0.50"))]]
    day1, day2 = dt.datetime(2018, 1, 1, 10), dt.datetime(2018, 1, 2, 23, 59, 59)
    waves_orders = [[(day2, day2)], [(day1, None)], [(day1, day1), (None, None)]]
    reviews_schema = spark.createDataFrame([], "review_id string, msg string").schema
    waves_reviews = [[("r1", "x"), ("r1", None)], [("r1", "x"), ("r2", None)], [("r1", None)]]
    for k in range(3):
        for name, rows, schema in (("items", waves_items[k], items_schema),
                                   ("orders", waves_orders[k], orders_schema),
                                   ("reviews", waves_reviews[k], reviews_schema)):
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
                str(tmp_path / name / f"w{k}"))
        for name, start, schema in (("items", S.stream_order_totals, items_schema),
                                    ("orders", S.stream_daily_orders, orders_schema),
                                    ("reviews", S.stream_distinct_rows, reviews_schema)):
            start(spark, str(tmp_path / name / "*" / "*.parquet"), schema,
                  str(tmp_path / f"{name}_sink"), str(tmp_path / f"{name}_ckpt"))
    totals = {r["order_id"]: tuple(r)[1:] for r in S.latest_per_key(
        spark, str(tmp_path / "items_sink"), ["order_id"], S.ORDER_TOTALS).collect()}
    assert totals == {"a": (3, D("3.50"), D("1.50")), "b": (2, None, None)}
    days = {r["purchase_date"]: tuple(r)[1:] for r in S.latest_per_key(
        spark, str(tmp_path / "orders_sink"), ["purchase_date"], S.DAILY_ORDERS).collect()}
    assert days == {dt.date(2018, 1, 1): (2, 1), dt.date(2018, 1, 2): (1, 1)}
    def order(r):
        return (r[0], r[1] or "")

    reviews = sorted((tuple(r) for r in spark.read.parquet(str(tmp_path / "reviews_sink")).collect()),
                     key=order)
    assert reviews == sorted([("r1", "x"), ("r1", None), ("r2", None)], key=order)


def test_review_keys_follow_stored_order(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    keyed = jobs.surrogate_key(spark, root)
    stored = (tables(spark, root).order_reviews
              .select("*", "_metadata.file_path", "_metadata.row_index")
              .orderBy("file_path", "row_index").drop("file_path", "row_index").collect())
    got = keyed.repartition(7).collect()
    assert sorted(r["review_row_id"] for r in got) == list(range(1, len(stored) + 1))
    by_key = {r["review_row_id"]: tuple(r)[1:] for r in got}
    assert [by_key[i + 1] for i in range(len(stored))] == [tuple(r) for r in stored]


def test_cluster_settings_scale_with_input():
    from marketlens.session import cluster_settings
    small = cluster_settings(10 * 2**20, 8)
    large = cluster_settings(100 * 2**40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_rows_with_keys_of_their_own_are_classified_in_place(spark, tmp_path):
    table = Table("kids", "kids", (("kid", T.StringType()), ("pid", T.StringType())), primary_key=("kid",),
                  foreign_keys=(ForeignKey("fk", "pid", "parents", "pid"),))
    spark.createDataFrame([("k1", "p1"), ("k2", "p9"), ("k3", "p1"), ("k3", "p1")],
                          "kid string, pid string").write.parquet(str(tmp_path / "kids"))
    parents = spark.createDataFrame([("p1",)], "pid string")
    rows = classify(table, spark.read.parquet(str(tmp_path / "kids")), {"parents": parents}, str(tmp_path / "lists"))
    assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in rows.collect()) == [("k1", "p1", 1, None), ("k2", "p9", 1, "orphan"),
                                                        ("k3", "p1", 2, None)]

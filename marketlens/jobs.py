"""Jobs over a folder of marketplace tables: each takes ``(spark, folder)``.

These are the runnable queries of the library.  Each reads only the tables
it needs from ``folder`` (one ``<table>.parquet`` per table) and returns a
DataFrame.  Read-only jobs stay lazy; jobs that store tables, layouts,
snapshots or models write them first, into a fresh folder under the
session's shared ``spark.checkpoint.dir``, and return what they stored.
Only small results (counts, file lists, bucket ids) ever reach the driver.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.model import LOAD_ORDER, TABLES
from marketlens.operators import columns, joins, keys, profiles, quality, rollups
from marketlens.plans import dataset as ds
from marketlens.plans import (backtest, baskets, enrichment, layout, learning, monitoring, nearest, payments, rebuild,
                              reports, survival, track_record)
from marketlens.plans.validation import validate
from marketlens.plans.validation import validation_report as _validation_report
from marketlens.session import run_dir
from marketlens.sources import quarantine
from marketlens.sources.ingest import recreate_tables
from marketlens.sources.store import TableStore
from marketlens.sources.tables import table_path, tables


def _dataset(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return ds.ml_order_dataset(t.shop_orders, t.customers, t.order_items, t.order_payments)


# ---------------------------------------------------------------- dataset and labels

def ml_order_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """One feature row per order with a customer record (the flagship dataset)."""
    return _dataset(spark, folder)


def labeled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset rows whose late label is known: the training set."""
    return ds.labeled_orders(_dataset(spark, folder))


def target_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per known late label."""
    return ds.target_distribution(_dataset(spark, folder))


def target_report(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts named Late or On Time, sorted by label."""
    return ds.target_report(_dataset(spark, folder))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month, day of week (Sunday 0) and hour of each purchase."""
    return ds.calendar_features(tables(spark, folder).shop_orders)


def promised_delivery_days(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated delivery minus purchase, in signed fractional days."""
    return ds.promised_days(tables(spark, folder).shop_orders)


def late_label(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: null if undelivered, 1 if delivered after the estimate, else 0."""
    return ds.late_labels(tables(spark, folder).shop_orders)


# ---------------------------------------------------------------- rollups and joins

def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per order id among items: item rows, total price, total freight."""
    return rollups.order_totals(tables(spark, folder).order_items)


def order_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per order id among items: distinct products and sellers."""
    return rollups.order_distinct_counts(tables(spark, folder).order_items)


def order_item_features(spark: SparkSession, folder: str) -> DataFrame:
    """The item rollup per order: counts, distinct counts, sums, mean and maximum price."""
    return rollups.order_item_features(tables(spark, folder).order_items)


def payment_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per order id among payments: rows of each of four payment types."""
    return rollups.payment_type_counts(tables(spark, folder).order_payments)


def payment_features(spark: SparkSession, folder: str) -> DataFrame:
    """The payment rollup per order: rows, total value, most installments, type counts."""
    return rollups.payment_features(tables(spark, folder).order_payments)


def orders_with_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Orders joined to their customer records (inner join)."""
    t = tables(spark, folder)
    return joins.orders_with_customers(t.shop_orders, t.customers)


def orders_with_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item of an existing order, with the order's status."""
    t = tables(spark, folder)
    return joins.orders_with_items(t.shop_orders, t.order_items)


def orders_with_item_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its item rollup; orders without items keep nulls."""
    t = tables(spark, folder)
    return joins.orders_with_item_features(t.shop_orders, t.order_items)


def orders_with_payment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its payment rollup; unpaid orders keep nulls."""
    t = tables(spark, folder)
    return joins.orders_with_payment_features(t.shop_orders, t.order_payments)


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Item rows whose order is missing (null keys included)."""
    t = tables(spark, folder)
    return joins.orphan_rows(t.order_items, t.shop_orders, "order_id")


# ---------------------------------------------------------------- checks

def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in each column the schema declares NOT NULL."""
    return quality.not_null_violations(tables(spark, folder).all())


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Item keys (order_id, order_item_id) that repeat or hold a null."""
    return quality.primary_key_violations(tables(spark, folder).order_items,
                                          ["order_id", "order_item_id"])


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per foreign key: child rows whose non-null key has no parent."""
    return quality.foreign_key_violations(tables(spark, folder).all())


def check_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows whose non-null score lies outside 1..5."""
    return quality.check_violations(tables(spark, folder).order_reviews)


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared key and check with its violation count."""
    return quality.constraint_audit(tables(spark, folder).all())


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the nine tables, in load order; an empty table is an error."""
    counts = quality.table_counts(tables(spark, folder).all())
    empty = F.raise_error(F.concat(F.lit("table is empty: "), "table_name")).cast("long")
    return counts.withColumn("row_count", F.when(F.col("row_count") == 0, empty).otherwise(F.col("row_count")))


def relationship_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Orphans per relationship (null keys count), with pass flags."""
    return quality.relationship_checks(tables(spark, folder).all())


def grain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset rows against distinct orders; an error unless they are equal."""
    report = quality.grain_check(_dataset(spark, folder))
    unequal = F.raise_error(F.concat(F.lit("dataset rows and distinct orders differ: "), "rows", F.lit(" and "),
                                     "unique_orders")).cast("boolean")
    return report.withColumn("passed", F.when(F.col("passed"), True).otherwise(unequal))


def validate_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The validation report, or ``CheckFailed`` for its first failed check."""
    rows = validate(tables(spark, folder).all())
    return spark.createDataFrame(rows, _validation_report(tables(spark, folder).all()).schema)


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Table counts, relationships, grain and label counts as one report."""
    return _validation_report(tables(spark, folder).all())


def order_timeline_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose lifecycle timestamps run backwards, one row per broken rule."""
    return quality.order_timeline_violations(tables(spark, folder).shop_orders)


# ---------------------------------------------------------------- profiles

def order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of order rows."""
    return profiles.order_count(tables(spark, folder).shop_orders)


def key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows against distinct ids for orders, customers and products."""
    t = tables(spark, folder)
    return profiles.key_profile([("shop_orders", t.shop_orders, "order_id"),
                                 ("customers", t.customers, "customer_id"),
                                 ("products", t.products, "product_id")])


def composite_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Item rows against distinct (order_id, order_item_id) pairs, nulls included."""
    return profiles.composite_key_profile(tables(spark, folder).order_items,
                                          ["order_id", "order_item_id"])


def review_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows against distinct review ids and order ids, in one pass."""
    return profiles.review_key_profile(tables(spark, folder).order_reviews)


def join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows before, and joined rows after, the join to items."""
    t = tables(spark, folder)
    return profiles.join_fanout(t.shop_orders, t.order_items)


def exact_duplicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: rows, distinct rows and exact repeats."""
    return profiles.exact_duplicate_profile(list(tables(spark, folder).all().items()))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """Ten orders, the repeatable variant: the smallest order ids (a top-k, no full sort)."""
    return profiles.preview(tables(spark, folder).shop_orders, 10, order_by="order_id")


def approx_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rows and sketched distinct counts of key columns of the large tables."""
    t = tables(spark, folder)
    return profiles.approx_key_profile([
        ("order_items", "order_id", t.order_items),
        ("order_reviews", "review_id", t.order_reviews),
        ("order_reviews", "order_id", t.order_reviews),
        ("geolocation", "geolocation_zip_code_prefix", t.geolocation)])


def approx_distinct_buyers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: customer records and a sketched count of distinct people."""
    return profiles.approx_distinct_by_group(
        tables(spark, folder).customers, "customer_state", "customer_unique_id",
        "customer_records", "approx_buyers")


def approx_promised_days_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and upper percentiles of promised days."""
    days = ds.promised_days(tables(spark, folder).shop_orders).where(
        "promised_delivery_days IS NOT NULL")
    return profiles.approx_quantiles(days, "promised_delivery_days",
                                     [0.25, 0.5, 0.75, 0.9, 0.99])


def approx_hot_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least 1 % of item rows, with their share."""
    return profiles.heavy_hitters(tables(spark, folder).order_items, "product_id", 0.01)


# ---------------------------------------------------------------- reports

def products_english_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each product with the English name of its category."""
    t = tables(spark, folder)
    return reports.products_english_category(t.products, t.category_translation)


def geolocation_per_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """One coordinate and modal state per ZIP prefix."""
    return reports.geolocation_per_prefix(tables(spark, folder).geolocation)


def customer_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer record with its ZIP prefix coordinate."""
    t = tables(spark, folder)
    return reports.customer_coordinates(t.customers, t.geolocation)


def seller_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Each seller with its ZIP prefix coordinate."""
    t = tables(spark, folder)
    return reports.seller_coordinates(t.sellers, t.geolocation)


def seller_customer_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle km between seller and customer for every item row."""
    t = tables(spark, folder)
    return reports.seller_customer_distance(t.order_items, t.shop_orders, t.customers,
                                            t.sellers, t.geolocation)


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw city spellings grouped by a case-, accent- and space-blind key."""
    return reports.city_name_variants(tables(spark, folder).geolocation)


def repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """People with two or more orders, with first and last purchase."""
    t = tables(spark, folder)
    return reports.repeat_buyers(t.shop_orders, t.customers)


def order_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per status and their share of all orders."""
    return reports.order_status_summary(tables(spark, folder).shop_orders)


def monthly_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, items and item revenue per purchase month."""
    t = tables(spark, folder)
    return reports.monthly_order_volume(t.shop_orders, t.order_items)


def delivery_days_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders and mean and maximum delivery days per state."""
    t = tables(spark, folder)
    return reports.delivery_days_by_state(t.shop_orders, t.customers)


def order_lifecycle_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: hours to approval and days in handling, transit and total, and delay."""
    return reports.order_lifecycle_durations(tables(spark, folder).shop_orders)


def late_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Late share of labelled orders per customer state."""
    return reports.late_rate_by_state(_dataset(spark, folder))


def late_rate_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Late share of the labelled orders each seller took part in."""
    t = tables(spark, folder)
    return reports.late_rate_by_seller(t.shop_orders, t.order_items)


def monthly_late_share(spark: SparkSession, folder: str) -> DataFrame:
    """Late share by month of the estimated delivery date."""
    return reports.monthly_late_share(tables(spark, folder).shop_orders)


def review_score_by_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review score and low-score share of late, on-time and undelivered orders."""
    t = tables(spark, folder)
    return reports.review_score_by_lateness(t.order_reviews, t.shop_orders)


def top_sellers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sellers with the most item revenue, ranked."""
    return reports.top_sellers_by_revenue(tables(spark, folder).order_items)


def seller_dispatch_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: items handed to the carrier and how many after the shipping limit."""
    t = tables(spark, folder)
    return reports.seller_dispatch_delays(t.order_items, t.shop_orders)


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Items, orders, revenue and freight per English category."""
    t = tables(spark, folder)
    return reports.category_revenue(t.order_items, t.products, t.category_translation)


def payment_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Payments, orders, value and mean installments per stored payment type."""
    return reports.payment_type_profile(tables(spark, folder).order_payments)


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose payments differ from item prices plus freight."""
    t = tables(spark, folder)
    return reports.payment_reconciliation(t.shop_orders, t.order_items, t.order_payments)


def latest_review_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, its most recently answered review and its review count."""
    return reports.latest_review_per_order(tables(spark, folder).order_reviews)


def item_rows_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Item rows with exact repeats removed."""
    return reports.item_rows_dedup(tables(spark, folder).order_items)


# ---------------------------------------------------------------- stored tables and layouts

def _store(spark: SparkSession, purpose: str) -> TableStore:
    root = run_dir(spark, purpose)
    return TableStore(spark, root, database=f"store_{os.path.basename(root).split('-')[-1]}")


def tables_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the nine tables, then drop and recreate them empty (so a reload never doubles).

    The given tables are published as catalog entries only (no copy); the rebuild
    re-points every entry at a new, empty version.  Returns rows before and after
    per table, in load order.
    """
    store = _store(spark, "tables-rebuild")
    for name in TABLES:
        store.register_external(name, table_path(folder, name))
    before = {t: store.read(t) for t in TABLES}
    counts_before = quality.table_counts(before).collect()
    recreate_tables(store)
    after = {r["table_name"]: r["row_count"]
             for r in quality.table_counts(store.frames()).collect()}
    return spark.createDataFrame(
        [(r["table_name"], r["row_count"], after[r["table_name"]]) for r in counts_before],
        "table_name string, rows_before bigint, rows_after bigint")


def feature_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four order tables (catalog entries only, no copy) and define the views."""
    store = _store(spark, "feature-views")
    for name in ("customers", "shop_orders", "order_items", "order_payments"):
        store.register_external(name, table_path(folder, name))
    return rebuild.feature_views(store)


def clustered_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order tables bucketed alike on order_id (orders also by month); report rows and split orders."""
    return layout.clustered_layout(spark, tables(spark, folder).all(),
                                   run_dir(spark, "clustered-layout"))


def dataset_snapshot_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dataset split by purchase year and month, then read the published snapshot back."""
    target = run_dir(spark, "dataset-snapshot")
    layout.write_dataset_snapshot(_dataset(spark, folder), target)
    return layout.read_dataset_snapshot(spark, target)


def quarantine_load(spark: SparkSession, folder: str) -> DataFrame:
    """Publish constraint-keeping rows of all nine tables; set the rest aside with a reason."""
    return quarantine.quarantine_load(spark, tables(spark, folder).all(),
                                      run_dir(spark, "quarantine-load"))


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows numbered 1..n in stored order, without a global sort."""
    return keys.surrogate_key(tables(spark, folder).order_reviews, "review_row_id")


# An example of ad hoc SQL over the published tables and views: late share of
# delivered orders by customer state, from the dataset view.
LATE_SHARE_BY_STATE_QUERY = """
SELECT customer_state, count(*) AS delivered_orders, avg(is_late) AS late_share
FROM analytics.ml_order_dataset
WHERE is_late IS NOT NULL
GROUP BY customer_state
"""


LATE_SHARE_BY_STATE_SQL = """
SELECT customer_state, count(*) AS delivered_orders, avg(is_late) AS late_share
FROM ({dataset}) WHERE is_late IS NOT NULL GROUP BY customer_state
""".format(dataset=ds.ML_ORDER_DATASET_SQL)


def sql_query(spark: SparkSession, folder: str, sql: str = LATE_SHARE_BY_STATE_QUERY) -> DataFrame:
    """Ad hoc SQL over the published tables (``<db>.<table>``) and ``analytics`` views."""
    store = _store(spark, "sql-query")
    for name in TABLES:
        store.register_external(name, table_path(folder, name))
    rebuild.define_feature_views(store)
    return spark.sql(sql)


# ---------------------------------------------------------------- monitoring

def seller_delivery_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Items, revenue, late share, dispatch delay and review score of each seller."""
    t = tables(spark, folder)
    return monitoring.seller_delivery_scorecard(t.order_items, t.shop_orders, t.order_reviews)


def feature_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean, null share and zero share of each model feature."""
    return monitoring.feature_drift_by_month(_dataset(spark, folder))


def review_text_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Share of reviews with text and message lengths, per score."""
    return monitoring.review_text_profile(tables(spark, folder).order_reviews)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new customers who buy again, by months since."""
    t = tables(spark, folder)
    return monitoring.customer_cohort_retention(t.shop_orders, t.customers)


def delivery_promise_by_lane(spark: SparkSession, folder: str) -> DataFrame:
    """Days to promise on each route so that nine in ten deliveries arrive in time."""
    t = tables(spark, folder)
    return monitoring.delivery_promise_by_lane(t.order_items, t.shop_orders, t.customers, t.sellers)


def review_word_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of review messages go with low scores."""
    return monitoring.review_word_scores(tables(spark, folder).order_reviews)


def seller_record_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """What was known about each seller of an order when it was placed: orders, late deliveries, reviews."""
    t = tables(spark, folder)
    return track_record.seller_record_at_purchase(t.order_items, t.shop_orders, t.order_reviews)


def delivery_time_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders still undelivered so many days after purchase, per customer state."""
    t = tables(spark, folder)
    return survival.delivery_time_survival(t.shop_orders, t.customers)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of products that at least two orders contain, and how much more often than by chance."""
    return baskets.products_bought_together(tables(spark, folder).order_items)


def nearest_sellers_per_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest sellers of each ZIP prefix with customers."""
    t = tables(spark, folder)
    return nearest.nearest_sellers(t.customers, t.sellers, t.geolocation)


def payment_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from purchase to an order's payments, and from there to its approval."""
    t = tables(spark, folder)
    return payments.payment_lag_features(t.shop_orders, t.payment_times)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, distinct values, ranges and text lengths of every column of the nine tables."""
    return columns.column_profile(tables(spark, folder).all())


def enriched_order_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The order dataset with parcel size, distance, customer history and seller record."""
    return enrichment.enriched_order_dataset(tables(spark, folder))


# ---------------------------------------------------------------- late-delivery model

def _split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    dataset = _dataset(spark, folder)
    split = learning.train_test_split(dataset)
    return dataset, split


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled orders assigned to train or test (20 %), stratified by label."""
    return _split(spark, folder)[1]


def train_late_delivery_model(spark: SparkSession, folder: str,
                              path: str | None = None) -> tuple[str, DataFrame, DataFrame]:
    """Fit on the train split of the folder's current orders and save the model.

    Returns the model's path (``path`` or a fresh one), the dataset and the
    split.  Both are checkpointed into the shared folder, so the model's inputs
    do not depend on recomputing the joins after a lost executor.
    """
    dataset, split = _split(spark, folder)
    dataset = dataset.checkpoint()
    split = split.checkpoint()
    path = path or run_dir(spark, "late-delivery-model")
    learning.fit_late_delivery_model(dataset, split).write().save(path)
    return path, dataset, split


def late_delivery_classifier(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit the late-delivery model on the train split, save it, and score the test rows.

    The test-set evaluation (rows, positives, ROC area, precision, recall) is
    written next to the saved model as ``<model>-metrics``.
    """
    path, dataset, split = train_late_delivery_model(spark, folder, path)
    predictions = learning.test_predictions(PipelineModel.load(path), dataset, split)
    learning.evaluate(predictions).write.mode("overwrite").parquet(f"{path}-metrics")
    return predictions


def late_delivery_scoring(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Score the orders now in transit with the model saved at ``path``, or with a new one if none is named."""
    path = path or train_late_delivery_model(spark, folder)[0]
    return learning.in_transit_scores(PipelineModel.load(path), _dataset(spark, folder))


def model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows, positives, ROC area, precision and recall of a model fitted on the train split."""
    path, dataset, split = train_late_delivery_model(spark, folder)
    predictions = learning.test_predictions(PipelineModel.load(path), dataset, split).checkpoint()
    return learning.evaluate(predictions)


def late_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Score each month's orders with a model of earlier deliveries only.

    Rows, late orders and ROC area per month are written next to the scores, as ``<scores>-metrics``.
    """
    target = run_dir(spark, "late-model-backtest")
    scores = backtest.backtest(_dataset(spark, folder), tables(spark, folder).shop_orders, target)
    backtest.monthly_quality(scores).write.parquet(f"{target}-metrics")
    return scores


# Equivalent SQL (DuckDB dialect): rows per table before the rebuild, none after.
TABLES_REBUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.source}' AS table_name, count(*) AS rows_before, CAST(0 AS BIGINT) AS rows_after "
    f"FROM {t.name}" for t in LOAD_ORDER)

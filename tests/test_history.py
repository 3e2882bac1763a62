"""Seller records, merged exports, releases, monthly tests of the model and word scores, on made-up rows."""

import datetime as dt
import os
import random

import pytest

from marketlens.model import ORDERS, TABLES, stored_schema
from marketlens.operators.quality import CheckFailed
from marketlens.plans import backtest, monitoring, order_updates, release
from marketlens.session import run_dir
from marketlens.sources.tables import tables


def day(text):
    return None if text is None else dt.datetime.fromisoformat(f"2018-{text}")


def orders_of(spark, rows):
    """Orders of (id, purchase, delivery, estimate)."""
    columns = [name for name, _ in ORDERS.loaded_columns]
    filled = [{"order_id": i, "customer_id": f"c{i}", "order_purchase_timestamp": day(p),
               "order_delivered_customer_date": day(d), "order_estimated_delivery_date": day(e)} for i, p, d, e in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in filled], stored_schema(ORDERS))


def test_words_keep_accents_and_marks(spark):
    reviews = spark.createDataFrame(
        [(1, "NÃO chegou!!não"), (5, "não 😀bom😀"), (2, "não\nchegou2vezes"), (4, None), (6, "bom"), (None, "bom"), (3, "")],
        "review_score int, review_comment_message string")
    found = {r.word: (r.reviews, r.average_score, r.low_score_share)
             for r in monitoring.review_word_scores(reviews).collect()}
    assert found == {"não": (2, 1.5, 1.0), "não": (1, 5.0, 0.0), "chegou": (2, 1.5, 1.0), "vezes": (1, 2.0, 1.0),
                     "bom": (1, 5.0, 0.0)}


def test_exports_merge_alike_in_any_order(spark):
    """An order that changes, one that is only in the first export, and a stop that leaves a merge to be repeated."""
    exports = {dt.date(2018, 1, 1): [("A", "01-02", None, "01-20"), ("B", "01-03", None, "01-20")],
               dt.date(2018, 2, 1): [("A", "01-02", "02-03", "01-20"), ("C", "02-04", None, None)],
               dt.date(2018, 3, 1): [("C", "02-04", "03-01", None)]}
    results = []
    for seed in range(3):
        arrivals = [*exports, *exports][:4 + seed % 2 * 2]
        random.Random(seed).shuffle(arrivals)
        arrivals += [m for m in exports if m not in arrivals]
        stored = order_updates.OrderUpdates(spark, run_dir(spark, "updates-test"))
        for k, month in enumerate(arrivals):
            stored.merge(orders_of(spark, exports[month]), month)
            if k in (1, 3):
                stored.compact()
        results.append({r.order_id: (r.order_delivered_customer_date, r.is_late, r.exports, r.last_export)
                        for r in stored.read().collect()})
    assert results[0] == results[1] == results[2] == {
        "A": (day("02-03"), 1, 2, dt.date(2018, 2, 1)), "B": (None, None, 1, dt.date(2018, 1, 1)),
        "C": (day("03-01"), 0, 2, dt.date(2018, 3, 1))}


def test_failed_release_keeps_the_earlier_one(spark):
    orders = orders_of(spark, [("A", "01-02", "01-09", "01-20")])
    row = {"customers": ("cA", "u", 1, "x", "SP"), "order_items": ("A", 1, "P", "S", None, None, None),
           "products": ("P",), "sellers": ("S",), "order_payments": ("A", 1), "order_reviews": ("r", "A")}
    frames = {}
    for name, table in TABLES.items():
        schema = stored_schema(table)
        values = row.get(name, ("x",) if name == "category_translation" else (1,))
        frames[name] = spark.createDataFrame([values + (None,) * (len(schema) - len(values))], schema)
    frames["shop_orders"] = orders
    folder = run_dir(spark, "release-test")
    assert release.released_dataset(spark, folder) is None
    with pytest.raises(CheckFailed):
        release.release_dataset(frames | {"products": frames["products"].limit(0)}, folder)
    assert release.released_dataset(spark, folder) is None
    release.release_dataset(frames, folder)
    with pytest.raises(CheckFailed) as failure:
        release.release_dataset(frames | {"shop_orders": orders.union(orders_of(spark, [("B", "01-02", None, None)]))}, folder)
    assert (failure.value.name, failure.value.observed) == ("orders -> customers", 1)
    assert [r.order_id for r in release.released_dataset(spark, folder).collect()] == ["A"]


def test_backtest_knows_only_earlier_deliveries(spark, data_root):
    """Each month's history has the right size, and later deliveries change no earlier score."""
    t = tables(spark, os.path.join(data_root, "sf0.01"))
    from marketlens.plans.dataset import ml_order_dataset
    early = t.shop_orders.where("order_purchase_timestamp < '2017-03-01' or order_purchase_timestamp is null")
    shorter = early.where("order_purchase_timestamp < '2017-02-01'")
    scores = []
    for orders in (early, shorter):
        dataset = ml_order_dataset(orders, t.customers, t.order_items, t.order_payments)
        scores.append(backtest.backtest(dataset, orders, run_dir(spark, "backtest-test"), rounds=2).toPandas())
    known = early.toPandas()
    for (year, month), part in scores[0].groupby(["purchase_year", "purchase_month"]):
        start = dt.datetime(year, month, 1)
        before = known[(known.order_purchase_timestamp < start) & (known.order_delivered_customer_date < start)]
        joined = before.merge(t.customers.select("customer_id").toPandas(), on="customer_id")
        assert set(part.training_orders) == {len(joined)}
    both = scores[0].merge(scores[1], on="order_id")
    assert len(both) == len(scores[1]) > 50 and (both.probability_late_x == both.probability_late_y).all()


def test_monthly_quality_counts_ties_half(spark):
    rows = [("a", 2018, 1, 1, 9, 0.5), ("b", 2018, 1, 0, 9, 0.5), ("c", 2018, 1, 0, 9, 0.1), ("d", 2018, 2, 0, 9, 0.1)]
    scores = spark.createDataFrame(rows, "order_id string, purchase_year int, purchase_month int, is_late int, "
                                         "training_orders long, probability_late double")
    found = {r.purchase_month: (r.orders, r.late_orders, r.auc) for r in backtest.monthly_quality(scores).collect()}
    assert found == {1: (3, 1, 0.75), 2: (1, 0, None)}

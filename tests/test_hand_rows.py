"""Hand-checked rows: seven orders whose features were worked out by hand.

All ids and values are made up for the test.  They pin the label's strict
comparison, Sunday-0 weekdays, wall-clock durations across a daylight-saving
change, null handling in rollups and zero-fill after the joins.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from marketlens.model import CUSTOMERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDERS, stored_schema
from marketlens.operators.profiles import join_fanout
from marketlens.operators.rollups import order_item_features, payment_features
from marketlens.plans.dataset import ml_order_dataset, target_distribution


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


ORDERS_ROWS = [
    ("A", "cA", "delivered", "2018-01-07 12:00:00", "2018-01-10 09:00:00", "2018-01-15 00:00:00"),
    ("B", "cB", "delivered", "2018-01-13 18:00:00", "2018-01-20 00:00:01", "2018-01-20 00:00:00"),
    ("C", "cC", "delivered", "2018-01-01 00:00:00", "2018-01-11 00:00:00", "2018-01-11 00:00:00"),
    ("D", "cD", "shipped", "2017-10-14 12:00:00", None, "2017-10-16 00:00:00"),
    ("E", "cE", "delivered", "2016-02-29 23:59:59", "2016-03-05 08:00:00", None),
    ("F", "cF", "delivered", None, "2018-03-02 00:00:00", "2018-03-01 00:00:00"),
    ("G", "cG", "delivered", "2018-05-02 06:00:00", "2018-05-03 00:00:00", "2018-05-01 00:00:00"),
]

ITEMS_ROWS = [
    ("A", 1, "P1", "S1", "20.00", "2.00"), ("A", 2, "P2", "S1", "30.00", "3.00"),
    ("A", 3, "P3", "S2", "10.00", "1.00"), ("B", 1, "P1", "S1", "10.00", "1.50"),
    ("B", 2, "P1", "S1", "10.00", "1.50"), ("B", 3, "P1", "S1", "10.01", None),
    ("C", 1, "P2", "S2", None, None), ("E", 1, "P1", "S1", "8.00", "0.00"),
    ("E", 2, "P2", "S1", None, "1.00"),
]

PAYMENT_ROWS = [
    ("A", 1, "credit_card", 3, "50.00"), ("A", 2, "voucher", 1, "16.00"),
    ("B", 1, "boleto", 1, "33.01"), ("C", 1, "other", 0, "0.00"),
    ("D", 1, "debit_card", 1, "5.00"), ("F", 1, None, None, None),
]


def money(v):
    return None if v is None else D(v)


@pytest.fixture(scope="module")
def frames(spark):
    orders = spark.createDataFrame(
        [(o, c, s, ts(p), None, None, ts(d), ts(e)) for o, c, s, p, d, e in ORDERS_ROWS],
        stored_schema(ORDERS))
    customers = spark.createDataFrame(
        [(f"c{x}", "u1" if x in "AB" else f"u{x}", 1000, "city", "SP") for x in "ABCDEFGH"],
        stored_schema(CUSTOMERS))
    items = spark.createDataFrame(
        [(o, i, p, s, None, money(pr), money(f)) for o, i, p, s, pr, f in ITEMS_ROWS],
        stored_schema(ORDER_ITEMS))
    payments = spark.createDataFrame(
        [(o, n, t, k, money(v)) for o, n, t, k, v in PAYMENT_ROWS], stored_schema(ORDER_PAYMENTS))
    return orders, customers, items, payments


def test_item_features(frames):
    _, _, items, _ = frames
    got = {r["order_id"]: r for r in order_item_features(items).collect()}
    assert tuple(got["A"])[1:] == (3, 3, 2, D("60.00"), 20.0, D("30.00"), D("6.00"))
    assert tuple(got["B"])[1:] == (3, 1, 1, D("30.01"), pytest.approx(10.003333333333334),
                                   D("10.01"), D("3.00"))
    assert tuple(got["C"])[1:] == (1, 1, 1, None, None, None, None)
    assert tuple(got["E"])[1:] == (2, 2, 1, D("8.00"), 8.0, D("8.00"), D("1.00"))


def test_payment_features(frames):
    got = {r["order_id"]: tuple(r)[1:] for r in payment_features(frames[3]).collect()}
    assert got == {
        "A": (2, D("66.00"), 3, 1, 1, 0, 0), "B": (1, D("33.01"), 1, 0, 0, 1, 0),
        "C": (1, D("0.00"), 0, 0, 0, 0, 0), "D": (1, D("5.00"), 1, 0, 0, 0, 1),
        "F": (1, None, None, 0, 0, 0, 0),
    }


def test_dataset_rows(spark, frames):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    ds = {r["order_id"]: r for r in ml_order_dataset(*frames).collect()}
    assert len(ds) == 7
    expect = {  # day of week, hour, promised days, label
        "A": (0, 12, 7.5, 0), "B": (6, 18, 6.25, 1), "C": (1, 0, 10.0, 0),
        "D": (6, 12, 1.5, None), "E": (1, 23, None, 0), "F": (None, None, None, 1),
        "G": (3, 6, -1.25, 1),
    }
    for order, (dow, hour, days, late) in expect.items():
        r = ds[order]
        assert (r["purchase_day_of_week"], r["purchase_hour"], r["is_late"]) == (dow, hour, late)
        assert r["promised_delivery_days"] == (None if days is None else pytest.approx(days))
    assert ds["A"]["total_item_price"] == D("60.00")
    assert ds["A"]["total_payment_value"] == D("66.00")
    assert ds["D"]["number_of_items"] == 0 and ds["D"]["total_item_price"] == D("0.00")
    assert ds["G"]["payment_records"] == 0 and ds["F"]["total_payment_value"] == D("0.00")
    assert ds["C"]["average_item_price"] == 0.0


def test_label_counts_and_fanout(frames):
    dist = {r["is_late"]: r["order_count"] for r in target_distribution(
        ml_order_dataset(*frames)).collect()}
    assert dist == {0: 3, 1: 3}
    orders, _, items, _ = frames
    assert tuple(join_fanout(orders, items).collect()[0]) == (7, 9)


def test_results_do_not_depend_on_time_zone(spark, frames):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = sorted(tuple(r) for r in ml_order_dataset(*frames).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    local = sorted(tuple(r) for r in ml_order_dataset(*frames).collect())
    assert utc == local


def test_results_do_not_depend_on_partitioning(spark, frames):
    one = sorted(tuple(r) for r in ml_order_dataset(*[f.coalesce(1) for f in frames]).collect())
    many = sorted(tuple(r) for r in ml_order_dataset(
        *[f.repartition(7) for f in frames]).collect())
    assert one == many

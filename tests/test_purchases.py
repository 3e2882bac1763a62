"""Survival, baskets, nearest sellers, payments and follow-up streams, on made-up rows."""

import collections
import datetime as dt
import itertools
import math
import os
import random

from marketlens.operators.columns import column_profile
from marketlens.plans.baskets import products_bought_together
from marketlens.plans.nearest import nearest_sellers
from marketlens.plans.payments import fully_paid_orders, payment_lag_features
from marketlens.plans.survival import delivery_time_survival
from marketlens.session import run_dir
from marketlens.streaming import follow_up
from marketlens.streaming.jobs import read_arrivals
from tests.test_history import day, orders_of


def test_orders_under_way_count_until_the_last_recorded_moment(spark):
    orders = orders_of(spark, [
        ("A", "01-01", "01-03 12:00", None), ("B", "01-01", "01-03", None), ("C", "01-01", "01-06", None),
        ("D", "01-08", None, None),                         # followed for 2 days only
        ("E", "01-01", "01-11", None), ("F", None, "01-02", None), ("G", "01-05", "01-04", None),
        ("H", "01-10", None, None), ("X", "01-01", "01-02", None)])
    customers = spark.createDataFrame([(f"c{i}", None if i == "X" else "SP") for i in "ABCDEFGHX"],
                                      "customer_id string, customer_state string")
    found = {tuple(r)[:4]: r[4] for r in delivery_time_survival(orders, customers).collect()}
    # Six orders of SP are followed: for 2, 2, 5, 3, 10 and 1 days.
    assert {k: round(v, 9) for k, v in found.items()} == {
        ("SP", 2, 5, 2): 0.6, ("SP", 5, 2, 1): 0.3, ("SP", 10, 1, 1): 0.0, (None, 1, 1, 1): 0.0}


def test_sets_of_products_equal_plain_counts(spark):
    pick = random.Random(5)
    baskets = [pick.sample("abcdefgh", pick.choice([1, 1, 2, 3, 4])) + ["hot"] * (i % 2) for i in range(60)]
    rows = [(f"o{i}", p) for i, b in enumerate(baskets) for p in b + b[:1]] + [("o1", None), ("none", None)]
    items = spark.createDataFrame(rows, "order_id string, product_id string")
    single = collections.Counter(p for b in baskets for p in set(b))
    sets = collections.Counter(s for b in baskets for k in range(2, 6) for s in itertools.combinations(sorted(set(b)), k))
    want = {s: (n, n / 60 / math.prod(single[p] / 60 for p in s)) for s, n in sets.items() if n > 1}
    found = {tuple(r.products): (r.orders, r.lift) for r in products_bought_together(items).collect()}
    assert {s: n for s, (n, _) in found.items()} == {s: n for s, (n, _) in want.items()}
    assert all(math.isclose(found[s][1], want[s][1]) for s in want)
    for few in (items.limit(0), items.where("order_id = 'o0'")):
        assert products_bought_together(few).count() == 0


def test_nearest_sellers_anywhere_on_earth(spark):
    """Crowded places, the poles, the date line and far islands; half of the sellers share one prefix."""
    pick = random.Random(8)
    spots = ([(pick.uniform(-90, 90), pick.uniform(-180, 180)) for _ in range(60)]
             + [(-23.5 + pick.gauss(0, 0.05), -46.6 + pick.gauss(0, 0.05)) for _ in range(60)]
             + [(90.0, 0.0), (-90.0, 50.0), (10.0, 180.0), (10.0, -180.0), (10.0, 179.999), (0.0, 0.0)])
    places = dict(enumerate(spots))
    geo = spark.createDataFrame([(z, *p, "SP") for z, p in places.items()] + [(500, None, 3.0, "SP"), (501, math.nan, 1.0, "SP")],
                                "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
                                "geolocation_state string")
    homes = [pick.randrange(len(spots)) if i % 2 else 70 for i in range(80)] + [500, 501, 999, None]
    sellers = spark.createDataFrame([(f"s{i:03}", z) for i, z in enumerate(homes)],
                                    "seller_id string, seller_zip_code_prefix int")
    customers = spark.createDataFrame([(z,) for z in [*places, 1, 500, 501, 999, None]], "customer_zip_code_prefix int")

    def km(a, b):
        (p, l), (q, m) = (map(math.radians, x) for x in (a, b))
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
        return round(2 * 6371.0 * math.asin(min(1.0, math.sqrt(h))), 3)

    found = collections.defaultdict(list)
    for r in sorted(nearest_sellers(customers, sellers, geo).collect()):
        found[r.zip_code_prefix].append((r.distance_km, r.seller_id))
    assert found == {z: sorted((km(p, places[h]), f"s{i:03}") for i, h in enumerate(homes) if h in places)[:5]
                     for z, p in places.items()}
    assert nearest_sellers(customers, sellers.where("seller_id in ('s001', 's003')"), geo).count() == 2 * len(spots)
    assert nearest_sellers(customers, sellers.limit(0), geo).count() == 0


def test_payment_times_and_full_payment(spark):
    times = spark.createDataFrame(
        [("A", 1, day("01-01 06:00")), ("A", 2, day("01-03")), ("A", 2, day("01-03")), ("A", 3, day("01-03")),
         ("B", 1, None), ("C", 1, day("01-09")), ("Z", 1, day("01-01"))],
        "order_id string, payment_sequential long, paid_at timestamp_ntz")
    orders = orders_of(spark, [("A", "01-01 12:00", None, None), ("B", "01-01", None, None), ("C", None, None, None)])
    assert {tuple(r) for r in payment_lag_features(orders, times).collect()} == {
        ("A", 3, -6.0, 36.0, None), ("B", 0, None, None, None), ("C", 1, None, None, None)}
    payments = spark.sql("""select order_id, payment_sequential, cast(value as decimal(12,2)) as payment_value from values
        ('A', 1L, 5), ('A', 2L, 3), ('A', 2L, 3), ('A', 3L, 4), ('B', 1L, 99), ('C', 1L, 1) as t(order_id, payment_sequential, value)""")
    items = spark.sql("""select order_id, item as order_item_id, cast(price as decimal(12,2)) as price,
        cast(freight as decimal(12,2)) as freight_value
        from values ('A', 1, 6, 2), ('A', 1, 6, 2), ('A', 2, 1, null), ('B', 1, 1, 1), ('C', 1, 1, 1) as t(order_id, item, price, freight)""")
    # Nine are due for A: 5 come first, then 3 and 4 at the same moment.
    assert [tuple(map(str, r)) for r in fully_paid_orders(times, payments, items).collect()] == [
        ("A", "9.00", "12.00", "2018-01-03 00:00:00")]


def test_late_answer_takes_a_reported_order_out_again(spark):
    root = run_dir(spark, "unreviewed-test")
    asked = orders_of(spark, [("A", "01-01", None, None), ("B", "01-01", None, None), ("C", "05-01", None, None),
                              ("D", None, None, None)])
    schema = "order_id string, review_answer_timestamp timestamp_ntz"
    waves = [[("X", day("04-01")), ("B", day("03-03"))],        # B is answered a day too late
             [("A", day("03-02")), ("A", day("03-02")), ("B", None)]]   # A just in time, but reported late
    asked.write.parquet(os.path.join(root, "orders", "1"))
    reported = []
    for n, rows in enumerate(waves):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, "reviews", str(n)))
        orders = read_arrivals(spark, os.path.join(root, "orders", "*"), asked.schema)
        reviews = read_arrivals(spark, os.path.join(root, "reviews", "*"), spark.createDataFrame([], schema).schema)
        follow_up.stream_order_answers(orders, reviews, os.path.join(root, "sink"), os.path.join(root, "checkpoint"))
        reported.append({(r.order_id, r.deadline) for r in
                         follow_up.unreviewed_orders(spark, os.path.join(root, "sink")).collect()})
    due = dt.datetime(2018, 3, 2)
    assert reported == [{("A", due), ("B", due)}, {("B", due)}]


def test_columns_of_empty_and_odd_tables(spark):
    odd = spark.createDataFrame([(0.0, " a"), (-0.0, "é😀"), (math.nan, ""), (None, " a"), (2.5, None)], "x double, t string")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in column_profile({"odd": odd, "empty": odd.select("t").limit(0)}).collect()}
    none = (None,) * 2
    assert found == {("odd", "x"): (5, 1, 3, 2, 0.0, 2.5, *none, *none, None),
                     ("odd", "t"): (5, 1, 3, 2, *none, *none, 0, 2, 2),
                     ("empty", "t"): (0, 0, 0, 0, *none, *none, *none, 0)}

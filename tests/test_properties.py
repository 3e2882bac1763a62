"""Properties over random small tables (all rows generated for the test).

* item and payment totals are conserved through the order dataset;
* the dataset has one row per order with a customer record;
* orphan counts equal a plain count of unmatched child rows, nulls included.
"""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.model import CUSTOMERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDERS, stored_schema
from marketlens.operators.quality import count_orphans
from marketlens.plans.dataset import ml_order_dataset

ORDER_IDS = [f"o{i}" for i in range(6)]
money = st.one_of(st.none(), st.decimals(min_value=0, max_value=999, places=2,
                                          allow_nan=False, allow_infinity=False))
item_rows = st.lists(st.tuples(st.sampled_from(ORDER_IDS + ["orphan"]),
                               st.integers(1, 3), st.sampled_from(["p1", "p2", None]),
                               st.sampled_from(["s1", "s2"]), money, money), max_size=25)
payment_rows = st.lists(st.tuples(st.sampled_from(ORDER_IDS), st.integers(1, 3),
                                  st.sampled_from(["credit_card", "voucher", "boleto", None]),
                                  st.one_of(st.none(), st.integers(0, 12)), money), max_size=15)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frames(spark, items, payments):
    orders = spark.createDataFrame(
        [(o, f"c{i % 4}", "delivered", None, None, None, None, None)
         for i, o in enumerate(ORDER_IDS)], stored_schema(ORDERS))
    customers = spark.createDataFrame(
        [(f"c{i}", f"u{i}", 1000 + i, "city", "SP") for i in range(3)], stored_schema(CUSTOMERS))
    item_df = spark.createDataFrame(
        [(o, n, p, s, None, pr, fr) for o, n, p, s, pr, fr in items], stored_schema(ORDER_ITEMS))
    pay_df = spark.createDataFrame(payments, stored_schema(ORDER_PAYMENTS))
    return orders, customers, item_df, pay_df


@SETTINGS
@given(items=item_rows, payments=payment_rows)
def test_totals_are_conserved_and_grain_holds(spark, items, payments):
    orders, customers, item_df, pay_df = _frames(spark, items, payments)
    ds = ml_order_dataset(orders, customers, item_df, pay_df).collect()
    kept = {f"o{i}" for i in range(6) if i % 4 < 3}
    assert sorted(r["order_id"] for r in ds) == sorted(kept)
    expect_price = sum((pr for o, _, _, _, pr, _ in items if o in kept and pr is not None),
                       Decimal(0))
    expect_items = sum(1 for o, *_ in items if o in kept)
    expect_paid = sum((v for o, _, _, _, v in payments if o in kept and v is not None), Decimal(0))
    assert sum((r["total_item_price"] for r in ds), Decimal(0)) == expect_price
    assert sum(r["number_of_items"] for r in ds) == expect_items
    assert sum((r["total_payment_value"] for r in ds), Decimal(0)) == expect_paid
    assert all(r["total_item_price"] is not None and r["payment_records"] is not None for r in ds)


@SETTINGS
@given(items=item_rows)
def test_orphan_counts_match_a_plain_count(spark, items):
    orders, _, item_df, _ = _frames(spark, items, [])
    known = set(ORDER_IDS)
    got = count_orphans(item_df, "order_id", orders, "order_id", null_is_orphan=True).collect()
    assert got[0]["violations"] == sum(1 for o, *_ in items if o not in known)
    products = item_df.sparkSession.createDataFrame([("p1",)], "product_id string")
    strict = count_orphans(item_df, "product_id", products, "product_id",
                           null_is_orphan=False).collect()[0]["violations"]
    assert strict == sum(1 for _, _, p, *_ in items if p is not None and p != "p1")
    lenient = count_orphans(item_df, "product_id", products, "product_id",
                            null_is_orphan=True).collect()[0]["violations"]
    assert lenient == sum(1 for _, _, p, *_ in items if p != "p1")

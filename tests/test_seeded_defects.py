"""One defect at a time: every check can fail, and only the check it concerns.

The base tables are small, made up for the test and clean: seven orders with
customers cA..cG (plus cH without an order), products P1..P3, sellers S1, S2.
"""

import pytest

from marketlens.model import (CATEGORY_TRANSLATION, CUSTOMERS, GEOLOCATION, ORDER_ITEMS,
                              ORDER_PAYMENTS, ORDERS, PRODUCTS, SELLERS, stored_schema)
from marketlens.operators.quality import (CheckFailed, check_violations, foreign_key_violations,
                                          grain_check, not_null_violations,
                                          primary_key_violations, relationship_checks,
                                          require_grain, table_counts)
from marketlens.plans.dataset import ml_order_dataset

ORDERS_IDS = "ABCDEFG"


def base_rows():
    return {
        "customers": [(f"c{o}", f"u{o}", 1000, "city", "SP") for o in ORDERS_IDS + "H"],
        "geolocation": [(1000, -23.5, -46.6, "city", "SP"), (1000, -23.6, -46.7, "city", "SP")],
        "products": [(p, "cat", None, None, None, None, None, None, None)
                     for p in ("P1", "P2", "P3")],
        "sellers": [("S1", 1000, "city", "SP"), ("S2", 1000, "city", "SP")],
        "category_translation": [("cat", "category")],
        "shop_orders": [(o, f"c{o}", "delivered", None, None, None, None, None) for o in ORDERS_IDS],
        "order_items": [("A", 1, "P1", "S1", None, None, None), ("A", 2, "P2", "S1", None, None, None),
                        ("B", 1, "P3", "S2", None, None, None)],
        "order_payments": [("A", 1, "voucher", 1, None)],
        "order_reviews": [("r1", "A", 5, None, None, None, None), ("r1", "B", 1, None, None, None, None),
                          ("r2", "B", None, None, None, None, None)],
    }


SCHEMAS = {
    "customers": stored_schema(CUSTOMERS), "geolocation": stored_schema(GEOLOCATION),
    "products": stored_schema(PRODUCTS), "sellers": stored_schema(SELLERS),
    "category_translation": stored_schema(CATEGORY_TRANSLATION),
    "shop_orders": stored_schema(ORDERS), "order_items": stored_schema(ORDER_ITEMS),
    "order_payments": stored_schema(ORDER_PAYMENTS),
    "order_reviews": "review_id string, order_id string, review_score smallint, "
                     "review_comment_title string, review_comment_message string, "
                     "review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz",
}


def frames(spark, rows):
    return {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}


def dataset(f):
    return ml_order_dataset(f["shop_orders"], f["customers"], f["order_items"],
                            f["order_payments"])


@pytest.mark.parametrize("table, index, column, bad, fk, relationship", [
    ("shop_orders", 0, 1, "cX", "fk_orders_customer", "orders -> customers"),
    ("order_items", 0, 0, "X", "fk_items_order", "items -> orders"),
    ("order_items", 0, 2, "PX", "fk_items_product", "items -> products"),
    ("order_items", 0, 3, "SX", "fk_items_seller", "items -> sellers"),
    ("order_payments", 0, 0, "X", "fk_payments_order", "payments -> orders"),
    ("order_reviews", 0, 1, "X", "fk_reviews_order", "reviews -> orders"),
])
def test_unknown_parent_is_reported_once(spark, table, index, column, bad, fk, relationship):
    rows = base_rows()
    row = list(rows[table][index])
    row[column] = bad
    rows[table][index] = tuple(row)
    f = frames(spark, rows)
    fks = {r["constraint_name"]: r["violations"] for r in foreign_key_violations(f).collect()}
    assert fks == {name: int(name == fk) for name in fks}
    rel = {r["relationship"]: r["orphans"] for r in relationship_checks(f).collect()}
    assert rel == {name: int(name == relationship) for name in rel}


def test_null_product_is_a_null_and_an_orphan_but_not_a_foreign_key_violation(spark):
    rows = base_rows()
    rows["order_items"][0] = ("A", 1, None, "S1", None, None, None)
    f = frames(spark, rows)
    nulls = {(r["table_name"], r["column_name"]): r["violations"]
             for r in not_null_violations(f).collect()}
    assert nulls[("order_items", "product_id")] == 1 and sum(nulls.values()) == 1
    rel = {r["relationship"]: r["orphans"] for r in relationship_checks(f).collect()}
    assert rel["items -> products"] == 1
    fks = {r["constraint_name"]: r["violations"] for r in foreign_key_violations(f).collect()}
    assert fks["fk_items_product"] == 0


def test_repeated_item_key_is_reported(spark):
    rows = base_rows()
    rows["order_items"].append(rows["order_items"][0])
    got = [tuple(r) for r in primary_key_violations(
        frames(spark, rows)["order_items"], ["order_id", "order_item_id"]).collect()]
    assert got == [("A", 1, 2)]


def test_repeated_customer_breaks_the_grain(spark):
    rows = base_rows()
    rows["customers"].append(rows["customers"][0])
    f = frames(spark, rows)
    report = grain_check(dataset(f))
    assert tuple(report.collect()[0]) == (8, 7, False)
    with pytest.raises(CheckFailed):
        require_grain(report)


def test_removed_customer_is_an_orphan_but_keeps_the_grain(spark):
    rows = base_rows()
    rows["customers"] = [r for r in rows["customers"] if r[0] != "cA"]
    f = frames(spark, rows)
    rel = {r["relationship"]: r["orphans"] for r in relationship_checks(f).collect()}
    assert rel["orders -> customers"] == 1
    assert tuple(grain_check(dataset(f)).collect()[0]) == (6, 6, True)


def test_scores_outside_the_range_are_reported(spark):
    rows = base_rows()
    rows["order_reviews"] += [("r3", "C", 0, None, None, None, None),
                              ("r4", "C", 6, None, None, None, None),
                              ("r5", "C", None, None, None, None, None)]
    got = sorted(r["review_score"] for r in check_violations(
        frames(spark, rows)["order_reviews"]).collect())
    assert got == [0, 6]


def test_orphan_report_reads_each_table_once(spark, tmp_path):
    """A null key of a parent matches nothing, and repeated parent keys change no count."""
    from marketlens.operators.quality import orphan_report
    rows = {"people": ("id string, boss string", [("a", None), ("b", "a"), ("b", "x"), (None, "b")]),
            "pets": ("id int, owner string", [(1, "a"), (2, "z"), (3, None), (4, "z")])}
    for name, (schema, values) in rows.items():
        spark.createDataFrame(values, schema).write.parquet(str(tmp_path / name))
    frames = {name: spark.read.parquet(str(tmp_path / name)) for name in rows}
    checks = [("owners", "pets", "owner", "people", "id"), ("bosses", "people", "boss", "people", "id"),
              ("ids", "people", "id", "pets", "id")]
    strict = orphan_report(frames, checks, null_is_orphan=True)
    assert [tuple(r) for r in strict.collect()] == [("owners", 3), ("bosses", 2), ("ids", 4)]
    lenient = orphan_report(frames, checks, null_is_orphan=False)
    assert [tuple(r) for r in lenient.collect()] == [("owners", 2), ("bosses", 1), ("ids", 3)]
    assert strict._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2


def test_key_violations_count_every_row_of_a_bad_key(spark):
    from marketlens.operators.quality import primary_key_violation_count
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("a", None), (None, 1), (None, None), ("b", 1)],
                                 "id string, part int")
    assert primary_key_violation_count(rows, ["id", "part"]).first()[0] == 5
    assert primary_key_violation_count(rows, ["id"]).first()[0] == 6
    assert primary_key_violation_count(rows.limit(0), ["id"]).first()[0] == 0


def test_foreign_key_orphans_lists_rows_and_lets_nulls_pass(spark):
    from marketlens.operators.quality import foreign_key_orphans
    rows = base_rows()
    rows["order_items"] += [("A", 3, "PX", "S1", None, None, None),
                            ("A", 4, None, "S1", None, None, None)]
    f = frames(spark, rows)
    got = [(r["order_id"], r["order_item_id"]) for r in foreign_key_orphans(
        f["order_items"], "product_id", f["products"], "product_id").collect()]
    assert got == [("A", 3)]

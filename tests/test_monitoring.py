"""The monitoring reports against equivalent SQL on the sample tables, and on a few worked-out rows."""

import datetime as dt
from decimal import Decimal

import pytest

from marketlens import jobs
from marketlens.plans import monitoring
from tests.oracle import assert_matches_sql

LATE = ("CASE WHEN order_delivered_customer_date IS NULL THEN NULL "
        "WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END")

SQL = {
    "seller_delivery_scorecard": f"""
        WITH pairs AS (SELECT DISTINCT seller_id, order_id FROM order_items),
        late AS (SELECT seller_id, count({LATE}) AS n, avg({LATE}) AS share
                 FROM pairs JOIN shop_orders USING (order_id) GROUP BY 1),
        stars AS (SELECT seller_id, count(*) AS n, avg(review_score) AS score
                  FROM pairs JOIN order_reviews USING (order_id) WHERE review_score BETWEEN 1 AND 5 GROUP BY 1),
        rows_ AS (SELECT seller_id, count(*) AS items, coalesce(sum(price), 0) AS revenue,
                  avg(epoch(order_delivered_carrier_date - shipping_limit_date) / 86400) AS delay
                  FROM order_items LEFT JOIN shop_orders USING (order_id) GROUP BY 1)
        SELECT seller_id, items, revenue, coalesce(late.n, 0), share, delay, coalesce(stars.n, 0), score
        FROM rows_ LEFT JOIN late USING (seller_id) LEFT JOIN stars USING (seller_id)""",
    "review_text_profile": """
        SELECT review_score, count(*), avg((coalesce(review_comment_title, '') <> '')::int),
               avg((coalesce(review_comment_message, '') <> '')::int),
               avg((coalesce(review_comment_title, '') || coalesce(review_comment_message, '') <> '')::int),
               quantile_disc(n, 0.25), quantile_disc(n, 0.5), quantile_disc(n, 0.75), quantile_disc(n, 0.9)
        FROM (SELECT *, length(nullif(review_comment_message, '')) AS n FROM order_reviews) GROUP BY 1""",
    "customer_cohort_retention": """
        WITH m AS (SELECT DISTINCT customer_unique_id AS p, date_trunc('month', order_purchase_timestamp) AS m
                   FROM shop_orders JOIN customers USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL),
        c AS (SELECT p, m, min(m) OVER (PARTITION BY p) AS c FROM m),
        s AS (SELECT c, count(DISTINCT p) AS size FROM c GROUP BY 1)
        SELECT year(c), month(c), datediff('month', c, m), size, count(*), count(*) / size
        FROM c JOIN s USING (c) GROUP BY c, m, size""",
    "delivery_promise_by_lane": f"""
        WITH lanes AS (SELECT DISTINCT order_id, seller_state FROM order_items JOIN sellers USING (seller_id)),
        o AS (SELECT order_id, customer_state, {LATE} AS late,
                     epoch(order_estimated_delivery_date - order_purchase_timestamp) / 86400 AS promised,
                     ceil(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400) AS days
              FROM shop_orders JOIN customers USING (customer_id)
              WHERE order_delivered_customer_date IS NOT NULL AND order_purchase_timestamp IS NOT NULL)
        SELECT seller_state, customer_state, count(*), count(*) FILTER (late = 1), avg(promised),
               quantile_disc(days, 0.9) FROM lanes JOIN o USING (order_id) GROUP BY 1, 2""",
}


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, sf_mid, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf_mid), SQL[name], sf_mid)


def test_feature_drift_of_known_months(spark, sf_small):
    dataset = jobs.ml_order_dataset(spark, sf_small)
    rows = dataset.collect()
    drift = {(r.purchase_year, r.purchase_month, r.feature): r for r in monitoring.feature_drift_by_month(dataset).collect()}
    months = {(r.purchase_year, r.purchase_month) for r in rows}
    assert len(drift) == 16 * len(months)
    for year, month in months:
        own = [r for r in rows if (r.purchase_year, r.purchase_month) == (year, month)]
        for feature in ("total_freight", "promised_delivery_days", "customer_state"):
            got, values = drift[year, month, feature], [r[feature] for r in own]
            known = [v for v in values if v is not None]
            assert got.orders == len(own) and got.null_share == pytest.approx(1 - len(known) / len(own))
            if feature == "customer_state":
                assert got.mean is None and got.zero_share is None
            else:
                assert got.mean == pytest.approx(sum(map(float, known)) / len(known))
                assert got.zero_share == pytest.approx(sum(v == 0 for v in known) / len(own))


def test_scorecard_counts_a_review_once_per_seller(spark):
    day = dt.datetime(2018, 1, 1)
    items = spark.createDataFrame([("o1", "s", Decimal(10), day), ("o1", "s", None, day), ("gone", "s", Decimal(5), None)],
                                  "order_id string, seller_id string, price decimal(12,2), shipping_limit_date timestamp_ntz")
    orders = spark.createDataFrame(
        [("o1", day + dt.timedelta(hours=12), day, day)],
        "order_id string, order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz")
    reviews = spark.createDataFrame([("o1", 4), ("o1", 1), ("o1", 6), ("o1", None)], "order_id string, review_score smallint")
    row = monitoring.seller_delivery_scorecard(items, orders, reviews).first()
    assert (row["items"], float(row.revenue), row.labelled_orders, row.late_share) == (3, 15.0, 1, 0.0)
    assert (row.average_dispatch_delay_days, row.reviews, row.average_review_score) == (0.5, 2, 2.5)

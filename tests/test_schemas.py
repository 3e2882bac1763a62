"""Output column names and types of the main queries."""

import os

import pytest

from marketlens import jobs

DATASET = ("order_id string, customer_id string, customer_unique_id string, "
           "order_purchase_timestamp timestamp_ntz, purchase_year int, purchase_month int, "
           "purchase_day_of_week int, purchase_hour int, promised_delivery_days double, "
           "customer_zip_code_prefix int, customer_city string, customer_state string, "
           "number_of_items int, unique_products int, number_of_sellers int, "
           "total_item_price decimal(22,2), average_item_price double, "
           "maximum_item_price decimal(12,2), total_freight decimal(22,2), payment_records int, "
           "total_payment_value decimal(22,2), maximum_installments int, is_late int")

EXPECTED = {
    "ml_order_dataset": DATASET,
    "labeled_orders": DATASET,
    "order_item_features": "order_id string, number_of_items int, unique_products int, "
                           "number_of_sellers int, total_item_price decimal(22,2), "
                           "average_item_price double, maximum_item_price decimal(12,2), "
                           "total_freight decimal(22,2)",
    "payment_features": "order_id string, payment_records int, total_payment_value decimal(22,2), "
                        "maximum_installments int, credit_card_payments int, voucher_payments int, "
                        "boleto_payments int, debit_card_payments int",
    "order_totals": "order_id string, number_of_items bigint, total_price decimal(22,2), "
                    "total_freight decimal(22,2)",
    "orders_with_item_features": "order_id string, order_status string, "
                                 "order_purchase_timestamp timestamp_ntz, number_of_items bigint, "
                                 "total_item_price decimal(22,2), total_freight decimal(22,2), "
                                 "unique_products bigint, number_of_sellers bigint",
    "validation_report": "section string, name string, observed bigint, passed boolean",
    "constraint_audit": "table_name string, constraint_name string, constraint_type string, "
                        "violations bigint",
    "monthly_order_volume": "purchase_year int, purchase_month int, orders bigint, items bigint, "
                            "item_revenue decimal(22,2)",
    "payment_reconciliation": "order_id string, item_total decimal(22,2), "
                              "payment_total decimal(22,2), difference decimal(23,2)",
    "top_sellers_by_revenue": "rank int, seller_id string, revenue decimal(22,2), items bigint",
    "category_revenue": "product_category_name_english string, items bigint, orders bigint, "
                        "revenue decimal(22,2), freight decimal(22,2)",
    "order_timeline_violations": "order_id string, rule string, gap_seconds bigint",
    "approx_promised_days_quantiles": "probability double, value double",
    "surrogate_key": "review_row_id bigint, review_id string, order_id string, "
                     "review_score smallint, review_comment_title string, "
                     "review_comment_message string, review_creation_date timestamp_ntz, "
                     "review_answer_timestamp timestamp_ntz",
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_output_schema(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == EXPECTED[name]
    assert os.path.isdir(sf_small)

"""CSV reading, type conformance, the table store, keys and resumable loads.

Every file and row here is made up for the test.
"""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException

from marketlens.model import ORDER_ITEMS
from marketlens.operators.conformance import (coerce_integer_columns, conform_types,
                                              parse_timestamp_columns)
from marketlens.session import read_if_stored
from marketlens.sources.quarantine import conflicting_keys

REVIEW_HEADER = ("review_id,order_id,review_score,review_comment_title,review_comment_message,"
                 "review_creation_date,review_answer_timestamp")


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def text_frame(spark, column, values):
    return spark.createDataFrame([(v,) for v in values], f"{column} string")


def test_integer_coercion_accepts_whole_numbers(spark):
    df = text_frame(spark, "v", ["01037", "40.0", "1e3", " 000007 ", "abc", "1d", "", None, "NA"])
    got = [r["v"] for r in coerce_integer_columns(df, ["v"]).collect()]
    assert got == [1037, 40, 1000, 7, None, None, None, None, None]


@pytest.mark.parametrize("bad", ["1.5", "inf", "3000000000", "-Infinity"])
def test_integer_coercion_rejects_lossy_values(spark, bad):
    with pytest.raises(PySparkException):
        coerce_integer_columns(text_frame(spark, "v", ["1", bad]), ["v"]).collect()


def test_timestamp_parsing(spark):
    df = text_frame(spark, "t", ["2018-01-07", "2018-01-07 10:00:00", ""])
    got = [r["t"] for r in parse_timestamp_columns(df, ["t"]).collect()]
    assert got == [dt.datetime(2018, 1, 7), dt.datetime(2018, 1, 7, 10), None]


@pytest.mark.parametrize("bad", ["junk", "2018", "2018-13-01"])
def test_timestamp_parsing_fails_on_junk(spark, bad):
    with pytest.raises(PySparkException):
        parse_timestamp_columns(text_frame(spark, "t", [bad]), ["t"]).collect()


def test_money_rounds_half_away_from_zero_and_fails_on_overflow(spark):
    cols = ORDER_ITEMS.column_names
    row = ["o", "1", "p", "s", "2018-01-01 00:00:00", "1.005", "-2.345"]
    df = spark.createDataFrame([row], ", ".join(f"{c} string" for c in cols))
    got = conform_types(df, ORDER_ITEMS).collect()[0]
    assert (got["price"], got["freight_value"]) == (D("1.01"), D("-2.35"))
    for bad in ("10000000000", "abc"):
        df = spark.createDataFrame([row[:5] + [bad, "1"]], ", ".join(f"{c} string" for c in cols))
        with pytest.raises(PySparkException):
            conform_types(df, ORDER_ITEMS).collect()


@pytest.fixture()
def mixed_files(tmp_path):
    """Three review files whose headers name the columns in different orders; one leaves the title out."""
    cols = REVIEW_HEADER.split(",")
    orders = [cols, cols[::-1], [c for c in cols if c != "review_comment_title"]]
    for k, order in enumerate(orders):
        row = dict(zip(cols, [f"r{k}", f"o{k}", "4", f"title {k}", f"message {k}", "2018-01-07", ""]))
        write(str(tmp_path / "mixed" / f"part {k}.csv"),
              ",".join(order) + "\n" + ",".join(row[c] for c in order) + "\n")
    return str(tmp_path / "mixed")


def test_only_missing_data_counts_as_nothing_stored(spark, tmp_path):
    assert read_if_stored(spark, str(tmp_path / "nowhere")) is None
    write(str(tmp_path / "broken" / "part-0.parquet"), "not a Parquet file")
    with pytest.raises(Exception, match="part-0.parquet"):
        read_if_stored(spark, str(tmp_path / "broken"))


def _items(spark, rows):
    return spark.createDataFrame(
        [(o, i, p, s, None, D(pr), None) for o, i, p, s, pr in rows],
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(12,2), freight_value decimal(12,2)")


def test_conflicting_keys_ignore_copies(spark):
    rows = [("A", 1, None, "x"), ("A", 1, None, "x"), ("B", 1, None, "x"), ("B", 1, "x", None),
            ("C", 1, "x", "y"), (None, 1, "a", "b"), (None, 1, "a", "c")]
    df = spark.createDataFrame(rows, "k string, n int, a string, b string")
    assert {r["k"] for r in conflicting_keys(df, ["k", "n"]).collect()} == {"B", None}

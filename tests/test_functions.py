"""Scalar functions and document envelopes on small rows built here."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from skusync.functions import scalars as S
from skusync.operators import documents as docs
from skusync.spec import CATALOG_COLUMNS, TABLE_SCHEMAS


def one_column(spark, values, ddl="x string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def evaluate(spark, sql, values, ddl="x string"):
    return [r[0] for r in one_column(spark, values, ddl).select(F.expr(sql)).collect()]


def test_enabled_flag(spark):
    assert evaluate(spark, S.enabled_flag("x"), ["Y", "N", "y", None]) == [False, True, True, True]


def test_yes_no(spark):
    assert evaluate(spark, S.yes_no("x"), ["Y", "N", "y", None]) == [True, False, None, None]
    assert evaluate(spark, S.yes_no_text("x"), ["Y", "N", "y", None]) == ["True", "False", None, None]


def test_product_link(spark):
    df = spark.createDataFrame(
        [("shop.example.com/p/1", False, "K1"), ("a/pricelist/x", True, "S1"),
         ("a/pricelist/x", None, "S2"), (None, True, "S3"), ("", True, "S4")],
        "url string, style boolean, key string")
    got = [r[0] for r in df.select(F.expr(S.product_link("url", "style", "key", "B"))).collect()]
    assert got == ["http://shop.example.com/p/1?ref=gbase", "B?item=S1?ref=gbase",
                   "http://a/pricelist/x?ref=gbase", "", ""]


def test_top_category(spark):
    assert evaluate(spark, S.top_category("x"), ["A > B > C", "A>B", None, " A >B"]) == \
        ["A", "A>B", None, " A"]


def test_missing_values(spark):
    assert evaluate(spark, S.is_missing("x"), [None, "", "nan", " ", "0", "NaN"]) == \
        [True, True, True, False, False, False]


def test_decimal_and_date_text(spark):
    got = evaluate(spark, S.decimal_text("x"),
                   [Decimal("12.50"), Decimal("5.00"), Decimal("100.00"), Decimal("0.05"),
                    Decimal("-3.10")], "x decimal(18,2)")
    assert got == ["12.5", "5.0", "100.0", "0.05", "-3.1"]
    assert evaluate(spark, S.to_text("x", "date"), [dt.date(2024, 3, 5)], "x date") == ["2024-03-05"]


def test_sku_list(spark):
    got = evaluate(spark, S.sku_list("x"), ["A|B, C|", None, "", "nan", "A"])
    assert got == [["A", "B", " C", ""], [], [], [], ["A"]]


def test_alert_title(spark):
    df = spark.createDataFrame([("Errors - ", dt.date(2024, 3, 5), 3)], "p string, d date, n int")
    assert df.select(F.expr(S.alert_title("p", "d", "n"))).first()[0] == "Errors - 24/03/05(3)"
    assert df.select(F.expr(S.alert_title("p", "d"))).first()[0] == "Errors - 24/03/05"


def test_not_2xx(spark):
    got = evaluate(spark, S.not_2xx("x"), [199, 200, 299, 300, 422, None], "x int")
    assert got == [True, False, False, True, True, None]


def golden_row(spark):
    """An active item with a brand, a price, a weight and two accessories; all else null."""
    schema = TABLE_SCHEMAS["catalog_snapshot"]
    base = {c: None for c in CATALOG_COLUMNS}
    base.update({"ItemCode": "SKU-1", "InactiveItem": "N", "ProductLine": "Acme",
                 "StandardUnitPrice": Decimal("12.50"), "ShipWeight": Decimal("2.00"),
                 "Accessories": "SKU-2|SKU-3"})
    return spark.createDataFrame([tuple(base[c] for c in CATALOG_COLUMNS)], schema)


def test_golden_product_document(spark):
    row = docs.product_documents(golden_row(spark)).first()
    assert row["identifier"] == "SKU-1" and row["enabled"] is True
    assert json.loads(row["values_json"]) == {
        "Brand": [{"data": "Acme", "locale": None, "scope": None}],
        "Accessories": [{"data": "SKU-2|SKU-3", "locale": None, "scope": None}],
        "SalePrice": [{"data": [{"amount": "12.5", "currency": "USD"}], "locale": None,
                       "scope": None}],
        "product_weight": [{"data": {"amount": "2.0", "unit": "POUND"}, "locale": None,
                            "scope": None}],
    }


def test_golden_association_document(spark):
    d = docs.association_documents(golden_row(spark))
    text = d.select(docs.association_text(d)).first()[0]
    assert json.loads(text) == {"identifier": "SKU-1", "associations": {
        "related": {"products": []}, "accessory": {"products": ["SKU-2", "SKU-3"]},
        "mainUnit": {"products": []}}}


def test_document_text_keeps_json_valid(spark):
    # Made-up text with quotes, backslashes and control characters.
    df = golden_row(spark).withColumn("Title70", F.lit('a "quoted" \\ title\n ​™'))
    d = docs.product_documents(df)
    line = d.select(docs.document_text()).first()[0]
    parsed = json.loads(line)
    assert parsed["values"]["Title70"][0]["data"] == 'a "quoted" \\ title\n ​™'
    assert parsed["identifier"] == "SKU-1" and parsed["enabled"] is True


def test_rename_does_not_chain(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert docs.rename_columns(df, {"a": "b", "b": "c"}).columns == ["b", "c"]

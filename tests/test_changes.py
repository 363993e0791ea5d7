"""Change detection on the keyed cases and the by-value (as-written) cases."""

from __future__ import annotations

from skusync.operators import changes as ch

# (key, price, title); None means absent on that side.
PREVIOUS = [("A", 10, "a"), ("B", 20, "b"), ("D", 40, "d"), ("G", 60, "g"), ("I", 70, "i"),
            ("J", None, "j"), ("K", 80, "k"), ("L", 90, "l"), ("M", 91, "m")]
CURRENT = [("A", 10, "a"), ("B", 21, "b"), ("C", 30, "c"), ("E", 50, "e"), ("F", 50, "e"),
           ("H", 60, "g"), ("I", 10, "a"), ("J", None, "j"), ("K", 80, None), ("L", 91, "m"),
           ("M", 90, "l")]
DDL = "ItemCode string, price int, title string"


def test_keyed_changes(spark):
    cur = spark.createDataFrame(CURRENT, DDL)
    prev = spark.createDataFrame(PREVIOUS, DDL)
    got = {r[0]: r[1] for r in ch.detect_changes(cur, prev, columns=cur.columns).collect()}
    assert got == {"B": "update", "C": "insert", "D": "delete", "E": "insert", "F": "insert",
                   "G": "delete", "H": "insert", "I": "update", "K": "update", "L": "update",
                   "M": "update"}


def test_by_value_changes(spark):
    cur = spark.createDataFrame(CURRENT, DDL)
    prev = spark.createDataFrame(PREVIOUS, DDL)
    got = {tuple(r) for r in ch.changed_rows_by_value(cur, prev).collect()}
    assert got == {("B", 21, "b"), ("C", 30, "c"), ("D", 40, "d"), ("I", 70, "i"),
                   ("K", 80, None)}


def test_same_catalog_has_no_changes(spark):
    cur = spark.createDataFrame(CURRENT + CURRENT, DDL)
    assert ch.detect_changes(cur, spark.createDataFrame(CURRENT, DDL),
                             columns=cur.columns).count() == 0


def test_repeated_rows_count_once_and_sets_compare(spark):
    cur = spark.createDataFrame([("X", 1, "a"), ("X", 2, "b"), ("X", 1, "a")], DDL)
    same = spark.createDataFrame([("X", 2, "b"), ("X", 1, "a")], DDL)
    fewer = spark.createDataFrame([("X", 1, "a")], DDL)
    assert ch.detect_changes(cur, same, columns=cur.columns).count() == 0
    assert [tuple(r) for r in ch.detect_changes(cur, fewer, columns=cur.columns).collect()] == \
        [("X", "update")]


def test_null_in_different_columns_differs(spark):
    cur = spark.createDataFrame([("X", None, "1")], DDL)
    prev = spark.createDataFrame([("X", 1, None)], DDL)
    assert ch.detect_changes(cur, prev, columns=cur.columns).count() == 1


def test_keys_are_case_sensitive(spark):
    cur = spark.createDataFrame([("ab-1", 1, "a")], DDL)
    prev = spark.createDataFrame([("AB-1", 1, "a")], DDL)
    got = {r[0]: r[1] for r in ch.detect_changes(cur, prev, columns=cur.columns).collect()}
    assert got == {"ab-1": "insert", "AB-1": "delete"}


def test_rows_on_both_sides_are_left_out_before_wide_rows_are_joined(spark, capsys):
    rows = spark.createDataFrame([("A", 1, "a"), ("B", 1, "a"), ("C", None, "c"), ("D", None, "c"), ("E", None, "e")], DDL)
    left = ch.drop_all_duplicates(rows, ["price", "title"])
    assert [tuple(r) for r in left.collect()] == [("E", None, "e")]
    left.explain()
    plan = capsys.readouterr().out
    # Plans are printed from the result down to its sources.
    assert 0 <= plan.find("Join") < plan.find("may_hold")

"""Product and association documents against a plain-Python rendering of the same rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from skusync.operators import documents as docs
from skusync.plans.catalog import CatalogRun
from skusync.spec import ASSOCIATION_SOURCES, LINK, METRIC, PRICE, PRODUCT_ATTRIBUTES, YES_NO

BASE = docs.DEFAULT_STORE_URL


def text(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        s = format(v, "f")
        if "." in s:
            s = s.rstrip("0")
            s = s + "0" if s.endswith(".") else s
        return s
    if isinstance(v, dt.date):
        return v.isoformat()
    return None if v in ("", "nan") else v


def link(row):
    url = row["ProductUrl"]
    if url is not None and "pricelist" in url and row["IsNewStyle"]:
        return f"{BASE}?item={row['ItemCode']}?ref=gbase"
    if url not in (None, ""):
        return f"http://{url}?ref=gbase"
    return ""


def render(row):
    values = {}
    for a in PRODUCT_ATTRIBUTES:
        v = row[a.source]
        if a.kind == YES_NO:
            t = {"Y": "True", "N": "False"}.get(v)
        elif a.kind == LINK:
            t = text(link(row))
        else:
            t = text(v)
        if t is None:
            continue
        if a.kind == PRICE:
            data = [{"amount": t, "currency": "USD"}]
        elif a.kind == METRIC:
            data = {"amount": t, "unit": a.unit}
        else:
            data = t
        values[a.name] = [{"data": data, "locale": None, "scope": None}]
    return values


def sku(v):
    return [] if v in (None, "", "nan") else v.replace("|", ",").split(",")


def test_product_and_association_documents(spark, tiny, odd):
    for root in (tiny, odd):
        run = CatalogRun.from_folder(spark, root)
        rows = run.changed_rows.cache()
        want = sorted((r["ItemCode"], r["InactiveItem"] != "Y", json.dumps(render(r), sort_keys=True))
                      for r in rows.collect())
        got = sorted((r["identifier"], r["enabled"], json.dumps(json.loads(r["values_json"]),
                                                               sort_keys=True))
                     for r in docs.product_documents(rows).collect())
        assert got == want
        want_a = sorted((r["ItemCode"], *[tuple(sku(r[s])) for s in ASSOCIATION_SOURCES.values()])
                        for r in rows.collect())
        got_a = sorted((r["identifier"], tuple(r["related"]), tuple(r["accessory"]),
                        tuple(r["mainUnit"])) for r in docs.association_documents(rows).collect())
        assert got_a == want_a
        rows.unpersist()


def test_delta_documents_cover_every_change(spark, tiny):
    run = CatalogRun.from_folder(spark, tiny)
    delta = run.delta_documents().collect()
    changes = {r["ItemCode"]: r["change_type"] for r in run.changes.collect()}
    assert {r["identifier"] for r in delta} == set(changes)
    for r in delta:
        if r["change_type"] == "delete":
            assert r["document"] is None and r["enabled"] is None
        else:
            doc = json.loads(r["document"])
            assert doc["identifier"] == r["identifier"] and doc["enabled"] == r["enabled"]

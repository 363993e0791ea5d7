"""Response reports against plain-Python readings of the raw response log."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pyarrow.parquet as pq

from skusync.plans import jobs


def records(root):
    """One parsed record per response_id, following the same typing rules."""
    out = {}
    for r in pq.read_table(f"{root}/pim_responses.parquet").to_pylist():
        body, obj = r["body"], None
        if body is not None:
            try:
                obj = json.loads(body)
            except ValueError:
                obj = None
        if not isinstance(obj, dict):
            obj = None
        get = (lambda k, t: obj.get(k) if obj is not None and type(obj.get(k)) is t else None)
        status = get("status_code", int)
        if status is not None and not (-2**31 <= status < 2**31):
            status = None
        out[r["response_id"]] = dict(r, obj=obj, identifier=get("identifier", str),
                                     status_code=status, message=get("message", str))
    return out.values()


def failed(rec):
    s = rec["status_code"]
    return s is not None and (s < 200 or s > 299)


def test_error_messages_by_property(spark, odd):
    groups = defaultdict(lambda: [0, set()])
    for rec in records(odd):
        if not failed(rec):
            continue
        errs = rec["obj"].get("errors")
        if isinstance(errs, list) and errs:
            elems = [(e.get("property") if isinstance(e, dict) and isinstance(e.get("property"), str) else None,
                      e.get("message") if isinstance(e, dict) and isinstance(e.get("message"), str) else None)
                     for e in errs]
        else:
            elems = [(None, rec["message"])]
        for prop, msg in elems:
            g = groups[(rec["run_id"], rec["phase"], prop, msg)]
            g[0] += 1
            if rec["identifier"] is not None:
                g[1].add(rec["identifier"])
    want = {k + (v[0], len(v[1])) for k, v in groups.items()}
    got = {tuple(r) for r in jobs.error_messages_by_property(spark, odd).collect()}
    assert got == want


def test_retry_candidates(spark, odd):
    last = {}
    for rec in records(odd):
        if rec["phase"] != "products" or rec["status_code"] is None or rec["identifier"] is None:
            continue
        key = (rec["run_id"], rec["response_id"])
        if rec["identifier"] not in last or key > last[rec["identifier"]][0]:
            last[rec["identifier"]] = (key, rec["status_code"])
    catalog = {r[0] for r in jobs.extract_catalog(spark, odd).select("ItemCode").collect()}
    changed = {r[0] for r in jobs.detect_catalog_changes(spark, odd).collect()}
    want = {(i, k[0], s) for i, (k, s) in last.items()
            if (s < 200 or s > 299) and i in catalog and i not in changed}
    got = {tuple(r) for r in jobs.retry_candidates(spark, odd).collect()}
    assert got == want


def test_price_quantile_ranks(spark, odd):
    prices = defaultdict(list)
    for r in pq.read_table(f"{odd}/erp_item.parquet",
                           columns=["ProductLine", "StandardUnitPrice"]).to_pylist():
        if r["StandardUnitPrice"] is not None:
            line = r["ProductLine"].rstrip(" ") if r["ProductLine"] is not None else None
            prices[line].append(r["StandardUnitPrice"])
    got = {r["ProductLine"]: r for r in jobs.approx_price_quantiles_by_line(spark, odd).collect()}
    assert set(got) == set(prices)
    for line, values in prices.items():
        values.sort()
        n = len(values)
        row = got[line]
        assert row["n_items"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol

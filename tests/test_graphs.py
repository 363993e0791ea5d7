"""Chain resolution and connected components against brute-force Python."""

from __future__ import annotations

import pyarrow.parquet as pq

from skusync.operators.graphs import connected_components, resolve_chains
from skusync.plans import graphs_jobs


def brute_chains(links: dict[str, str], known: set[str]):
    out = {}
    for start in links:
        seen, node, hops = {start}, start, 0
        while True:
            nxt = links[node]
            hops += 1
            if nxt in seen:
                out[start] = (None, "cycle", hops)
                break
            if nxt not in known:
                out[start] = (nxt, "missing", hops)
                break
            if nxt not in links:
                out[start] = (nxt, "resolved", hops)
                break
            seen.add(nxt)
            node = nxt
    return out


def run_chains(spark, links, known):
    ldf = spark.createDataFrame(list(links.items()), "node string, target string")
    kdf = spark.createDataFrame([(k,) for k in known], "node string")
    return {r["node"]: (r["final_item"], r["outcome"], r["hops"])
            for r in resolve_chains(ldf, kdf).collect()}


def test_chains_with_cycles_tails_and_gaps(spark):
    # Made-up item codes: a long chain, a gap, a self loop, a 3-cycle with tails.
    links = {f"C{i}": f"C{i + 1}" for i in range(20)}
    links.update({"G1": "GONE", "S": "S", "X1": "X2", "X2": "X3", "X3": "X1",
                  "T1": "T2", "T2": "X2", "U": "T1", "V": "X3"})
    known = set(links) | {"C20"}
    assert run_chains(spark, links, known) == brute_chains(links, known)


def test_replacement_chains_on_tables(spark, odd, tiny):
    for root in (tiny, odd):
        t = pq.read_table(f"{root}/erp_item.parquet", columns=["ItemCode", "UDF_REPLACEMENT_ITEM"])
        codes = [c.rstrip(" ") for c in t.column(0).to_pylist()]
        reps = [r.rstrip(" ") if r is not None else None for r in t.column(1).to_pylist()]
        links = {c: r for c, r in zip(codes, reps) if r not in (None, "")}
        want = brute_chains(links, set(codes))
        got = {r["ItemCode"]: (r["final_item"], r["outcome"], r["hops"])
               for r in graphs_jobs.replacement_chain_resolution(spark, root).collect()}
        assert got == want


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: min(members) for members in groups.values() for x in members}


def test_components_on_chain_and_star(spark):
    # Made-up node ids: a long path (the worst case for label propagation), a star, a self loop.
    edges = [(f"P{i:03d}", f"P{i + 1:03d}") for i in range(60)]
    edges += [("H", f"L{i}") for i in range(10)] + [("Z", "Z"), ("Q2", "Q1")]
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r["node"]: r["component_id"] for r in connected_components(df).collect()}
    assert got == brute_components(edges)


def test_association_components_on_tables(spark, tiny, odd):
    for root in (tiny, odd):
        erp = {c.rstrip(" ") for c in
               pq.read_table(f"{root}/erp_item.parquet", columns=["ItemCode"]).column(0).to_pylist()}
        info = pq.read_table(f"{root}/product_info.parquet",
                             columns=["ItemCode", "RelatedProducts", "Accessories", "MainUnits"])
        edges = set()
        for row in info.to_pylist():
            if row["ItemCode"] is None:
                continue
            for col in ("RelatedProducts", "Accessories", "MainUnits"):
                lst = row[col]
                if lst in (None, "", "nan"):
                    continue
                for target in lst.replace("|", ",").split(","):
                    if row["ItemCode"] in erp and target in erp:
                        edges.add((row["ItemCode"], target))
        want = brute_components(sorted(edges))
        got = {r["ItemCode"]: r["component_id"]
               for r in graphs_jobs.association_components(spark, root).collect()}
        assert got == want

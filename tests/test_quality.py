"""Quality reports and the reply graph, checked against DuckDB or brute force."""

import json
from collections import defaultdict

import numpy as np
import pytest
from postlake.plans import pages, reports
from postlake.sources.tables import read_table


def _pages(spark, folder):
    out = []
    for r in read_table(spark, folder, "bronze_pages").collect():
        try:
            page = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(page, dict):
            out.append((r, page))
    return out


KNOWN = {"": {"data", "includes", "meta"},
         "data[].": {"author_id", "conversation_id", "created_at", "edit_history_tweet_ids", "id",
                     "in_reply_to_user_id", "lang", "public_metrics", "text"},
         "data[].public_metrics.": {"like_count", "quote_count", "reply_count", "retweet_count"},
         "includes.": {"users"}, "includes.users[].": {"created_at", "id", "name", "username"},
         "meta.": {"next_token", "result_count", "newest_id", "oldest_id"}}


def test_schema_drift_brute_force(spark, tables):
    folder, _ = tables
    found = defaultdict(list)
    for r, page in _pages(spark, folder):
        paths = set()

        def scan(obj, prefix):
            if isinstance(obj, dict):
                paths.update(prefix + k for k in obj if k not in KNOWN[prefix])
        scan(page, "")
        for e in page.get("data") or [] if isinstance(page.get("data"), list) else []:
            scan(e, "data[].")
            if isinstance(e, dict):
                scan(e.get("public_metrics"), "data[].public_metrics.")
        inc = page.get("includes")
        scan(inc, "includes.")
        if isinstance(inc, dict) and isinstance(inc.get("users"), list):
            for u in inc["users"]:
                scan(u, "includes.users[].")
        scan(page.get("meta"), "meta.")
        for p in paths:
            found[p].append(r.extract_data[:10])
    want = sorted((p, len(d), min(d)) for p, d in found.items())
    got = sorted((r.field, r.n_lines, str(r.first_day)) for r in pages.schema_drift_report(spark, folder).collect())
    assert got == want and len(want) > 0


def _reply_edges(spark, folder):
    edges = []
    for _, page in _pages(spark, folder):
        for e in page.get("data") or []:
            if isinstance(e, dict) and e.get("author_id") is not None and e.get("in_reply_to_user_id") is not None:
                edges.append((e["author_id"], e["in_reply_to_user_id"], e.get("id")))
    return edges


def test_components_brute_force(spark, tables):
    folder, _ = tables
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b, _ in _reply_edges(spark, folder):
        for x in (a, b):
            parent.setdefault(x, x)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in parent:
        members[find(x)].append(x)
    want = sorted((x, min(m), len(m)) for m in members.values() for x in m)
    got = sorted(tuple(r) for r in pages.reply_graph_components(spark, folder).collect())
    assert got == want


def test_pagerank_brute_force(spark, tables):
    folder, _ = tables
    w = defaultdict(set)
    for a, b, pid in _reply_edges(spark, folder):
        if a != b and pid is not None:
            w[(a, b)].add(pid)
    nodes = sorted({x for k in w for x in k})
    idx = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), ids in w.items():
        m[idx[a], idx[b]] = len(ids)
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        d = r[out == 0].sum()
        contrib = (r[out > 0] / out[out > 0]) @ m[out > 0]
        r = 0.15 / n + 0.85 * (contrib + d / n)
    got = {row.user_id: row for row in pages.reply_graph_rank(spark, folder).collect()}
    assert len(got) == n
    for x in nodes:
        assert abs(got[x].rank - r[idx[x]]) < 1e-9
        assert got[x].out_weight == out[idx[x]] and got[x].in_weight == m[:, idx[x]].sum()

import pytest

from postlake.operators import graph


def test_components_without_broadcasts(spark, monkeypatch):
    plans = []

    def checkpoint(df):
        graph.shared_dir(spark)
        done = df.checkpoint()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return done

    monkeypatch.setattr(graph, "_checkpoint", checkpoint)
    chain = [(k + 1, k) for k in range(1, 40)]
    star = [(100, k) for k in range(101, 130)]
    cycle = [(200, 201), (201, 202), (202, 200), (202, 202)]
    edges = spark.createDataFrame(chain + star + cycle, "src long, dst long")
    nodes = spark.createDataFrame([(k,) for k in [*range(1, 41), *range(100, 130), *range(200, 204)]], "node long")
    found = graph.connected_components(edges, nodes)
    assert {r.node: r.component for r in found.collect()} == {
        **{k: 1 for k in range(1, 41)}, **{k: 100 for k in range(100, 130)}, 200: 200, 201: 200, 202: 200, 203: 203}
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert not [plan for plan in plans if "Broadcast" in plan]


def test_rounds_of_pagerank_carry_numbers_only(spark, monkeypatch):
    kept = []

    def checkpoint(df):
        graph.shared_dir(spark)
        kept.append({kind for _, kind in df.dtypes})
        return df.checkpoint()

    monkeypatch.setattr(graph, "_checkpoint", checkpoint)
    edges = spark.createDataFrame([("a", "b", 1), ("b", "a", 3), ("b", "c", 1)], "src string, dst string, weight long")
    found = {r.node: r for r in graph.pagerank(edges).collect()}
    assert all("string" not in kinds for kinds in kept[2:])  # after the edges and the nodes themselves
    a, b, c = (found[node].rank for node in "abc")
    rest = 0.05 + 0.85 * c / 3
    assert [a, b, c] == pytest.approx([rest + 0.85 * b * 3 / 4, rest + 0.85 * a, rest + 0.85 * b / 4])
    assert [(found[node].out_weight, found[node].in_weight) for node in "abc"] == [(1, 3), (4, 1), (0, 1)]

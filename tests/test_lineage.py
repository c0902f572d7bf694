from collections import deque

from martlake.operators import lineage


def _bfs(edges, root, max_depth):
    out, seen, q = {}, {root}, deque([(root, -1)])
    while q:
        node, d = q.popleft()
        if d + 1 > max_depth:
            continue
        for s, t in edges:
            if s == node and t not in seen:
                seen.add(t)
                out[t] = d + 1
                q.append((t, d + 1))
    return out


def test_trace_matches_breadth_first_search(spark):
    # a diamond, a cycle back to the root, a long chain and a second root
    edges = [("r1", "a"), ("r1", "b"), ("a", "c"), ("b", "c"), ("c", "r1"), ("c", "d"), ("d", "e"), ("e", "f"),
             ("f", "g"), ("g", "h"), ("h", "i"), ("r2", "c"), ("x", "y")]
    e = spark.createDataFrame(edges, "src string, dst string")
    roots = spark.createDataFrame([("r1",), ("r2",)], "root_id string")
    got = {}
    for r in lineage.trace(e, roots, max_depth=5).collect():
        got.setdefault(r["root_id"], {})[r["entity_id"]] = r["depth"]
    for root in ("r1", "r2"):
        assert got[root] == _bfs(edges, root, 5)
    assert "r1" not in got["r1"]


def test_impact_levels(spark):
    reach = spark.createDataFrame([("r", f"n{i}", 0) for i in range(12)] + [("s", "n1", 0)],
                                  "root_id string, entity_id string, depth int")
    nodes = spark.createDataFrame([(f"n{i}", "report" if i == 0 else "table") for i in range(12)],
                                  "node_id string, node_type string")
    got = {r["entity_id"]: r for r in lineage.impact(reach, nodes, "schema").collect()}
    assert str(got["r"]["score"]) == "1.00" and got["r"]["level"] == "critical"  # 0.8 + 0.1 + 0.1 report
    assert str(got["s"]["score"]) == "0.80" and got["s"]["level"] == "high"

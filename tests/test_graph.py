"""Graph jobs against brute-force Python versions on the small tables."""

from __future__ import annotations

import numpy as np
import pytest

from compare import duck_for
from talkshelf.operators import graph as G
from talkshelf.operators import ranking
from talkshelf.operators.graph import complete_links, connected_components, pagerank
from talkshelf.plans import graph
from talkshelf.sources.storage import cut_lineage


def _graph(con):
    nodes = [r[0] for r in con.execute("SELECT DISTINCT id FROM talks WHERE id IS NOT NULL").fetchall()]
    edges = con.execute(graph.GRAPH_EDGES_SQL).fetchall()
    return nodes, edges


def test_pagerank_matches_power_iteration(spark, odd_dir):
    nodes, edges = _graph(duck_for(odd_dir))
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    x = np.full(n, 1.0 / n)
    for _ in range(2000):
        y = np.zeros(n)
        for s, d in edges:
            y[idx[d]] += x[idx[s]] / out[idx[s]]
        y = 0.15 / n + 0.85 * (y + x[out == 0].sum() / n)
        done = np.abs(y - x).sum() < 1e-15
        x = y
        if done:
            break
    got = {r["_id"]: r["score"] for r in graph.watch_next_pagerank_job(spark, odd_dir).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - x[idx[v]]) for v in nodes) < 1e-9


def test_pagerank_settles_in_few_rounds(spark):
    """Two halves that hardly link to each other, which plain rounds need about 140 rounds for."""
    rng = np.random.default_rng(3)
    links = {(int(a), int(b) if rng.random() < 0.01 else int(b) // 2 * 2 + int(a) % 2) for a, b in rng.integers(0, 200, (1500, 2))}
    links = {(a, b) for a, b in links if a != b}
    matrix = np.zeros((200, 200))
    for a, b in links:
        matrix[b, a] = 0.85 / sum(s == a for s, _ in links)
    want = np.linalg.solve(np.eye(200) - matrix, np.full(200, 1 / 200))
    nodes = spark.createDataFrame([(str(i),) for i in range(200)], "node string")
    edges = spark.createDataFrame([(str(a), str(b)) for a, b in links], "src string, dst string")
    got = {int(r["_id"]): r["score"] for r in pagerank(nodes, edges, max_rounds=70).collect()}
    assert [got[i] for i in range(200)] == pytest.approx(list(want / want.sum()), abs=1e-10)


def test_components_match_union_find(spark, odd_dir):
    nodes, edges = _graph(duck_for(odd_dir))
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups: dict[str, list[str]] = {}
    for v in nodes:
        groups.setdefault(find(v), []).append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r["_id"]: (r["component"], r["size"]) for r in graph.watch_next_components_job(spark, odd_dir).collect()}
    assert got == want


def test_unfinished_rounds_are_an_error(spark):
    chain = spark.createDataFrame([(str(i), str(i + 1)) for i in range(30)], "src string, dst string")
    nodes = spark.createDataFrame([(str(i),) for i in range(31)], "node string")
    with pytest.raises(RuntimeError):
        connected_components(nodes, chain, max_rounds=1)
    with pytest.raises(RuntimeError):
        pagerank(nodes, chain, max_rounds=1)


@pytest.mark.parametrize("page_size", [1, 6])
def test_topic_links_match_breadth_first_search(spark, odd_dir, page_size):
    con = duck_for(odd_dir)
    nodes, edges = _graph(con)
    carried = con.execute("SELECT id, tag FROM talk_tags WHERE tag IN ('music', 'performance')").fetchall()
    topic = {n for n in nodes if {(n, "music"), (n, "performance")} <= set(carried)}
    after = {}
    for s, d in edges:
        after.setdefault(s, []).append(d)
    want = set()
    for start in topic:
        hops, front = {start: 0}, [start]
        while front:
            reached = {d for n in front for d in after.get(n, [])} - hops.keys()
            hops.update(dict.fromkeys(reached, hops[front[0]] + 1))
            front = list(reached)
        order = sorted((h, n) for n, h in hops.items() if n in topic and n != start)
        want |= {(start, i, n, h) for i, (h, n) in enumerate(order, 1) if i <= page_size or h == 1}
    got = list(map(tuple, graph.complete_topic_links_job(spark, odd_dir, page_size=page_size).collect()))
    assert want and len(got) == len(want) and set(got) == want


def test_nearest_marked_follows_a_long_chain(spark):
    edges = spark.createDataFrame([(f"{i:02}", f"{i + 1:02}") for i in range(13)], "src string, dst string")
    marked = spark.createDataFrame([("00",), ("07",), ("13",)], "node string")
    got = complete_links(marked, edges).collect()
    assert set(map(tuple, got)) == {("00", 1, "07", 7), ("00", 2, "13", 13), ("07", 1, "13", 6)}


def test_paths_over_a_hub_are_dealt_over_tasks(spark, monkeypatch):
    """Thirty nodes link to a hub that links to thirty others: 900 paths, made in slices of ten."""
    monkeypatch.setattr(G, "PATHS", 10)
    dealt = []
    monkeypatch.setattr(G, "spread", lambda df, *keys, at_least=1: dealt.append((df, at_least)) or ranking.spread(df, *keys, at_least=at_least))
    links = [(f"a{i:02}", "hub") for i in range(30)] + [("hub", f"c{i:02}") for i in range(30)] + [("a00", "c00")]
    got = set(map(tuple, G.two_hop_suggestions(spark.createDataFrame(links, "src string, dst string"), k=2).collect()))
    want = {(f"a{i:02}", rank, f"c{rank - 1 + (i == 0):02}", 1) for i in range(30) for rank in (1, 2)}
    assert got == want
    assert [tasks for _, tasks in dealt] == [91, 91, 91]
    assert max(r["count"] for r in dealt[0][0].groupBy("b", "slice").count().collect()) < 10


def test_links_of_nodes_with_a_full_page_leave_the_search(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(G, "cut_lineage", lambda df: kept.append(cut_lineage(df)) or kept[-1])
    edges = spark.createDataFrame([("a", "m"), ("b", "a"), ("c", "b"), ("a", "c")], "src string, dst string")
    found = G.nearest_marked(spark.createDataFrame([("m",)], "node string"), edges, 1)
    assert set(map(tuple, found.collect())) == {("m", "m", 0), ("a", "m", 1), ("b", "m", 2), ("c", "m", 3)}
    left = [df.count() for df in kept if "src" in df.columns]
    assert left == [4, 2, 1, 0]

import numpy as np

from marketlens import jobs
from marketlens.operators.graph import dealt_graph, rank_round
from marketlens.plans import social
from tests.compare import assert_same, duck


def test_friend_degree(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(jobs.friend_degree(spark, d), social.FRIEND_DEGREE_SQL, d)


def test_friends_shared_businesses(spark, sf001, odd):
    for d in (sf001, odd):
        assert_same(jobs.friends_shared_businesses(spark, d),
                    social.FRIENDS_SHARED_BUSINESSES_SQL, d)


def _links(d):
    return duck("WITH " + social._LINKS + " SELECT src, dst FROM links", d)


def test_friend_components_against_union_find(spark, odd):
    links = _links(odd)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in links.itertuples(index=False):
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    want = {node: (min(ms), len(ms)) for ms in members.values() for node in ms}
    got = {r.user_id: (r.component, r.size) for r in jobs.friend_components(spark, odd).collect()}
    assert got == want


def test_reviewer_pagerank_against_exact_solution(spark, odd):
    links = _links(odd)
    nodes = sorted(set(links.src) | set(links.dst))
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for u in links.src:
        out[idx[u]] += 1
    m = np.zeros((n, n))
    for u, v in links.itertuples(index=False):
        m[idx[v], idx[u]] += 1.0 / out[idx[u]]
    dangling = (out == 0).astype(float)
    a = 0.85 * (m + np.outer(np.ones(n), dangling) / n)
    exact = np.linalg.solve(np.eye(n) - a, np.full(n, 0.15 / n))
    got = jobs.reviewer_pagerank(spark, odd).toPandas()
    assert len(got) == n
    assert abs(got["rank"].sum() - 1.0) < 1e-9
    for user, rank in zip(got.user_id, got["rank"]):
        assert abs(rank - exact[idx[user]]) <= 1e-4 * exact[idx[user]]


def test_a_rank_round_moves_only_the_received_sums(spark):
    edges = spark.createDataFrame([(f"u{i}", f"u{i * 7 % 50}") for i in range(1, 50) if i * 6 % 50], "src string, dst string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _, graph, links = dealt_graph(edges)
        values = graph.selectExpr("node", "out", "0.02D AS y")
        plan = rank_round(graph, links, values, 0.003, 0.85)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 1

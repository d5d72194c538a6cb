"""Estimated neighbours by common reviewers against exact similarities."""

import os

import pytest

from marketlens import jobs


def _check(spark, fact, rows):
    sets = {}
    for r in fact.select("business_id", "user_id").distinct().collect():
        sets.setdefault(r.business_id, set()).add(r.user_id)
    sets = {b: s for b, s in sets.items() if len(s) >= 3}
    by_user = {}
    for b, users in sets.items():
        for u in users:
            by_user.setdefault(u, set()).add(b)
    exact = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    found, far = {}, 0
    for r in rows:
        found.setdefault(r.business_id, {})[r["rank"]] = r.similar_id
        far += abs(r.est_jaccard - exact(r.business_id, r.similar_id)) > 0.05
        assert sets[r.business_id] & sets[r.similar_id] and r.business_id != r.similar_id
    assert far <= 0.05 * len(rows)
    best = got = 0
    for b, users in sets.items():
        near = sorted((exact(b, a) for a in set().union(*(by_user[u] for u in users)) - {b}), reverse=True)
        count = min(5, sum(j >= 0.1 for j in near))
        mine = found.get(b, {})
        assert sorted(mine) == list(range(1, len(mine) + 1)) and len(set(mine.values())) == len(mine) <= 5
        best += sum(near[:count])
        got += sum(exact(b, mine[i]) for i in range(1, count + 1) if i in mine)
    assert got >= 0.9 * best > 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    _check(spark, jobs._loaded(spark, folder).fact_review, jobs.similar_businesses_minhash(spark, folder).collect())

import ast
from collections import Counter

import pytest

from marketlens import jobs
from marketlens.functions.attributes import DICT_ATTRIBUTES, flattened_column_name
from marketlens.plans import approx
from tests.compare import duck


@pytest.fixture(params=["sf001", "odd"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def _key(*vals):
    return tuple(None if v != v else v for v in vals)


def test_approx_distinct_reviewers_within_bound(spark, source_dir):
    exact = duck(approx.EXACT_DISTINCT_REVIEWERS_BY_CITY_SQL, source_dir)
    want = {_key(r.city, r.state): r.n for r in exact.itertuples()}
    got = {_key(r.city, r.state): r.reviewers_est
           for r in jobs.approx_distinct_reviewers_by_city(spark, source_dir).collect()}
    assert got.keys() == want.keys() and got
    for k, n in want.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n), (k, got[k], n)


def test_length_quantiles_within_rank_error(spark, source_dir):
    lengths = duck(approx.REVIEW_LENGTHS_BY_STATE_SQL, source_dir)
    groups = {}
    for r in lengths.itertuples():
        groups.setdefault(_key(r.state), []).append(r.len)
    got = jobs.approx_review_length_quantiles_by_state(spark, source_dir).collect()
    assert {_key(r.state) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[_key(r.state)])
        assert r.rows == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert est in values
            rank = sum(1 for v in values if v <= est)
            assert abs(rank - q * len(values)) <= 0.01 * len(values) + 1, (r.state, q, est)


def test_top_businesses_by_month_exact(spark, source_dir):
    counts = duck(approx.EXACT_MONTH_BUSINESS_COUNTS_SQL, source_dir)
    per_month = {}
    for r in counts.itertuples():
        per_month.setdefault(r.month, {})[r.business_id] = r.c
    got = jobs.approx_top_businesses_by_month(spark, source_dir).collect()
    by_month = {}
    for r in got:
        by_month.setdefault(r.month, []).append(r)
    assert set(by_month) == set(per_month)
    for month, rows in by_month.items():
        exact = per_month[month]
        assert len(rows) == min(10, len(exact))
        tenth = sorted(exact.values(), reverse=True)[:10][-1]
        for r in rows:
            assert r.est_reviews == exact[r.business_id]
        assert all(b in {r.business_id for r in rows} for b, c in exact.items() if c > tenth)


def test_stratified_sample(spark, source_dir):
    sizes = duck(approx.LOADED_REVIEWS_PER_STATE_SQL, source_dir)
    want = {_key(r.state): min(1000, r.n) for r in sizes.itertuples()}
    first = jobs.stratified_review_sample(spark, source_dir).collect()
    got = Counter(_key(r.state) for r in first)
    assert dict(got) == want
    assert len({r.review_id for r in first}) == len(first)
    again = jobs.stratified_review_sample(spark, source_dir).collect()
    assert sorted(r.review_id for r in again) == sorted(r.review_id for r in first)


def _walk(value, prefix, found, record):
    if isinstance(value, dict):
        for k, v in value.items():
            path = f"{prefix}.{k}" if prefix else k
            if v is None:
                if not record:
                    found.add((path, "NoneType"))
            else:
                _walk(v, path, found, False if not isinstance(v, dict) else record)
        return
    if isinstance(value, str) and value.startswith("{"):
        try:
            parsed = ast.literal_eval(value)
        except (ValueError, SyntaxError):
            parsed = None
        if isinstance(parsed, dict):
            _walk(parsed, prefix, found, False)
            return
    found.add((prefix, type(value).__name__))


def test_profile_json_schema_against_python_walk(spark, source_dir):
    rows = spark.read.parquet(f"{source_dir}/business.parquet").collect()
    want = Counter()
    for row in rows:
        found = set()
        _walk(row.asDict(recursive=True), "", found, True)
        want.update(found)
    got = {(r.path, r.type): r.occurrences
           for r in jobs.profile_json_schema(spark, source_dir).collect()}
    assert got == dict(want)


def test_flatten_attribute_dicts_against_literal_parse(spark, source_dir):
    got = {r.business_id: r for r in jobs.flatten_attribute_dicts(spark, source_dir).collect()}
    kept = {r.business_id: r for r in jobs.build_dim_business(spark, source_dir).collect()}
    assert got.keys() == kept.keys()
    rows = spark.read.parquet(f"{source_dir}/business.parquet").collect()
    checked = 0
    for row in rows:
        if row.business_id not in got or row.attributes is None:
            continue
        for attr, (prefix, keys) in DICT_ATTRIBUTES.items():
            text = row.attributes[attr]
            try:
                parsed = ast.literal_eval(text) if text else None
            except (ValueError, SyntaxError):
                parsed = None
            if not isinstance(parsed, dict):
                continue
            for key in keys:
                value = parsed.get(key)
                want = value if isinstance(value, bool) else None
                if getattr(got[row.business_id], flattened_column_name(prefix, key)) != want:
                    break
            else:
                checked += 1
    assert checked > 0

import bisect

import pytest

from keyfold.plans import approx, graph
from tests.conftest import data_dir, duck_rows

FEED_SQL = """
  SELECT 'main' AS feed, * EXCLUDE (main_info1, main_info2) FROM main_data
  UNION ALL SELECT 'a', * EXCLUDE (satellite_info_a) FROM satellite_a
  UNION ALL SELECT 'b', * EXCLUDE (satellite_info_b) FROM satellite_b
  UNION ALL SELECT 'c', * EXCLUDE (satellite_info_c) FROM satellite_c"""


def rank_ok(sorted_values, value, q, tol):
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    target = q * n
    return lo - tol * n <= target <= hi + tol * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_ids_daily_within_five_percent(spark, folder):
    exact = dict(
        ((f, d), n)
        for f, d, n in duck_rows(
            data_dir(folder),
            f"SELECT feed, CAST(ts AS DATE), count(DISTINCT data_id) FROM ({FEED_SQL}) WHERE data_id IS NOT NULL GROUP BY ALL",
        )
    )
    got = {(r.feed, r.day): r.ids_estimate for r in approx.approx_distinct_ids_daily(spark, data_dir(folder)).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] > 0 and abs(got[k] - n) <= 0.05 * n


def test_update_count_quantiles(spark):
    folder = data_dir("sf0.01")
    rows = duck_rows(
        folder,
        f"SELECT feed, count(DISTINCT seq) FROM ({FEED_SQL}) WHERE data_id IS NOT NULL GROUP BY feed, data_id",
    )
    per_feed = {}
    for f, n in rows:
        per_feed.setdefault(f, []).append(n)
    out = approx.approx_updates_per_id_quantiles(spark, folder).collect()
    assert len(out) == 16
    for r in out:
        vals = sorted(per_feed[r.feed])
        assert r.ids == len(vals) and r.max_updates == vals[-1]
        assert rank_ok(vals, r.updates, r.q, 0.005)


def test_main_delay_quantiles(spark):
    from keyfold.plans.changelog import time_to_main

    folder = data_dir("sf0.01")
    vals = sorted(r[0] for r in time_to_main(spark, folder).where("main_delay_seconds IS NOT NULL").select("main_delay_seconds").collect())
    out = approx.approx_main_delay_quantiles(spark, folder).collect()
    assert sorted(r.q for r in out) == [0.5, 0.9, 0.99]
    for r in out:
        assert r.n == len(vals)
        assert rank_ok(vals, r.delay_seconds, r.q, 0.01)


def test_heavy_hitters(spark):
    folder = data_dir("sf0.01")
    rows = duck_rows(
        folder,
        f"""WITH d AS (SELECT DISTINCT feed, seq, data_id FROM ({FEED_SQL}) WHERE data_id IS NOT NULL)
            SELECT feed, data_id, n, sum(n) OVER (PARTITION BY feed) AS total
            FROM (SELECT feed, data_id, count(*) AS n FROM d GROUP BY feed, data_id)""",
    )
    got = {(r.feed, r.data_id): r.updates_estimate for r in approx.heavy_hitter_ids(spark, folder).collect()}
    for f, i, n, total in rows:
        share = n / total
        if share >= 0.01:
            assert (f, i) in got and abs(got[(f, i)] - n) <= 0.005 * total
        if share < 0.005:
            assert (f, i) not in got
    assert got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_known_ids(spark, folder):
    prior = {r[0] for r in duck_rows(data_dir(folder), "SELECT data_id FROM prior_state")}
    out = approx.approx_known_ids(spark, data_dir(folder)).collect()
    assert len({r.seq for r in out}) == len(out)
    unknown = [r for r in out if r.data_id not in prior]
    assert all(r.known for r in out if r.data_id in prior)
    assert sum(r.known for r in unknown) <= 0.01 * max(1, len(unknown))


def union_find_components(pairs, ids):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for k, i in pairs:
        a, b = find(("k", k)), find(("i", i))
        if a != b:
            parent[a] = b
    groups = {}
    for i in ids:
        groups.setdefault(find(("i", i)), []).append(i)
    out = {}
    for members in groups.values():
        m = min(members, key=lambda s: s.encode())
        for i in members:
            out[i] = (m, len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transport_key_components_match_union_find(spark, folder):
    rows = duck_rows(data_dir(folder), f"SELECT key, data_id FROM ({FEED_SQL}) WHERE data_id IS NOT NULL")
    ids = {i for _, i in rows}
    want = union_find_components([(k, i) for k, i in rows if k is not None], ids)
    got = {r.data_id: (r.component, r.size) for r in graph.transport_key_components(spark, data_dir(folder)).collect()}
    assert got == want

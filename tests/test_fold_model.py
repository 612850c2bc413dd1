import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyfold.operators.fold import fold, reconcile, snapshot
from keyfold.operators.unify import unify_valid
from tests import model
from tests.feeds_fixture import feeds_from_updates


def M(x, y):
    return ("main", (x, y))


def A(x):
    return ("a", (x,))


def B(x):
    return ("b", (x,))


def C(x):
    return ("c", (x,))


def as_updates(steps, data_id="E1", start=1):
    return [(start + i, f, data_id, v) for i, (f, v) in enumerate(steps)]


SCENARIOS = {
    "main completed in two steps": ([A("Rue 1"), M("Ada", ""), B("{}"), M("Ada", "Paris"), C("7")], [2, 4, 5], [2, 3, 4, 5]),
    "empty second main field": ([M("m1", ""), A("a")], [1], [1, 2]),
    "empty first main field": ([M("", "m2"), A("a")], [1], []),
    "last write wins": ([A("a1"), A("a2"), M("m1", "m2")], [3], [3]),
    "empty string overwrites": ([M("m1", "m2"), A("a"), A("")], [1, 2, 3], [1, 2, 3]),
    "gate closes again": ([M("m1", "m2"), M("", ""), A("a"), M("n1", "n2")], [1, 2, 4], [1, 4]),
    "duplicates emit again": ([M("m1", "m2"), A("a"), A("a")], [1, 2, 3], [1, 2, 3]),
    # Whitespace-only main value (space, tab, newline) versus no-break space.
    "whitespace main": ([M(" \t\n", "m2"), A("a")], [1], [1, 2]),
    "no-break space counts": ([M(" ", "m2"), A("a")], [1, 2], [1, 2]),
}


@pytest.mark.parametrize("name", sorted(SCENARIOS))
def test_scenarios(spark, name):
    steps, strict_seqs, main_present_seqs = SCENARIOS[name]
    ups = as_updates(steps)
    valid = unify_valid(feeds_from_updates(spark, ups))
    got_strict = sorted(r.seq for r in reconcile(valid, "strict").collect())
    got_mp = sorted(r.seq for r in reconcile(valid, "main_present").collect())
    assert got_strict == strict_seqs
    assert got_mp == main_present_seqs


def test_held_parts_appear_with_the_next_published_row(spark):
    steps = [C("9.5"), M("Ada", "Paris"), B("{}"), M("Eve", ""), A("Rue 1"), M("Eve", "Rome")]
    rows = reconcile(unify_valid(feeds_from_updates(spark, as_updates(steps, "E7"))), "strict").collect()
    got = {r.seq: tuple(r[f] for f in model.FIELDS) for r in rows}
    assert got == {
        2: ("Ada", "Paris", "", "", "9.5"),
        3: ("Ada", "Paris", "", "{}", "9.5"),
        4: ("Eve", "", "", "{}", "9.5"),
        6: ("Eve", "Rome", "Rue 1", "{}", "9.5"),
    }


def test_rekeyed_by_payload_id_not_transport_key(spark):
    # Two ids share one transport key; each id keeps its own state.
    ups = as_updates([M("m1", "m2"), A("a1")], "id1", 1) + as_updates([A("x"), M("n1", "n2")], "id2", 10)
    feeds = feeds_from_updates(spark, ups, keys=["shared"] * 4)
    rows = {(r.seq, r.data_id, r.satellite_info1) for r in reconcile(unify_valid(feeds), "strict").collect()}
    assert rows == {(1, "id1", ""), (2, "id1", "a1"), (11, "id2", "x")}


def test_trigger_metadata_and_arrival_order(spark):
    # A later-arriving update with an older timestamp still wins.
    ups = [(1, "main", "k", ("m1", "m2")), (2, "a", "k", ("new",)), (3, "a", "k", ("old",))]
    feeds = feeds_from_updates(spark, ups)
    feeds["a"] = feeds["a"].withColumn("ts", feeds["a"]["ts"] - __import__("pyspark.sql.functions", fromlist=["x"]).expr("INTERVAL 1 DAY"))
    rows = reconcile(unify_valid(feeds), "strict").orderBy("seq").collect()
    assert [r.satellite_info1 for r in rows] == ["", "new", "old"]
    assert [r.headers[0]["value"] for r in rows] == [b"t1", b"t2", b"t3"]


def random_updates(rng, n, ids):
    vals = ["", " ", "\t", "x", "y", "　", "z z"]
    out = []
    for seq in rng.sample(range(1, 10 * n), n):
        feed = rng.choice(["main", "a", "b", "c", "a", "b"])
        data_id = rng.choice(ids)
        if rng.random() < 0.03:
            data_id = None
        k = 2 if feed == "main" else 1
        values = tuple(rng.choice(vals) if rng.random() > 0.02 else None for _ in range(k))
        out.append((seq, feed, data_id, values))
    # exact copies of a few rows
    out += [u for u in out[:: max(1, n // 5)]]
    return out


def check_against_model(spark, ups, hot_key_rows):
    feeds = feeds_from_updates(spark, ups)
    valid = unify_valid(feeds)
    for policy in ("strict", "main_present"):
        want, final, _ = model.run(ups, policy)
        got = sorted(
            (r.seq, r.data_id, r.feed, r.main_info1, r.main_info2, r.satellite_info1, r.satellite_info2, r.satellite_info3)
            for r in reconcile(valid, policy, hot_key_rows=hot_key_rows).collect()
        )
        assert got == sorted(want)
    snap = {r.data_id: tuple(r[1:6]) for r in snapshot(valid).collect()}
    assert snap == final


def test_hot_keys_cut_into_chunks_match_model(spark):
    rng = random.Random(7)
    ups = random_updates(rng, 400, ["hot"] * 6 + ["k1", "k2", "k3", "K1", " k1"])
    check_against_model(spark, ups, hot_key_rows=25)


def test_fold_before_and_after(spark):
    rng = random.Random(3)
    ups = random_updates(rng, 150, ["p", "q"])
    _, _, steps = model.run(ups)
    got = sorted(
        (r.seq, r.data_id, r.feed, tuple(r[f"prev_{f}"] for f in model.FIELDS), tuple(r[f] for f in model.FIELDS))
        for r in fold(unify_valid(feeds_from_updates(spark, ups)), hot_key_rows=10).collect()
    )
    assert got == sorted(steps)


@settings(max_examples=5, deadline=None)
@given(seed=st.integers(0, 10_000), hot=st.sampled_from([3, 10, 1_000]))
def test_property_random_updates(spark, seed, hot):
    rng = random.Random(seed)
    ups = random_updates(rng, 60, ["h", "h", "h", "i", "j"])
    check_against_model(spark, ups, hot_key_rows=hot)


def test_invalid_rows_route_or_fail(spark):
    import pytest as _pytest

    ups = [(1, "main", "x", ("m1", "m2")), (2, "a", None, ("a",)), (3, "b", "x", (None,))]
    feeds = feeds_from_updates(spark, ups)
    routed = reconcile(unify_valid(feeds), "strict").collect()
    assert [r.seq for r in routed] == [1]
    from keyfold.operators.unify import dead_letters

    assert sorted((r.seq, r.reason) for r in dead_letters(feeds).collect()) == [(2, "null data_id"), (3, "null satellite_info_b")]
    with _pytest.raises(Exception, match="invalid"):
        reconcile(unify_valid(feeds, on_invalid="fail"), "strict").collect()

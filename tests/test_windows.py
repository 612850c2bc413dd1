import datetime as dt
import random

from keyfold.operators.unify import unify_valid
from keyfold.plans.windows import reconcile_windows
from tests.feeds_fixture import feeds_from_updates

H = dt.timedelta(hours=1)
T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def brute_force(rows):
    """For each update on time, the newest value of every part in the two hours up to it."""
    targets = {"main": (0, 1), "a": (2,), "b": (3,), "c": (4,)}
    newest, kept, out = {}, [], {}
    for row in sorted(rows):
        _, _, i, ts, _ = row
        if i not in newest or newest[i] <= ts + 2 * H:
            kept.append(row)
        newest[i] = max(ts, newest.get(i, ts))
    for seq, _, i, ts, _ in kept:
        record = [""] * 5
        for t, s, feed, values in sorted((t, s, f, v) for s, f, j, t, v in kept if i == j and (ts - 2 * H, -1) <= (t, s) <= (ts, seq)):
            for k, value in zip(targets[feed], values):
                record[k] = value
        if record[0] != "":
            out[seq] = tuple(record)
    return out


def test_windows_match_brute_force(spark):
    rows = [
        (1, "main", "x", T0 + 59 / 60 * H, ("m1", "m2")),
        (2, "a", "x", T0 + 121 / 60 * H, ("62 minutes later",)),
        (3, "b", "x", T0 + 4 * H, ("first main too old",)),
        (4, "c", "x", T0 + 0.2 * H, ("too late",)),
        (5, "main", "x", T0 + 2.5 * H, ("m3", "")),
        (6, "a", "x", T0 + 4.5 * H, ("exactly two hours",)),
        (7, "c", "y", T0, ("no main",)),
        (8, "main", "x", T0 + 4.5 * H, ("", "m4")),
    ]
    rng = random.Random(5)
    for seq in range(10, 90):
        feed = rng.choice(["main", "a", "b", "c"])
        rows.append((seq, feed, rng.choice("pq"), T0 + rng.randrange(900) / 60 * H, (f"v{seq}",) * (1 + (feed == "main"))))
    feeds = feeds_from_updates(spark, [(s, f, i, v) for s, f, i, _, v in rows])
    ts_by_seq = {s: t for s, _, _, t, _ in rows}
    for name, df in feeds.items():
        feeds[name] = spark.createDataFrame([(r.seq, r.key, ts_by_seq[r.seq], r.headers, *r[4:]) for r in df.collect()], df.schema)
    fields = ["main_info1", "main_info2", "satellite_info1", "satellite_info2", "satellite_info3"]
    got = {r.seq: tuple(r[f] for f in fields) for r in reconcile_windows(unify_valid(feeds)).collect()}
    assert got == brute_force(rows)
    assert got[2][2] == "62 minutes later" and 4 not in got and got[6][0] == "m3"

"""Build small feed DataFrames from lists of updates, for scenario tests."""

from __future__ import annotations

import datetime as dt

from keyfold.schema import FEED_BY_NAME

BASE_TS = dt.datetime(2026, 3, 2, 10, 0, 0)


def feeds_from_updates(spark, updates, keys=None):
    """updates: (seq, feed, data_id, values); returns feed name -> DataFrame."""
    rows = {name: [] for name in FEED_BY_NAME}
    for i, (seq, feed, data_id, values) in enumerate(updates):
        key = keys[i] if keys else "k-" + str(seq % 4)
        ts = BASE_TS + dt.timedelta(minutes=int(seq))
        headers = [("trace-id", f"t{seq}".encode())]
        rows[feed].append((seq, key, ts, headers, data_id, *values))
    return {name: spark.createDataFrame(r, FEED_BY_NAME[name].schema()) for name, r in rows.items()}

"""A plain sequential model of the reconciliation, used as the brute-force check.

Updates are (seq, feed, data_id, values) with values a tuple of the feed's
payload in schema order.  The model applies them one by one.
"""

from __future__ import annotations

FIELDS = ("main_info1", "main_info2", "satellite_info1", "satellite_info2", "satellite_info3")
TARGETS = {"main": (0, 1), "a": (2,), "b": (3,), "c": (4,)}


def has_content(s: str) -> bool:
    return any(ord(ch) > 0x20 for ch in s)


def run(updates, policy="strict"):
    """Return (changelog rows, final states, per-update (before, after)) for valid updates."""
    state: dict[str, list[str]] = {}
    seen = set()
    out, steps = [], []
    for seq, feed, data_id, values in sorted(updates, key=lambda u: u[0]):
        if seq in seen:
            continue
        seen.add(seq)
        if data_id is None or any(v is None for v in values):
            continue
        st = state.setdefault(data_id, [""] * 5)
        before = tuple(st)
        for i, v in zip(TARGETS[feed], values):
            st[i] = v
        after = tuple(st)
        steps.append((seq, data_id, feed, before, after))
        if policy == "strict":
            emit = feed == "main" or (has_content(st[0]) and has_content(st[1]))
        else:
            emit = st[0] != ""
        if emit:
            out.append((seq, data_id, feed, *after))
    return out, {k: tuple(v) for k, v in state.items()}, steps

"""Repeated lines against a plain dictionary, on small texts made up for these tests."""

import random
from collections import defaultdict

import numpy as np
import pytest

from keyfold.llm.line_index import PerfectHash, Shard, drop_repeated_lines

SPACES = " \t\n\x0b\x0c\r"


def kept_lines(rows, least_chars=10, least_documents=2):
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACES))
    holders = defaultdict(list)
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(i)
    out = []
    for i, text in rows:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            found = holders[key(line)]
            ids = [x for x in found if x is not None]
            if len(key(line)) < least_chars or len(found) < least_documents or not ids or min(ids) == i:
                kept.append(line)
        out.append((i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_equals_dictionary(spark):
    rng = random.Random(3)
    lines = [f"Line number {i} of many" for i in range(40)] + ["short", "", "ÄÖÜäöüßéè", "ÄÖÜäöüßéèê", "İstanbul ist weit"]
    dress = lambda line: rng.choice(["", " ", "\t\r"]) + rng.choice([line, line.upper() if line.isascii() else line]) + rng.choice(["", "\x0b "])
    rows = [(i, "\n".join(dress(rng.choice(lines)) for _ in range(rng.randint(1, 9)))) for i in range(200)]
    rows += [(None, "Line number 1 of many\nonly here without id"), (None, "only here without id"), (300, None), (301, "")]
    rows += [(7, "Line number 2 of many"), (7, "Line number 2 of many"), (302, "a very long line " * 50_000 + "\nLine number 3 of many")]
    frame = spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id long, text string, other string, id int").repartition(5)
    done = drop_repeated_lines(frame)
    assert done.columns == ["doc_id", "text", "other", "id", "n_lines", "n_dropped"]
    assert {(r.other, r.id) for r in done.collect()} == {("x", 5)}
    assert sorted([(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in done.collect()], key=repr) == kept_lines(rows)


def test_more_documents_needed(spark):
    rows = [(i, "a line in three texts" if i < 3 else "a line in two texts") for i in range(5)]
    done = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), least_documents=3)
    assert sorted((r.doc_id, r.n_dropped) for r in done.collect()) == [(0, 0), (1, 1), (2, 1), (3, 0), (4, 0)]


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 64, 5000])
def test_perfect_hash(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, (n + 1000, 2)).astype(np.uint64)
    keys[: n // 2, 0] = 9  # keys may share a half
    own, others = keys[:n], keys[n:]
    assert sorted(PerfectHash.over(own).numbers(own)) == list(range(n))
    shard = Shard.over(own, np.arange(n), np.arange(n) * 3)
    known, number = shard.find(keys)
    assert known.tolist() == list(range(n)) and (shard.firsts[number] == known * 3).all()
    assert len(shard.find(others)[0]) == 0

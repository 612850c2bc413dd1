"""Find licence notices in documents by patience alignment with templates.

Words that occur once in both a passage and a template are anchors; the longest run
of anchors in the same order in both splits the two into gaps, which are aligned the same
way.  The share of the template's words that are aligned is its coverage.

Templates are short notices, full licence texts and the headers that licences give for source files.
"""

from __future__ import annotations

import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.config import ship_package
from keyfold.llm.textops import Words, by_bytes, first_bytes, runs, utf8
from keyfold.sources.feeds import table_path

LEAST_COVERAGE = 0.8

#: Templates of fewer words are notices: only their name and version tell them apart.
NOTICE_WORDS = 20
#: Words of notices that tell no licence from another.
FILLER = {"released", "licensed", "under", "the", "license", "version"}
#: How many times its template's length a notice may take.
NOTICE_STRETCH = 1.25

#: Short notices by licence.
NOTICES = {
    "All-Rights-Reserved": "All rights reserved.",
    "Apache-1.1": "Licensed under the Apache License, Version 1.1.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD": "Released under the BSD License.",
    "CC0-1.0": "Released under CC0 1.0.",
    "ISC": "Released under the ISC License.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0.",
}
NOTICES |= {
    f"CC-{kind}-{version}": f"Licensed under CC {kind} {version}."
    for kind in ("BY", "BY-NC", "BY-ND", "BY-SA", "BY-NC-ND", "BY-NC-SA")
    for version in ("2.0", "3.0", "4.0")
}
NOTICES |= {
    f"{short}-{version}": f"Licensed under the GNU {name} License, version {version.removesuffix('.0')}."
    for short, name, versions in (
        ("GPL", "General Public", ("2.0", "3.0")),
        ("LGPL", "Lesser General Public", ("2.1", "3.0")),
        ("AGPL", "Affero General Public", ("3.0",)),
    )
    for version in versions
}

_BYTES = np.arange(256)
SOLID = (_BYTES >= 0x80) | np.isin(_BYTES, np.frombuffer((string.ascii_letters + string.digits).encode(), np.uint8))
JOINTS = np.isin(_BYTES, [ord("."), ord("-")])


def bare_words(column: pa.Array) -> Words:
    """Runs of letters and digits, with the full stops and hyphens inside them, as in "2.0" and "by-sa"."""
    data, at = utf8(column)
    inside = SOLID[data]
    joint = np.zeros(len(data), bool)
    joint[1:-1] = JOINTS[data[1:-1]] & inside[:-2] & inside[2:]
    edges = np.concatenate((at, at - 1))
    joint[edges[(edges >= 0) & (edges < len(data))]] = False
    inside |= joint
    return runs(data, at, inside, first_bytes(inside, at))


def known_templates() -> list[tuple[str, str]]:
    """Licences with their short notices, full texts and file headers."""
    files = sorted(Path(__file__).with_name("license_texts").glob("*.txt"))
    return [*NOTICES.items(), *[(f.name.removesuffix(".txt").removesuffix(".header"), f.read_text()) for f in files]]


def patience(text: list, template: list) -> list[tuple[int, int]]:
    """Aligned positions of equal words, ascending in both lists."""
    found, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        once = {w for w, n in Counter(text[a:b]).items() if n == 1}
        there = {w: n for w, n in Counter(template[c:d]).items() if n == 1}
        places = {w: j for j, w in enumerate(template[c:d], c) if w in there}
        anchors = [(i, places[w]) for i, w in enumerate(text[a:b], a) if w in places and w in once]
        run = increasing(anchors)
        found += run
        if run:
            edges = [(a - 1, c - 1), *run, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(found)


def increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence in which the second numbers rise too."""
    tops, ends, before = [], [], [-1] * len(pairs)
    for i, (_, place) in enumerate(pairs):
        k = bisect_left(tops, place)
        before[i] = ends[k - 1] if k else -1
        tops[k:], ends[k:] = [place, *tops[k + 1 :]], [i, *ends[k + 1 :]]
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def possible_starts(text: np.ndarray, template: np.ndarray, need: int) -> np.ndarray:
    """Places from which twice the template's length of text holds ``need`` of its words, each as often as the template at most."""
    known, times = np.unique(template, return_counts=True)
    place = np.minimum(np.searchsorted(known, text), len(known) - 1)
    hits = np.flatnonzero(known[place] == text)
    order = hits[np.argsort(place[hits], kind="stable")]
    word = place[order]
    # A word counts from all starts after its earlier copies that are enough without it.
    earlier = np.arange(len(order)) - times[word]
    there = np.maximum(earlier, 0)
    enough = (earlier >= 0) & (word[there] == word)
    low = np.maximum(np.where(enough, order[there] + 1, 0), order - 2 * len(template) + 1)
    held = np.cumsum(np.bincount(low, minlength=len(text) + 1) - np.bincount(order + 1, minlength=len(text) + 1))
    return hits[held[hits] >= need]


def passages(text: np.ndarray, template: np.ndarray, need: int, telling: set[int]) -> Iterator[tuple[int, int, int]]:
    """Passages that cover ``need`` of the template's words: how many they cover, their first word and their end.

    In a notice, the words at the places ``telling`` must be among them and not be scattered.
    """
    wanted, end = template.tolist(), 0
    for at in possible_starts(text, template, need).tolist():
        if at < end:
            continue
        pairs = patience(text[at : at + 2 * len(wanted)].tolist(), wanted)
        if len(pairs) < need:
            continue
        while pairs[0][0]:  # words before the notice may have cut off its end
            again = patience(text[at + pairs[0][0] : at + pairs[0][0] + 2 * len(wanted)].tolist(), wanted)
            if len(again) < len(pairs):
                break
            at, pairs = at + pairs[0][0], again
        if telling and not (telling <= {j for _, j in pairs} and pairs[-1][0] < NOTICE_STRETCH * len(wanted)):
            continue
        end = at + pairs[-1][0] + 1
        yield len(pairs), at + pairs[0][0], end


def apart(spans: list[tuple]) -> list[tuple]:
    """Of spans (less the covered words, less the coverage, first word, end, template) that overlap, the best."""
    taken = []
    for span in sorted(spans):
        if all(span[3] <= other[2] or other[3] <= span[2] for other in taken):
            taken.append(span)
    return taken


def notices(
    docs: DataFrame,
    templates: dict[str, str] | None = None,
    least: float = LEAST_COVERAGE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document and licence found: ``doc_id``, ``license``, ``coverage`` and ``first_word``.

    A notice covers ``least`` of its template's words or more, in order, within twice the template's length.  Of
    notices that overlap the one with the most covered words counts, so a template inside another is not reported twice.
    A template of fewer than ``NOTICE_WORDS`` words counts only where the licence's name and version stand too.
    Null and empty texts hold none; repeated rows are reported each.
    """
    ship_package(docs.sparkSession)
    names, texts = zip(*(templates.items() if templates else known_templates()))
    known = bare_words(pa.array(texts, pa.string()))
    wanted = [known.hashes[a:b] for a, b in zip(known.at[:-1], known.at[1:])]
    vocabulary = np.unique(known.hashes)
    filler = bare_words(pa.array(sorted(FILLER))).hashes
    telling = [set(np.flatnonzero(~np.isin(t, filler)).tolist()) if len(t) < NOTICE_WORDS else set() for t in wanted]
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = [np.bincount(np.searchsorted(vocabulary, t), minlength=len(vocabulary)) for t in wanted]
        for batch in by_bytes(batches, "text"):
            found, spans = bare_words(batch.column(1)), {}
            place = np.minimum(np.searchsorted(vocabulary, found.hashes), len(vocabulary) - 1)
            hits = np.flatnonzero(vocabulary[place] == found.hashes)
            keys, counts = np.unique(found.documents()[hits] * len(vocabulary) + place[hits], return_counts=True)
            owner, word = np.divmod(keys, len(vocabulary))
            for k in sorted(range(len(wanted)), key=lambda k: -len(wanted[k])):
                template = wanted[k]
                need = int(np.ceil(least * len(template)))
                held = np.bincount(owner, np.minimum(counts, times[k][word]), batch.num_rows)
                for row in np.flatnonzero(held >= need).tolist() if need else ():
                    text = found.hashes[found.at[row] : found.at[row + 1]]
                    own = spans.setdefault(row, [])
                    # Only between notices that cover more words than this template has: they would win anyway.
                    better = sorted(s[2:4] for s in apart([s for s in own if -s[0] > len(template)]))
                    for a, b in zip([0, *[end for _, end in better]], [*[first for first, _ in better], len(text)]):
                        for n, first, end in passages(text[a:b], template, need, telling[k]) if b - a >= need else ():
                            own.append((-n, -n / len(template), a + first, a + end, k))
            top = {}
            for row, own in sorted(spans.items()):
                for _, share, first, _, k in apart(own):
                    if -share > top.get((row, names[k]), (0, 0))[0]:
                        top[row, names[k]] = (-share, first)
            if top:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([r for r, _ in top])), pa.array([name for _, name in top])]
                    + [pa.array([s for s, _ in top.values()]), pa.array([f for _, f in top.values()])],
                    ["doc_id", "license", "coverage", "first_word"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, license string, coverage double, first_word long")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return notices(spark.read.parquet(table_path(data_dir, "documents")))

"""Full licence texts and file headers inside documents made up for these tests."""

import random

import pytest

from keyfold.llm.licenses import known_templates, notices, patience

OWN = " ".join(f"w{i}" for i in range(300))


def test_every_template_is_found_in_a_document(spark):
    known = known_templates()
    assert {"MIT", "BSD-3-Clause", "MPL-2.0", "LGPL-2.1", "GPL-3.0"} <= {name for name, text in known if len(text) > 400}
    docs = spark.createDataFrame([(i, f"{OWN} the {OWN}\n{text}\n{OWN}") for i, (_, text) in enumerate(known)], "doc_id long, text string")
    found = {(r.doc_id, r.license): (r.coverage, r.first_word) for r in notices(docs).collect()}
    assert found == {(i, name): (1.0, 601) for i, (name, _) in enumerate(known)}


def test_header_in_comment_lines(spark):
    header = next(text for name, text in known_templates() if name == "GPL-3.0" and text.startswith("This program"))
    docs = spark.createDataFrame([(1, "\n".join("# " + line for line in header.splitlines()) + "\nimport os")], "doc_id long, text string")
    assert [r.license for r in notices(docs).collect()] == ["GPL-3.0"]


@pytest.mark.parametrize(
    "text, licenses",
    [
        ("Released under the BSD License.", {"BSD"}),
        ("Licensed under CC BY-ND 4.0.", {"CC-BY-ND-4.0"}),
        ("Licensed under CC BY 3.0, see below", {"CC-BY-3.0"}),
        ("(licensed under the GNU General Public License, version 2)", {"GPL-2.0"}),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", {"LGPL-3.0"}),
        ("Licensed under the Apache License, Version 1.1", {"Apache-1.1"}),
        ("Licensed under the Apache License 2.0", {"Apache-2.0"}),
        ("Released under the Boost License.", set()),
        ("Released under the Boost License. This is no MIT License.", set()),
        ("Licensed under the Apache License, Version 3.0.", set()),
        ("Released under the MIT License. All rights reserved.", {"MIT", "All-Rights-Reserved"}),
    ],
)
def test_name_and_version_decide(spark, text, licenses):
    docs = spark.createDataFrame([(1, f"{OWN} {text} {OWN}")], "doc_id long, text string")
    assert {r.license for r in notices(docs).collect()} == licenses


def longest_common(a, b):
    """Length of the longest common subsequence, by the full table."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b, 1):
            row[j] = before[j - 1] + 1 if x == y else max(before[j], row[j - 1])
    return row[-1]


def test_alignment_against_the_full_table():
    rng = random.Random(2)
    for _ in range(300):
        template = rng.sample(range(30), 20)
        text = [w for w in template if rng.random() < 0.8]
        for _ in range(rng.randint(0, 6)):
            text.insert(rng.randint(0, len(text)), 100 + rng.randint(0, 3))
        if rng.random() < 0.5:
            i, j = sorted(rng.sample(range(len(text)), 2))
            text[i], text[j] = text[j], text[i]
        pairs = patience(text, template)
        assert all(text[i] == template[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
        assert len(pairs) == longest_common(text, template)

"""The lattice's recursions against every segmentation written out."""

import itertools
import os

import numpy as np

from keyfold.llm.lattice import Pieces, _with_repeats
from keyfold.llm.textops import words

import pyarrow as pa


def segmentations(word: bytes):
    for cuts in itertools.product([False, True], repeat=len(word) - 1):
        at = [0, *[i + 1 for i, cut in enumerate(cuts) if cut], len(word)]
        yield [word[a:b] for a, b in itertools.pairwise(at)]


def test_marginal_and_expected_counts_match_all_segmentations():
    pieces = Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = [b"there", b"a", "ção".encode(), b"thethe", b"international"]
    data = np.frombuffer(b"".join(found), np.uint8)
    size = np.array([len(w) for w in found])
    number = {int(k): i for i, k in enumerate(pieces.keys)}
    total, counts = [], np.zeros(len(pieces.keys))
    for word in found:
        uses = [[number.get(int(Pieces.name(p))) for p in s] for s in segmentations(word)]
        uses = [u for u in uses if None not in u]
        weight = np.array([np.exp(pieces.logs[u].sum()) for u in uses])
        total.append(np.log(weight.sum()) + pieces.ending)
        for u, w in zip(uses, weight / weight.sum()):
            np.add.at(counts, u, w)
    starts = np.cumsum(size) - size
    assert np.allclose(pieces.marginal(data, starts, size), total)
    assert np.allclose(pieces.expected(data, starts, size), counts)


def test_repeats_within_a_document_form_a_distribution():
    found = words(pa.array(["a b a", "", "b a b b"]))
    _, place = np.unique(found.hashes, return_inverse=True)
    fresh = np.log([0.25, 0.75])
    swapped = _with_repeats(fresh, place, found)
    # After "a b", either word may follow: the chances of "a" and of "b" there add up to one.
    other = words(pa.array(["a b b", "", "b a b b"]))
    _, again = np.unique(other.hashes, return_inverse=True)
    assert np.isclose(np.exp(swapped[2]) + np.exp(_with_repeats(fresh, again, other)[2]), 1)

"""Document probabilities from a subword lattice.

A word's probability sums over all its segmentations into pieces of a public vocabulary, by a
forward recursion in log space.  The vocabulary's own scores are the first weights; passes of
expectation maximisation over the distinct training words then fit them to the corpus.  A
word of the training texts is one more piece, weighted by its corpus count less an absolute
discount, and the discounts' mass goes to the subword paths.  So known words get about their
share of the corpus, and unknown ones the probability of their parts.

Within a document words repeat more often than over the corpus.  Each word is therefore drawn either from
the words before it in the document or from the lattice, which counts as ``FRESH`` such words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.config import ship_package
from keyfold.llm.exchange import Keys, aligned, among, corpus_totals, counted, ranges_for, text_blocks, unpacked
from keyfold.llm.factorization import remainder
from keyfold.llm.storage import persisted
from keyfold.llm.textops import BYTE_CODES, LOWER, Words, mix, powers, utf8, words
from keyfold.sources.feeds import table_path

TAIL = 12  # few pieces are longer: they are looked for only where their last bytes stand
ENDING = 0.3  # chance that a word ends after a piece, before it is learned
PASSES = 3
VOCABULARY_SHARE = 0.01  # what the vocabulary's own scores keep of the learned weights
BYTE_SHARE = 0.01
COUNT_UNIT = 1024  # expected counts are added up as whole numbers of this fraction: the same sum in any order
FRESH = 300.0
CELLS = 100_000
END = np.uint64(0x27D4EB2F165667C5)
SLOT_BITS = 20


class Pieces:
    """Log probabilities of the vocabulary's pieces, by hash.

    The vocabulary's scores are merge ranks, so a piece weighs the inverse of its rank at first.  Pieces
    that differ only by case or by the mark of a word's beginning add up.  Every single byte is a
    piece as well.  ``learned`` holds each piece's expected count in the training words and the number of these words.
    """

    def __init__(self, path: str, learned: tuple[np.ndarray, int] | None = None):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        weight: dict[bytes, float] = {}
        for i in range(model.get_piece_size()):
            if model.is_control(i) or model.is_unknown(i) or model.is_byte(i):
                continue
            text = model.id_to_piece(i).strip("▁").encode()
            text = bytes(LOWER[np.frombuffer(text, np.uint8)])
            if text:
                weight[text] = weight.get(text, 0) + 1 / (10 + max(-model.get_score(i), 0) % 1e9)
        single = BYTE_SHARE * sum(weight.values()) / 256
        for b in range(256):
            weight[bytes([b])] = weight.get(bytes([b]), 0) + single
        self.longest = max(map(len, weight))
        self.tails = np.unique(np.array([self.name(t[-TAIL:]) for t in weight if len(t) > TAIL], np.uint64))
        keys = np.array([self.name(t) for t in weight], np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        shares = np.array(list(weight.values()))[order] / sum(weight.values())
        ending = ENDING
        if learned is not None and learned[0].sum() > 0:
            counts, n_words = learned
            shares = VOCABULARY_SHARE * shares + (1 - VOCABULARY_SHARE) * counts / counts.sum()
            ending = n_words / (n_words + counts.sum())
        self.ending = np.log(ending)
        self.logs = np.log(shares * (1 - ending))
        self.there = np.zeros(1 << SLOT_BITS, bool)
        self.there[self.keys >> np.uint64(64 - SLOT_BITS)] = True

    @staticmethod
    def name(text: bytes) -> np.uint64:
        total = (BYTE_CODES[np.frombuffer(text, np.uint8)] * powers(len(text))).sum(dtype=np.uint64)
        return mix(np.array([total]))[0]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and the pieces' numbers."""
        near = np.flatnonzero(self.there[hashes >> np.uint64(64 - SLOT_BITS)])
        place = np.minimum(np.searchsorted(self.keys, hashes[near]), len(self.keys) - 1)
        hit = self.keys[place] == hashes[near]
        return near[hit], place[hit]

    def ending_at(self, data: np.ndarray, starts: np.ndarray, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Pieces that end ``end`` bytes into the words: their size, the words and the pieces' numbers."""
        partial, rows = np.zeros(len(starts), np.uint64), np.arange(len(starts))
        for size in range(1, min(end, self.longest) + 1):
            if size == TAIL + 1:
                rows = rows[among(mix(partial.copy()), self.tails)]
                partial = partial[rows]
            if not len(rows):
                return
            partial = partial * powers(2)[1] + BYTE_CODES[LOWER[data[starts[rows] + end - size]]]
            at, piece = self.find(mix(partial.copy()))
            yield size, rows[at], piece

    def marginal(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability, summed over all segmentations."""
        out = np.zeros(len(starts))
        order = np.argsort(-lengths, kind="stable")
        for rows in np.array_split(order, max(1, len(order) // 20_000)):
            longest = int(lengths[rows[0]]) if len(rows) else 0
            # Only as many sums as the longest piece has bytes are needed at any byte.
            forward = [np.zeros(len(rows))]
            for end in range(1, longest + 1):
                live = int(np.searchsorted(-lengths[rows], -end, "right"))
                total = np.full(len(rows), -np.inf)
                for size, at, piece in self.ending_at(data, starts[rows[:live]], end):
                    total[at] = np.logaddexp(total[at], self.logs[piece] + forward[-size][at])
                done = rows[:live][lengths[rows[:live]] == end]
                out[done] = total[:live][lengths[rows[:live]] == end]
                forward = [*forward[-self.longest + 1 :], total]
        return out + self.ending

    def expected(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How often each piece is used in the words, over all segmentations by their probability."""
        counts, row = np.zeros(len(self.keys)), 0
        order = np.argsort(-lengths, kind="stable")
        while row < len(order):
            longest = int(lengths[order[row]])
            rows = order[row : row + max(1, CELLS // longest)]
            row += len(rows)
            forward, edges = [np.zeros(len(rows))], []
            backward = [np.full(len(rows), -np.inf) for _ in range(longest + 1)]
            for end in range(1, longest + 1):
                live = int(np.searchsorted(-lengths[rows], -end, "right"))
                total = np.full(len(rows), -np.inf)
                edges.append(list(self.ending_at(data, starts[rows[:live]], end)))
                for size, at, piece in edges[-1]:
                    total[at] = np.logaddexp(total[at], self.logs[piece] + forward[end - size][at])
                forward.append(total)
                backward[end][lengths[rows] == end] = 0
            whole = np.array(forward)[lengths[rows], np.arange(len(rows))]
            for end in range(longest, 0, -1):
                for size, at, piece in edges[end - 1]:
                    after = self.logs[piece] + backward[end][at]
                    share = np.exp(forward[end - size][at] + after - whole[at])
                    counts += np.bincount(piece, share, len(counts))
                    backward[end - size][at] = np.logaddexp(backward[end - size][at], after)
        return counts


def _learned_pieces(scored: DataFrame, path: str) -> tuple[np.ndarray, int] | None:
    """Expected piece counts over the distinct words of the training texts.

    ``scored`` has blocks with their answers.  Each word is taken from the first block that has it and written once;
    what comes back to the driver is one number for each piece of the vocabulary.
    """

    def new_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = unpacked(body)
                (keys, _), _, example, at = _block_keys(part)
                found, data = words(part.column("text")), utf8(part.column("text"))[0]
                _, first, count = aligned(own)
                mine = example[np.delete(first & (count > 0), at)]
                size = found.lengths[mine]
                inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                joined = data[np.repeat(found.starts[mine], size) + inside].tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([joined]), pa.array([size.astype(np.int64).tobytes()])], ["letters", "sizes"])

    vocabulary = persisted(scored.mapInArrow(new_words, "letters binary, sizes binary"), "training-words")
    learned = None
    for _ in range(PASSES):

        def count(batches: Iterator[pa.RecordBatch], learned=learned) -> Iterator[pa.RecordBatch]:
            pieces = Pieces(path, learned)
            total, n_words = np.zeros(len(pieces.keys), np.int64), 0
            for batch in batches:
                for letters, sizes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    size = np.frombuffer(sizes, np.int64)
                    if len(size):
                        found = pieces.expected(np.frombuffer(letters, np.uint8), np.cumsum(size) - size, size)
                        total += np.rint(found * COUNT_UNIT).astype(np.int64)
                        n_words += len(size)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([*used, -1], pa.int64()), pa.array([*total[used], n_words], pa.int64())], ["piece", "n"])

        rows = vocabulary.mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n")).toPandas().to_numpy()
        n_words = int(rows[rows[:, 0] < 0, 1].sum())
        if not n_words:
            return None
        rows = rows[rows[:, 0] >= 0]
        counts = np.zeros(len(Pieces(path).keys))
        counts[rows[:, 0]] = rows[:, 1] / COUNT_UNIT
        learned = counts, n_words
    return learned


def _with_repeats(fresh: np.ndarray, place: np.ndarray, found: Words) -> np.ndarray:
    """Log probability of every word of the documents, given the words before it.

    ``fresh`` has each distinct word's own log probability, ``place`` the distinct word at each position.
    """
    docs = found.documents()
    order = np.lexsort((place, docs))
    new = np.ones(len(order), bool)
    new[1:] = (place[order][1:] != place[order][:-1]) | (docs[order][1:] != docs[order][:-1])
    run = np.flatnonzero(new)
    earlier = np.empty(len(order))
    earlier[order] = np.arange(len(order)) - np.repeat(run, np.diff([*run, len(order)]))
    before = np.arange(len(order)) - found.at[docs]
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(earlier), np.log(FRESH) + fresh[place]) - np.log(before + FRESH)


def _block_keys(rows: pa.RecordBatch) -> tuple[Keys, np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct words and end mark with their counts in training rows; each word's place among
    them, and one example of each."""
    found = words(rows.column("text"))
    learn = rows.column("learn").to_numpy(zero_copy_only=False)
    keys, example, place = np.unique(found.hashes, return_index=True, return_inverse=True)
    counts = np.bincount(place, learn[found.documents()], len(keys)).astype(np.int64)
    at = int(np.searchsorted(keys, END))
    return (np.insert(keys, at, END), np.insert(counts, at, learn.sum())), place + (place >= at), example, np.array([at])


def lattice_scores(rows: DataFrame, vocabulary_file: str) -> DataFrame:
    """Probability of every text under the lattice and under add-one word counts.

    ``rows`` has ``doc_id``, ``text`` and ``learn``; counts come from the rows with a true ``learn``.  A
    text is its words, A-Z lower-cased, and one end mark, so null and empty texts are that mark
    alone.  Returns ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` and ``score`` (log10).  Repeated rows count and are scored once each.
    """
    spark = rows.sparkSession
    ship_package(spark)
    rows = rows.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("learn").cast("boolean"))
    blocks = text_blocks(rows)
    answers = corpus_totals(blocks, lambda part: _block_keys(part)[0], ranges_for(blocks), least=1, totals_too=True)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in batch.column(0).to_pylist():
                _, first, totals = aligned(own)
                mine = totals[first]
                found = [mine.sum(), (mine > 0).sum(), (mine == 1).sum(), (mine == 2).sum()]
                yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in found], ["n", "v", "once", "twice"])

    total = answers.select("answers").mapInArrow(sums, "n long, v long, once long, twice long")
    n, v, once, twice = (int(x or 0) for x in total.agg(*[F.sum(c) for c in total.columns]).first())
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    scored = blocks.join(answers, "block").select("body", "answers")
    learned = _learned_pieces(scored, vocabulary_file)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(vocabulary_file, learned)
        for batch in batches:
            for body, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = unpacked(body)
                (keys, _), place, example, at = _block_keys(part)
                found, data = words(part.column("text")), utf8(part.column("text"))[0]
                count = aligned(own)[2]
                parts = pieces.marginal(data, found.starts[example], found.lengths[example])
                parts = np.insert(parts, at, pieces.ending)
                spread = discount * v / max(n, 1) if n else 1.0
                known = np.maximum(count - discount, 0) / max(n, 1)
                with np.errstate(divide="ignore"):
                    model = np.logaddexp(np.log(known), np.log(max(spread, 1e-12)) + parts)
                # The end mark comes once; its chance does not depend on the words before it.
                others = np.log(-np.expm1(np.minimum(model[at], -1e-12)))
                in_text = (_with_repeats(model - others, place, found) + others) / np.log(10)
                base = np.log10((count + 1) / (n + v + 1))
                docs, size = found.documents(), part.num_rows
                totals = [np.bincount(docs, x[place], size) + x[at] for x in (count > 0, base)]
                totals.append(np.bincount(docs, in_text, size) + model[at] / np.log(10))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("learn"), pa.array(np.diff(found.at) + 1), pa.array(totals[0].astype(np.int64))]
                    + [pa.array(np.full(size, n)), pa.array(totals[1]), pa.array(totals[2])],
                    ["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return scored.mapInArrow(score, schema)


def document_likelihood(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log probability of all documents; every seventh of the ids is held out from the counts."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = lattice_scores(docs.select("doc_id", "text", (remainder("doc_id", 7) != 2).alias("learn")), path)
    return found.select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )

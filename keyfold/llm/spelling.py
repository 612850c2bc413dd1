"""Group the spelling variants of a corpus: words that differ by one character.

A word is marked at its end and turned around: "cat" gives ``cat|``, ``at|c``, ``t|ca`` and ``|cat``.
Words that differ in one replaced character have rotations that are equal but for their last
character, and a word that lacks this character has the rest as a whole rotation.  So in sorted order
all neighbours of one edit stand together, behind the same prefix.  Such a group has one word
for each letter of the alphabet at most, plus the one without it, however large the corpus is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.config import ship_package
from keyfold.llm.storage import persisted
from keyfold.llm.textops import by_bytes

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LENGTH = 5
LEAST_COUNT = 3
RATIO = 2
WORDS_HELD = 200_000
END = "\0"


def word_counts(docs: DataFrame, text_column: str = "text", least_length: int = LEAST_LENGTH, least: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters with A-Z lower-cased, if long and frequent enough.

    Null texts have no words; repeated rows count again.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

        for batch in by_bytes(batches, "text"):
            for text in batch.column(0).drop_null().to_pylist():
                total.update(LETTERS.findall(text.encode().lower().decode()))
            if len(total) > WORDS_HELD:
                yield found()
                total.clear()
        yield found()

    counted = docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    long = counted.where(F.length("word") >= least_length)
    return long.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def neighbours(words: DataFrame) -> DataFrame:
    """For each distinct ``word`` with near words: their number ``n_near`` and ``best``, the one with the largest
    ``n`` (among equals the smallest in code-point order).

    Two words are near if they differ by exactly one inserted, deleted or replaced character.
    """
    turned = lambda skip: F.concat(F.expr(f"substring(word, at + {1 + skip})"), F.lit(END), F.expr("substring(word, 1, at)"))
    places = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    # In a run of equal characters, dropping any of them gives the same word: the first one stands for all.
    leads = F.expr("at = 0 OR substring(word, at, 1) != substring(word, at + 1, 1)")
    member = lambda whole, leading: F.struct(
        (-F.col("n")).alias("rank"), "word", F.lit(whole).alias("whole"), leading.alias("leads")
    )
    skipping = F.when(F.col("at") < F.length("word"), F.struct(turned(1).alias("prefix"), member(False, leads).alias("member")))
    complete = F.struct(turned(0).alias("prefix"), member(True, F.lit(False)).alias("member"))
    rows = places.select(F.explode(F.array(complete, skipping)).alias("r")).where("r IS NOT NULL").select("r.*")
    groups = rows.groupBy("prefix").agg(F.sort_array(F.collect_list("member")).alias("members")).where(F.size("members") > 1)
    leading = F.size(F.filter("members", lambda m: m["leads"]))
    shorter = F.exists("members", lambda m: m["whole"])
    each = groups.select(
        F.explode("members").alias("m"),
        F.col("members")[0].alias("first"),
        F.col("members")[1].alias("second"),
        leading.alias("leading"),
        F.size("members").alias("size"),
        shorter.alias("shorter"),
    )
    replaced = F.col("size") - 1 - F.col("shorter").cast("int")
    near = F.when(F.col("m.whole"), F.col("leading")).otherwise(replaced + (F.col("shorter") & F.col("m.leads")).cast("int"))
    other = F.when(F.col("m.word") == F.col("first.word"), F.col("second")).otherwise(F.col("first"))
    pairs = each.select("m.word", near.alias("near"), F.struct(other["rank"].alias("rank"), other["word"].alias("word")).alias("other"))
    return pairs.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("other").alias("best"))


def _roots(links: DataFrame, depth: int) -> DataFrame:
    """``word`` and ``root``: the end of the chain of ``form`` that starts at the word, which has ``depth`` steps at most."""
    reached = links.select("word", F.col("form").alias("root"))
    for _ in range(max(depth - 1, 0).bit_length()):
        reached = persisted(reached, "word-roots")
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return reached


def variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each of the distinct ``word`` with its count ``n`` and the spelling it probably stands for.

    ``form`` is the near word with the largest count ``form_n``, if that is at least ``ratio`` (2 or more) times the
    word's own; else both are null.  ``root`` is where following the forms ends, the word itself
    if it has none.  ``n_near`` counts the near words.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    words = persisted(words.select("word", "n").where("word IS NOT NULL"), "words")
    found = words.join(neighbours(words), "word", "left")
    better = -F.col("best.rank") >= ratio * F.col("n")
    found = found.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(better, F.col("best.word")).alias("form"),
        F.when(better, -F.col("best.rank")).alias("form_n"),
    )
    found = persisted(found, "variants")
    # Counts grow by the ratio with each step of a chain.
    most, least = found.agg(F.max("n"), F.min("n")).first()
    depth = math.floor(math.log(most / max(least, 1), ratio)) + 1 if most else 0
    roots = _roots(found.where("form IS NOT NULL"), depth)
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))

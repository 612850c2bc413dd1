"""Micro-batches applied as numbered steps, in ``seq`` order across all feeds.

Feeds are separate streams, and one may lag behind the others.  Only updates up to the
frontier, the smallest of the feeds' newest ``seq``, are applied; later ones wait.  So the
result does not depend on how the input is cut into micro-batches.

A step runs on plain DataFrames, so its fold is the one that batch jobs use: a hot entity is
cut into chunks, and no Python runs per entity.  Stored records enter it as the first row
of their key.  They lie beside the stream's own checkpoint, each step with the records it changed
and, now and then, all of them.  A step counts once its result is in the output table, which
is written last.  One that was broken off leaves only folders that nobody reads, and one
that is repeated after its result was written does nothing.

An update at or below an earlier frontier is a copy of an applied one, or comes from files that
do not follow ``seq``.  Applied ``seq`` values are kept apart from the entities to tell these cases apart.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.schema import FEEDS
from keyfold.streaming.tables import MOST_CHANGES, committed, folder_size, path_exists

CHANGES = "changes"
STEP = "_step"
# Rows at or below an earlier frontier that were not applied yet.
LATE = "late"


@dataclass(frozen=True)
class Fold:
    """What a step does.

    ``apply`` folds rows into the stored records of their keys (None before the first step); the flag tells
    whether any row is ``LATE``.  ``records`` takes the records to store from its result, ``result`` the rows for the
    output table, given the step's number and the output folders of earlier steps.
    """

    key: tuple[str, ...]
    apply: Callable[[DataFrame, DataFrame | None, bool], DataFrame]
    records: Callable[[DataFrame], DataFrame]
    result: Callable[[DataFrame, int, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Steps:
    """The steps of one streaming job with its output table and checkpoint folder.

    ``feeds`` are the streams that the frontier waits for; without any, every micro-batch is applied at once.
    ``initial`` gives the records to start from; once a step is done, it is not asked again.
    """

    spark: SparkSession
    out_dir: str
    checkpoint: str
    fold: Fold
    feeds: tuple[str, ...] = tuple(f.name for f in FEEDS)
    initial: Callable[[], DataFrame] | None = None

    def start(self, updates: DataFrame, trigger: Mapping) -> StreamingQuery:
        """Run a step for every micro-batch of ``updates``.

        With feeds to wait for, these have ``seq``, ``feed`` and ``valid``: rows that are not valid only move the frontier.
        """
        # Odd numbers are for ``close``.
        writer = updates.writeStream.foreachBatch(lambda df, batch_id: self.run(df, 2 * batch_id))
        return writer.option("checkpointLocation", f"{self.checkpoint}/stream").trigger(**trigger).start()

    def close(self) -> None:
        """Apply all updates that wait, when no feed will bring earlier ones.

        The stream must have stopped; it can be started again afterwards.
        """
        done = self._done()
        if done and self.feeds and not self._read("waiting", list(done.values())[-1:]).isEmpty():
            self.run(None, max(done) + 1)

    def run(self, batch: DataFrame | None, number: int) -> None:
        """Apply one micro-batch, or without one all waiting updates."""
        done = self._done()
        if number in done:
            return
        closing = f"{self.checkpoint}/closing/"
        if batch is None:
            self.spark.range(1).write.mode("ignore").parquet(f"{closing}{number}")
        elif number - 1 not in done and path_exists(self.spark, f"{closing}{number - 1}"):
            self.run(None, number - 1)  # it was broken off
            done = self._done()
        earlier, tag = list(done.values()), f"{number:015d}-{uuid.uuid4().hex[:8]}"
        ready, late = self._ready(batch, earlier, tag) if self.feeds else (batch.withColumn(LATE, F.lit(False)), False)
        stored = self._records(earlier)
        if stored is not None:
            stored = stored.drop(STEP).join(ready.select(*self.fold.key).distinct(), list(self.fold.key), "left_semi")
        rows = self.fold.apply(ready, stored, late).persist()
        try:
            if self.feeds:
                rows.select("seq").write.parquet(self._folder("applied", tag))
            self._store(self.fold.records(rows).withColumn(STEP, F.lit(number).cast("long")), earlier, tag)
            result = self.fold.result(rows, number, [f"{self.out_dir}/{CHANGES}={t}" for t in earlier])
            result.write.parquet(f"{self.out_dir}/{CHANGES}={tag}")
        finally:
            rows.unpersist()

    def records(self) -> DataFrame:
        """The stored record of every key after the last step."""
        return self._records(list(self._done().values())).drop(STEP)

    def _done(self) -> dict[int, str]:
        """Number and folder name of every finished step, in order."""
        return {n: path.rsplit("=", 1)[1] for n, path in committed(self.spark, self.out_dir, CHANGES)}

    def _folder(self, part: str, tag: str) -> str:
        return f"{self.checkpoint}/{part}/{tag}"

    def _read(self, part: str, tags: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(*[self._folder(part, t) for t in tags])

    def _ready(self, batch: DataFrame | None, earlier: list[str], tag: str) -> tuple[DataFrame, bool]:
        """The updates up to the new frontier, and whether any of them is late; the others are written to wait."""
        last = earlier[-1:]
        newest, before = {}, None
        if last:
            for feed, seq, before in self._read("newest", last).collect():
                newest[feed] = seq
        rows, late = None, False
        if batch is not None:
            behind = F.coalesce(F.col("seq") <= F.lit(before).cast("long"), F.lit(False))
            first_late = F.min(F.when(behind & F.col("valid"), F.col("seq")))
            seen = batch.groupBy("feed").agg(F.max("seq"), first_late).collect()
            newest |= {feed: max(seq, newest.get(feed, seq)) for feed, seq, _ in seen}
            rows = batch.where("valid").drop("valid").withColumn(LATE, behind)
            if firsts := [first for _, _, first in seen if first is not None]:
                late = True
                applied = self._read("applied", earlier).where(F.col("seq") >= min(firsts))
                rows = rows.where(~F.col(LATE)).unionByName(rows.where(LATE).join(applied, "seq", "left_anti"))
        if last:
            waiting = self._read("waiting", last)
            rows = waiting if rows is None else rows.unionByName(waiting)
        frontier = before
        if batch is None:
            frontier = max(newest.values())
        elif all(f in newest for f in self.feeds):
            frontier = max(min(newest[f] for f in self.feeds), before if before is not None else -(1 << 62))
        reached = F.coalesce(F.col("seq") <= F.lit(frontier).cast("long"), F.lit(False))
        rows.where(~reached).write.parquet(self._folder("waiting", tag))
        known = self.spark.createDataFrame([(f, s, frontier) for f, s in newest.items()], "feed string, seq long, frontier long")
        known.coalesce(1).write.parquet(self._folder("newest", tag))
        return rows.where(reached), late

    def _records(self, tags: list[str]) -> DataFrame | None:
        """The stored records after the steps ``tags``, None if there are none."""
        if not tags:
            return self.initial().withColumn(STEP, F.lit(-1).cast("long")) if self.initial else None
        paths = self._record_folders(tags)
        rows = self.spark.read.parquet(*paths)
        if len(paths) == 1:
            return rows
        return rows.groupBy(*self.fold.key).agg(F.max_by(F.struct(*rows.columns), STEP).alias("r")).select("r.*")

    def _record_folders(self, tags: list[str]) -> list[str]:
        """The newest folder with all records, and those with changes since."""
        paths = []
        for tag in reversed(tags):
            if path_exists(self.spark, self._folder("all", tag)):
                return [self._folder("all", tag), *paths]
            paths.append(self._folder("changed", tag))
        return paths

    def _store(self, changed: DataFrame, earlier: list[str], tag: str) -> None:
        """Write the changed records, or all of them once earlier changes outweigh the rest."""
        if earlier:
            first, *others = self._record_folders(earlier)
            sizes = [folder_size(self.spark, p) for p in (first, *others)]
            if sum(sizes[1:]) <= sizes[0] and len(others) < MOST_CHANGES:
                changed.write.parquet(self._folder("changed", tag))
                return
        stored = self._records(earlier)
        if stored is not None:
            changed = stored.join(changed.select(*self.fold.key), list(self.fold.key), "left_anti").unionByName(changed)
        changed.write.parquet(self._folder("all", tag))

"""Results written to the shared work folder, so that later steps survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyfold.config import work_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def persisted(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame once under the checkpoint folder and read it back from there.

    The written rows replace the plan behind them, so its shuffle files go as soon as they are there.
    """
    path, conf = work_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)

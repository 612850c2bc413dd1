"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    return sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, set up from the session's settings.

    On a cluster it must be configured (a folder every executor can reach).  In
    local mode, where every task runs on this machine, a fresh local folder is
    used if none is set.
    """
    sc = spark.sparkContext
    current = checkpoint_dir(spark)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyfold-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder for the outputs of one run of a job."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "keyfold", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``keyfold`` importable in local-mode Python workers (once per application).

    Jobs with pandas UDFs or stateful pandas functions pickle references to
    this package.  On a cluster the package is installed on the executors (or
    passed with ``--py-files``); in local mode, where workers may start in
    another directory, a zip of it is added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    import shutil

    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="keyfold-pyfiles-")
    archive = shutil.make_archive(os.path.join(folder, "keyfold"), "zip", os.path.dirname(pkg), "keyfold")
    sc.addPyFile(archive)
    _SHIPPED.add(app)

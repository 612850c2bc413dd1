import os
import tempfile

from keyfold.__main__ import main
from keyfold.plans import state
from tests.conftest import data_dir, spark_rows


def test_runner_writes_the_snapshot(spark):
    out = tempfile.mkdtemp(prefix="keyfold-runner-")
    assert main(["snapshot", data_dir("odd"), out]) == 0
    from keyfold.sinks import read_table

    got = read_table(spark, os.path.join(out, "snapshot"))
    assert spark_rows(got) == spark_rows(state.snapshot_state(spark, data_dir("odd")))


def test_runner_rejects_unknown_jobs():
    assert main(["nope", "a", "b"]) == 2

"""Run one job over a folder of tables and write its outputs.

    python -m keyfold reconcile /data/tables /out
    python -m keyfold merge /data/tables /out/snapshot_table

Jobs: reconcile, reconcile_main_present, resume, snapshot, merge, split,
expiry, history, encode, wire_decode, wire_reconcile, redrive, corrections,
scores.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from keyfold import sinks

RUNNERS = {
    "reconcile": lambda s, d, o: sinks.run_reconcile(s, d, o, "strict"),
    "reconcile_main_present": lambda s, d, o: sinks.run_reconcile(s, d, o, "main_present"),
    "resume": sinks.run_resume,
    "snapshot": sinks.run_snapshot,
    "merge": sinks.run_merge,
    "split": sinks.run_split,
    "expiry": sinks.run_expiry,
    "history": sinks.run_history,
    "encode": sinks.run_encode,
    "wire_decode": sinks.run_wire_decode,
    "wire_reconcile": sinks.run_wire_reconcile,
    "redrive": sinks.run_redrive,
    "corrections": sinks.run_corrections,
    "scores": sinks.run_scores,
}


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in RUNNERS:
        print(__doc__)
        return 2
    spark = SparkSession.builder.appName(f"keyfold-{argv[0]}").getOrCreate()
    RUNNERS[argv[0]](spark, argv[1], argv[2])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))

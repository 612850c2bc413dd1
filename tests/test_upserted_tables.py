import os
import tempfile

from keyfold.streaming.tables import committed, new_folder, read_upserted, upsert_by_id
from tests.conftest import spark_rows


def test_upserts_survive_a_crash_and_a_second_run(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="keyfold-upsert-"), "t")
    schema = "data_id string, last_seq long, v string"
    want = {}
    for number in range(8):
        rows = [("x", 1, f"x{number}"), (f"id{number % 3}", number, f"v{number}"), ("old", -number, f"o{number}")]
        for r in rows:
            if r[0] not in want or r[1] >= want[r[0]][1]:
                want[r[0]] = r
        # A write without a success marker, as a crash leaves it, is not read.
        os.makedirs(new_folder(table, "changes", number))
        for _ in range(2):
            upsert_by_id(spark.createDataFrame(rows, schema), table, "last_seq", number)
            assert spark_rows(read_upserted(spark, table, "last_seq")) == sorted(want.values(), key=repr)
    assert committed(spark, table, "base")

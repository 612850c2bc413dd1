from keyfold.config import checkpoint_dir, ensure_checkpoint_dir, work_dir


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    base = ensure_checkpoint_dir(spark)
    assert base and checkpoint_dir(spark) == base
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a.startswith(base) and b.startswith(base) and a != b

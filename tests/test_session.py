"""Jobs find their shared folder in the session and take a fresh run folder each time."""

from ledgerloom.session import new_run_dir, shared_dir


def test_run_folders_are_fresh_and_inside_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(f"{root}/ledgerloom/job/run-") and b.startswith(f"{root}/ledgerloom/job/run-")


def test_setting_wins_over_the_context_folder(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")

"""The shared working folder comes from the session's checkpoint setting."""

from cardlens import session
from cardlens.session import job_path, source_slug, work_root


def test_work_root_follows_the_session(spark):
    root = work_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured.rstrip("/") == root
    assert spark.sparkContext.getCheckpointDir() is not None


def test_job_paths_are_stable_and_distinct(spark):
    a = job_path(spark, "/feeds/a", "model", "fact")
    assert a == job_path(spark, "/feeds/a", "model", "fact")
    assert a != job_path(spark, "/other/a", "model", "fact")
    assert source_slug("/feeds/a/").startswith("a-")


def test_small_parts_are_read_inside_the_context_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "SPLIT_BYTES", 1000)
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    with session.reading_small_parts(spark):
        assert spark.conf.get(name) == "1000"
        monkeypatch.setattr(session, "SPLIT_BYTES", 2000)
        with session.reading_small_parts(spark):
            assert spark.conf.get(name) == "1000"
    assert spark.conf.get(name) == before

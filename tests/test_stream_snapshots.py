"""Snapshots of a stream's totals give the same values as the whole log."""

from cardlens.streaming.sources import latest_by_key, upsert_log_writer


def test_snapshots_follow_many_batches_and_a_replay(spark, tmp_path):
    path, schema = str(tmp_path / "totals"), "key string, total bigint"
    empty = spark.createDataFrame([], schema)
    write = upsert_log_writer(path)

    def current():
        return dict(map(tuple, latest_by_key(spark, path, ["key"], ["total"], empty.schema, batches_per_snapshot=3).collect()))
    assert current() == {}
    expected = {}
    for batch in range(8):
        changed = {f"k{batch % 3}": batch, "every": 10 * batch}
        write(spark.createDataFrame(list(changed.items()), schema), batch)
        if batch == 4:  # the batch is replayed after a failure
            write(spark.createDataFrame(list(changed.items()), schema), batch)
        expected |= changed
        assert current() == expected
    assert sorted(p.name for p in (tmp_path / "totals_snapshots").iterdir()) == ["upto=2", "upto=5"]
    write(empty, 8)
    assert current() == expected

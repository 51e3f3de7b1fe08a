"""Delivered-form feed readers and flat exports."""

import os

import pytest
from pyspark.sql import functions as F

from cardlens.operators.staging import stage_transactions
from cardlens.schemas import RAW_TRANSACTIONS
from cardlens.sources.exports import export_label_flags, export_mcc_lookup
from cardlens.sources.json_feeds import json_string, read_label_object, read_mcc_object
from cardlens.sources.raw import (SchemaMismatch, read_csv_feed, read_parquet_feed,
                                  write_csv_feed)
from tests.fixtures import TXNS


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


# Made-up label objects for the tests, including odd values (NULL, 'yes',
# 'Unknown') and a repeated key.
LABELS_FLAT = '{"target": {"11": "Yes", "12": "No", "13": null, "11": "Yes", "14": "yes", "15": "Unknown"}}'
LABELS_PRETTY = """{
  "target": {
    "11": "Yes",
    "12" : "No",
    "13":null,
    "11": "Yes",
    "14": "yes",
    "15": "Unknown"
  }
}
"""


def test_label_object_single_line_and_pretty_agree(spark, scratch_dir):
    flat = read_label_object(spark, _write(os.path.join(scratch_dir, "flat.json"), LABELS_FLAT))
    pretty = read_label_object(spark, _write(os.path.join(scratch_dir, "pretty.json"),
                                             LABELS_PRETTY))
    expected = [(11, 1), (11, 1), (12, 0), (13, 0), (14, 0), (15, 0)]
    assert sorted(tuple(r) for r in flat.collect()) == expected
    assert sorted(tuple(r) for r in pretty.collect()) == expected


def test_label_object_read_in_parallel_pieces(spark, scratch_dir):
    members = ",".join(f'"{i}": "{"Yes" if i % 7 == 0 else "No"}"' for i in range(20000))
    path = _write(os.path.join(scratch_dir, "big.json"), '{"target": {' + members + "}}")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_label_object(spark, path)
        assert got.rdd.getNumPartitions() > 1
        counts = got.agg(F.count("*"), F.sum("is_fraud"), F.count_distinct("transaction_id"))
        assert tuple(counts.collect()[0]) == (20000, len(range(0, 20000, 7)), 20000)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_mcc_object_decodes_text_and_last_key_wins(spark, scratch_dir):
    # Made-up lookup with escapes, a comma, trailing spaces and a repeated key.
    text = ('{"5812": "Restaurants, \\"fine\\" dining", "3722": "Caf\\u00e9 \\\\ bar  ",\n'
            ' "5812": "Eating places, restaurants"}')
    got = dict(tuple(r) for r in read_mcc_object(
        spark, _write(os.path.join(scratch_dir, "mcc.json"), text)).collect())
    assert got == {5812: "Eating places, restaurants", 3722: "Café \\ bar  "}


def test_json_string_escapes(spark):
    df = spark.createDataFrame([('say "hi", \\ ok',), (None,)], "s string")
    assert [r[0] for r in df.select(json_string(F.col("s"))).collect()] == [
        '"say \\"hi\\", \\\\ ok"', "null"]


def _raw_transactions(spark, extra=()):
    rows = list(TXNS) + list(extra)
    return spark.createDataFrame(rows, RAW_TRANSACTIONS)


def test_csv_round_trip_keeps_text_exact(spark, scratch_dir):
    import datetime as dt
    # Made-up rows with deliberately awkward text: quotes, a comma, a line
    # break, leading / trailing / double spaces, an empty string and accents.
    odd = [(201, dt.datetime(2019, 1, 2, 3, 4, 5), 1, 10, "$1.00", "Chip Transaction", 5,
            ' Quote "City",\nLine  ', "", None, 5411, "Wrong PIN,Insufficient Funds"),
           (202, dt.datetime(2019, 1, 2, 3, 4), 1, 10, "$2.00", "Chip Transaction", 5,
            "Zürich  ", None, None, 5411, None)]
    raw = _raw_transactions(spark, odd)
    path = os.path.join(scratch_dir, "txns_csv")
    write_csv_feed(raw, path)
    back = read_csv_feed(spark, path, RAW_TRANSACTIONS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)
    staged = stage_transactions(back).where("transaction_id = 201").collect()[0]
    assert staged.error_category == "Wrong PIN,Insufficient Funds"


def test_one_large_csv_file_is_read_by_several_tasks(spark, scratch_dir):
    plain = _raw_transactions(spark).crossJoin(spark.range(300)).drop("id").withColumn("id", F.monotonically_increasing_id())
    plain = plain.select(*RAW_TRANSACTIONS.fieldNames()).coalesce(1)
    # Made up: one city holds a line break or a carriage return, so the lines no longer part the rows.
    odd = {name: plain.withColumn("merchant_city", F.when(F.col("id") == 5, text).otherwise(F.col("merchant_city")))
           for name, text in (("break", "New\nYork"), ("return", "New\rYork"))}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        for name, raw in {"plain": plain, **odd}.items():
            path = os.path.join(scratch_dir, name)
            write_csv_feed(raw, path)
            back = read_csv_feed(spark, path, RAW_TRANSACTIONS)
            assert (back.rdd.getNumPartitions() > 1) == (name == "plain")
            assert back.exceptAll(raw).isEmpty() and back.count() == raw.count() == 300 * len(TXNS)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_files_hold_a_bounded_number_of_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "parts")
    write_csv_feed(_raw_transactions(spark).coalesce(1), path, rows_per_file=2)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 3
    assert read_csv_feed(spark, path, RAW_TRANSACTIONS).count() == len(TXNS)


def test_csv_header_is_bound_by_name(spark, scratch_dir):
    raw = _raw_transactions(spark)
    path = os.path.join(scratch_dir, "reordered")
    write_csv_feed(raw.select(*reversed(raw.columns)), path)
    back = read_csv_feed(spark, path, RAW_TRANSACTIONS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)
    missing = os.path.join(scratch_dir, "missing")
    write_csv_feed(raw.drop("mcc"), missing)
    with pytest.raises(SchemaMismatch, match="mcc"):
        read_csv_feed(spark, missing, RAW_TRANSACTIONS)


def test_csv_unreadable_values_fail(spark, scratch_dir):
    raw = _raw_transactions(spark).withColumn("amount", F.lit("$1,200"))
    path = os.path.join(scratch_dir, "bad_money")
    write_csv_feed(raw, path)
    with pytest.raises(Exception, match="unreadable money"):
        stage_transactions(read_csv_feed(spark, path, RAW_TRANSACTIONS)).collect()
    bad_id = os.path.join(scratch_dir, "bad_id")
    write_csv_feed(_raw_transactions(spark).withColumn("id", F.lit("abc")), bad_id)
    with pytest.raises(Exception):
        read_csv_feed(spark, bad_id, RAW_TRANSACTIONS).collect()


def test_parquet_feed_schema_is_checked(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t.parquet")
    _raw_transactions(spark).withColumn("id", F.col("id").cast("string")).write.parquet(path)
    with pytest.raises(SchemaMismatch, match="column id is string"):
        read_parquet_feed(spark, path, RAW_TRANSACTIONS)


def test_flat_exports_round_trip(spark, scratch_dir):
    flags = spark.createDataFrame([(1, 1), (1, 1), (2, 0)], "transaction_id long, is_fraud int")
    out = export_label_flags(spark, flags, os.path.join(scratch_dir, "labels_csv"))
    assert sorted(map(tuple, out.collect())) == [(1, 1), (1, 1), (2, 0)]
    again = export_label_flags(spark, flags.limit(1), os.path.join(scratch_dir, "labels_csv"))
    assert again.count() == 1
    mcc = spark.createDataFrame([(10000, 'a, "b"'), (999, "c\nd"), (5812, "e")],
                                "mcc_code long, mcc_description string")
    path = os.path.join(scratch_dir, "mcc_csv")
    back = export_mcc_lookup(spark, mcc, path)
    assert sorted(map(tuple, back.collect())) == [("10000", 'a, "b"'), ("5812", "e"), ("999", "c\nd")]
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in files)
    keys = [line.split(",")[0] for line in text.splitlines() if line[:1].isdigit()]
    assert keys == sorted(keys)

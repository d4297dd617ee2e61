"""Merges and appends read and move each row only as often as they must."""

from __future__ import annotations

from revsift.operators.upsert import merge_latest
from revsift.plans import ingest


def test_merge_keeps_the_later_row_and_moves_each_side_once(spark, capsys):
    stored = spark.createDataFrame([("a", 5, "stored"), ("b", 1, "stored"), ("c", 1, "stored")], "k STRING, seq BIGINT, text STRING")
    batch = spark.createDataFrame([("a", 2, "batch"), ("b", 2, "old"), ("b", 3, "batch"), ("d", 4, "batch")], stored.schema)
    merged = merge_latest(stored, batch, "k", "seq", ("k", "seq", "text"))
    assert sorted(map(tuple, merged.collect())) == [
        ("a", 5, "stored"), ("b", 3, "batch"), ("c", 1, "stored"), ("d", 4, "batch")]
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        merge_latest(stored, batch, "k", "seq", ("k", "seq", "text")).explain()
    finally:
        spark.conf.set(threshold, before)
    # Each side moves once in full and once as keys.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 4


def test_an_append_reads_only_its_own_batch(spark, tmp_path, monkeypatch):
    rows = spark.range(300).selectExpr("id AS ingest_seq", "id % 3 AS batch_id", "concat('text ', id) AS text")
    rows.coalesce(1).write.parquet(f"{tmp_path}/raw_reviews.parquet")
    read, append = [], ingest.append_csv

    def recorded(df, path, columns):
        read.append(set(df.inputFiles()))
        append(df, path, columns)

    monkeypatch.setattr(ingest, "append_csv", recorded)
    out = ingest.csv_append(spark, str(tmp_path))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, rows.collect()))
    assert len(read) == 3 and len(set.union(*read)) == sum(map(len, read))

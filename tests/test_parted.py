"""Tables in parts: what a change rewrites, and what readers see."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cadenza.operators import ingest
from cadenza.sources import tables
from cadenza.sources.decode import decode_qualifying, decoded_rows
from cadenza.sources.parted import change_parted, create_parted, read_parted


def test_a_delivery_of_one_track_leaves_other_parts_in_place(spark, sf001, tmp_path):
    songs, table = tables.songs(spark, sf001), str(tmp_path / "table")
    create_parted(songs, table, "track_id", parts=8)
    assert read_parted(spark, table).exceptAll(songs).count() == 0 and read_parted(spark, table).count() == songs.count()
    before = set(read_parted(spark, table).inputFiles())
    files = tables.track_files(spark, sf001)
    path = decoded_rows(decode_qualifying(files)).join(songs, "track_id", "left_semi").first()["source_path"]
    ingest.upsert_into(table, files.where(F.col("path") == path), str(tmp_path / "quarantine"), datetime(2027, 1, 1, tzinfo=timezone.utc))
    after = set(read_parted(spark, table).inputFiles())
    assert len(before & after) == len(before) - 1 and len(after - before) == 1
    assert read_parted(spark, table).where(F.col("source_path") == path).count() == 1


def test_a_stopped_change_stays_unseen(spark, tmp_path):
    table, rows = str(tmp_path / "table"), spark.range(100)
    create_parted(rows, table, "id", parts=4)
    with pytest.raises(Exception, match="stopped"):
        change_parted(table, spark.range(5), "id", lambda old: old.select(F.when(F.col("id") >= 0, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id")))
    assert read_parted(spark, table).count() == 100
    change_parted(table, spark.range(200), "id", lambda old: old.where("id > 90"))
    assert {r.id for r in read_parted(spark, table).collect()} == set(range(91, 100))
    change_parted(table, spark.range(200), "id", lambda old: old.limit(0))
    assert read_parted(spark, table).count() == 0


def test_no_rows(spark, tmp_path):
    create_parted(spark.range(0), str(tmp_path / "t"), "id")
    change_parted(str(tmp_path / "t"), spark.range(1), "id", lambda old: old.unionAll(spark.range(1)))
    assert read_parted(spark, str(tmp_path / "t")).count() == 1

"""Streams resume from their checkpoint and end equal to the batch reports."""

import shutil

import pyarrow.parquet as pq
import pytest

from cadenza.operators import cooccurrence
from cadenza.plans import catalogue_reports as reports
from cadenza.schema import CATALOGUE_SCHEMA, TRACK_FILES_SCHEMA
from cadenza.sources import decode, tables
from cadenza.streaming import catalogue_streams as cs
from cadenza.streaming import ingest_stream
from cadenza.streaming.sinks import stream_table
from tests.compare import assert_same, rows_of


def _split(src: str, dst, parts: int):
    """Write a table as several files, rows shuffled so late rows land in early files."""
    table = pq.read_table(src)
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    table = table.take(order)
    dst.mkdir()
    size = (n + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = dst / f"part-{i}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _two_phase(spark, src, tmp_path, schema, run):
    """Stream the first half of the files, then the rest, from one checkpoint."""
    files = _split(src, tmp_path / "all", 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    for p in files[:2]:
        shutil.copy(p, landing / p.name)
    stream = lambda: stream_table(spark, str(landing), schema, max_files_per_trigger=1)
    run(stream(), str(tmp_path / "work"), str(tmp_path / "checkpoint"))
    for p in files[2:]:
        shutil.copy(p, landing / p.name)
    run(stream(), str(tmp_path / "work"), str(tmp_path / "checkpoint"))
    # A third run with nothing new must change nothing.
    run(stream(), str(tmp_path / "work"), str(tmp_path / "checkpoint"))
    return str(tmp_path / "work")


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_yearly_counts_resume(spark, folder, tmp_path):
    work = _two_phase(spark, f"{folder}/songs.parquet", tmp_path, CATALOGUE_SCHEMA,
                      lambda s, w, c: cs.maintain_yearly_counts(s, f"{w}/out", c))
    got = cs.current_by_year(spark, f"{work}/out")
    assert_same(*rows_of(got), *rows_of(reports.yearly_counts(spark, folder)))


def test_yearly_means_resume(spark, folder, tmp_path):
    work = _two_phase(spark, f"{folder}/songs.parquet", tmp_path, CATALOGUE_SCHEMA,
                      lambda s, w, c: cs.maintain_yearly_means(s, f"{w}/out", c))
    got = cs.current_by_year(spark, f"{work}/out")
    assert_same(*rows_of(got), *rows_of(reports.yearly_means(spark, folder)))


def test_duration_five_numbers_resume(spark, folder, tmp_path):
    work = _two_phase(spark, f"{folder}/songs.parquet", tmp_path, CATALOGUE_SCHEMA,
                      cs.maintain_duration_five_numbers)
    from cadenza.streaming.sinks import latest_per_key, read_batches
    got = latest_per_key(read_batches(spark, f"{work}/summary"), ["year"])
    assert_same(*rows_of(got), *rows_of(reports.duration_five_numbers(spark, folder)))


def test_pair_counts_resume(spark, folder, tmp_path):
    work = _two_phase(spark, f"{folder}/songs.parquet", tmp_path, CATALOGUE_SCHEMA,
                      cs.maintain_pair_counts)
    got = cs.current_pair_counts(spark, work)
    assert_same(*rows_of(got), *rows_of(reports.term_pair_counts(spark, folder)))
    top = cooccurrence.top_pairs(cooccurrence.pair_shares(got), 50)
    assert_same(*rows_of(top), *rows_of(reports.top_pairs_from_songs(tables.songs(spark, folder))))


def test_ingest_stream_resume(spark, folder, tmp_path):
    work = _two_phase(spark, f"{folder}/track_files.parquet", tmp_path, TRACK_FILES_SCHEMA,
                      lambda s, w, c: ingest_stream.ingest_files(s, w, c))
    got = ingest_stream.stream_catalogue(spark, work)
    want = decode.decoded_rows(decode.decode_qualifying(tables.track_files(spark, folder)))
    assert_same(*rows_of(got.select(*sorted(got.columns))),
                *rows_of(want.select(*sorted(got.columns))))
    quarantined = spark.read.parquet(f"{work}/quarantine").drop("batch")
    want_q = decode.quarantine_rows(decode.decode_qualifying(tables.track_files(spark, folder)))
    assert_same(*rows_of(quarantined), *rows_of(want_q))

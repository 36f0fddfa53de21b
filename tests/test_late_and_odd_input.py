"""Old files in streams, odd numbers and texts, and evenly spread pairs; all input is made up here."""

import csv
import io
import os
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cadenza.operators.cooccurrence import approx_top_pairs
from cadenza.operators.stats import five_number_summary
from cadenza.sources.decode import decode_track_files
from cadenza.sources.files import stream_corpus
from cadenza.sources.writers import write_excel_csv
from cadenza.streaming.catalogue_streams import maintain_duration_five_numbers
from cadenza.streaming.sinks import read_batches
from tests.test_decode import _file


def test_stream_takes_files_that_arrive_late(spark, tmp_path):
    root, out = tmp_path / "corpus", str(tmp_path / "out")
    root.mkdir()

    def run():
        (stream_corpus(spark, str(root)).select("path").writeStream.format("parquet")
         .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start(out).awaitTermination())
        return {Path(r.path).name for r in spark.read.parquet(out).collect()}

    (root / "new.h5").write_text("{}")
    assert run() == {"new.h5"}
    (root / "late.h5").write_text("{}")
    month_ago = time.time() - 30 * 86400
    os.utime(root / "late.h5", (month_ago, month_ago))
    assert run() == {"new.h5", "late.h5"}


def test_quartiles_between_infinities(spark):
    inf = float("inf")
    rows = [(2001, v) for v in (1.0, inf, inf, inf)] + [(2002, v) for v in (-inf, -inf, 3.0, 4.0)]
    got = {r.year: [v for k, v in r.asDict().items() if k != "year"] for r in
           five_number_summary(spark.createDataFrame(rows, "year int, duration double")).collect()}
    assert all(v == v for own in got.values() for v in own)


def test_only_one_whole_object_decodes(spark):
    good = _file()
    cases = {"ok": good, "spaced": f" {good}\n", "junk": good + " junk }", "two": good + good, "listed": good + "," + good, "whole": _file(year=1999.0), "part": _file(year=1999.5)}
    rows = [(k, v.encode(), len(v)) for k, v in cases.items()]
    files = spark.createDataFrame(rows, "path string, content binary, length long").withColumn("modification_time", F.current_timestamp())
    got = {r.source_path: (r.reason, r.year) for r in decode_track_files(files).collect()}
    assert {k for k, (reason, _) in got.items() if reason == "not_json"} == {"junk", "two", "listed"}
    assert got["ok"] == got["spaced"] == (None, 2001) and got["whole"] == (None, 1999) and got["part"] == (None, None)


def test_evenly_spread_pairs_still_give_all_rows(spark):
    pairs = spark.range(40_000).select(F.concat(F.lit("a"), "id").alias("term_a"), F.lit("b").alias("term_b"))
    rows = approx_top_pairs(pairs, 50, 1000).collect()
    assert len({r.term_a for r in rows}) == 50 and all(0 <= r.n_est <= 1 for r in rows)


def test_csv_equals_the_usual_writer(spark, tmp_path):
    rows = [(1, "#x", 'say "hi"'), (2, "a,b", " padded "), (3, "two\nlines", "é"), (4, "", None), (5, "\r", "plain")]
    write_excel_csv(spark.createDataFrame(rows, "rank int, a string, b string"), ["a", "b"], str(tmp_path / "csv"), order_by="rank")
    want = io.StringIO(newline="")
    csv.writer(want).writerows(r[1:] for r in rows)
    assert b"".join(p.read_bytes() for p in sorted((tmp_path / "csv").glob("part-*"))).decode() == want.getvalue()


@pytest.mark.parametrize("first", [[(0, 5.0)], [(0, 5.0), (2001, 7.0)]])
def test_streamed_quartiles_start_without_known_years(spark, tmp_path, first):
    source, schema = tmp_path / "songs", "year int, duration double"
    for k, rows in enumerate([first, [(2001, 9.0)]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(source))
        stream = spark.readStream.schema(schema).parquet(str(source))
        maintain_duration_five_numbers(stream, str(tmp_path / "work"), str(tmp_path / "checkpoint"))
    last = read_batches(spark, str(tmp_path / "work/summary")).orderBy(F.desc("batch")).first()
    assert last.year == 2001

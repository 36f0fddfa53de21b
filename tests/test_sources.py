"""Reading a real folder tree of track files with Spark's binaryFile source."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadenza.plans import corpus_jobs as jobs
from cadenza.sources import decode, tables
from cadenza.sources.files import list_corpus, stream_corpus
from cadenza.streaming import ingest_stream
from tests.compare import assert_same, rows_of


@pytest.fixture(scope="module")
def corpus_tree(tmp_path_factory):
    """The smallest listing table written out as files under a fresh folder."""
    root = tmp_path_factory.mktemp("corpus")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for f in pq.read_table(f"{folder}/track_files.parquet").to_pylist():
        target = root / f["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(f["content"])
    return str(root), folder


def _relative(col, root):
    return F.regexp_replace(col, "^file:" + root.rstrip("/") + "/", "")


def test_folder_ingest_equals_table_ingest(spark, corpus_tree):
    root, folder = corpus_tree
    files = list_corpus(spark, root)
    from_tree = decode.decoded_rows(decode.decode_qualifying(files)).withColumn(
        "source_path", _relative(F.col("source_path"), root)).drop("source_modified")
    from_table = decode.decoded_rows(decode.decode_qualifying(tables.track_files(spark, folder))) \
        .drop("source_modified")
    assert_same(*rows_of(from_tree), *rows_of(from_table))


def test_folder_listing_skips_hidden_and_other_suffixes(spark, corpus_tree):
    root, folder = corpus_tree
    names = [r[0].rsplit("/", 1)[-1] for r in list_corpus(spark, root).select("path").collect()]
    assert names and all(n.lower().endswith(".h5") and not n.startswith(("_", ".")) for n in names)


def test_command_line_job(corpus_tree, tmp_path):
    root, _ = corpus_tree
    out = str(tmp_path / "out")
    assert jobs.main(["duration_summary", root, out]) == 0
    lines = []
    for dirpath, _, fs in os.walk(os.path.join(out, "duration")):
        for f in fs:
            if f.startswith("part-"):
                lines += open(os.path.join(dirpath, f)).read().splitlines()
    assert lines and all(len(line.split(",")) == 6 for line in lines)


def test_streaming_folder_ingest(spark, corpus_tree, tmp_path):
    root, folder = corpus_tree
    ingest_stream.ingest_files(stream_corpus(spark, root, max_files_per_trigger=200),
                               str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    got = ingest_stream.stream_catalogue(spark, str(tmp_path / "out")).withColumn(
        "source_path", _relative(F.col("source_path"), root)).drop("source_modified")
    want = decode.decoded_rows(decode.decode_qualifying(tables.track_files(spark, folder))) \
        .drop("source_modified")
    assert_same(*rows_of(got.select(*want.columns)), *rows_of(want))


def test_incremental_command_line_runs_are_idempotent(spark, corpus_tree, tmp_path):
    root, folder = corpus_tree
    out = str(tmp_path / "inc")
    assert jobs.main(["incremental", root, out]) == 0
    first = spark.read.parquet(f"{out}/catalogue").count()
    assert jobs.main(["incremental", root, out]) == 0
    rows = jobs.incremental_job(list_corpus(spark, root), out)
    paths = [r["source_path"] for r in rows.collect()]
    want = decode.decoded_rows(decode.decode_qualifying(tables.track_files(spark, folder))).count()
    assert first == want and len(paths) == len(set(paths)) == want


def test_stream_command_line_resumes(spark, corpus_tree, tmp_path):
    root, folder = corpus_tree
    out = str(tmp_path / "stream")
    assert jobs.main(["stream", root, out]) == 0
    assert jobs.main(["stream", root, out]) == 0
    got = ingest_stream.stream_catalogue(spark, f"{out}/out").count()
    want = decode.decoded_rows(decode.decode_qualifying(tables.track_files(spark, folder))).count()
    assert got == want

"""Packed track files: nothing is lost, nothing is changed, and packs are neither too large nor too many."""

import glob
import hashlib
import random

import pyarrow.parquet as pq
import pytest

from cadenza.plans import corpus_jobs as jobs
from cadenza.sources import packs


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_packed_corpus(spark, request, name):
    folder = request.getfixturevalue(name)
    files = {r["path"]: r for r in pq.read_table(f"{folder}/track_files.parquet").to_pylist()
             if (n := r["path"].rsplit("/", 1)[-1]).lower().endswith(".h5") and n[0] not in "_."}
    rows = jobs.packed_corpus(spark, folder).collect()
    assert {(r.path, r.length, r.sha256) for r in rows} == {(p, len(r["content"]), hashlib.sha256(r["content"]).hexdigest()) for p, r in files.items()}
    assert len(rows) == len(files) and {r.pack for r in rows} == {0}


def test_sizes_of_packs(spark):
    rng = random.Random(5)
    for size, most in ((100, 30), (100, 140), (7, 9), (100, 0)):
        lengths = {f"f{i}": rng.choice([0, 1, size // 2, size // 2 + 1, size, rng.randint(0, most)]) if most else 0 for i in range(3_000)}
        rows = packs.pack_numbers(spark.createDataFrame(list(lengths.items()), "path string, length long"), size).collect()
        held = {}
        for r in rows:
            held.setdefault(r.pack, []).append(lengths[r.path])
        assert sorted(r.path for r in rows) == sorted(lengths)
        assert all(sum(own) <= size or len(own) == 1 for own in held.values())
        assert len(held) <= 1 + 2 * sum(lengths.values()) / size


def listing(spark, contents):
    rows = [(p, len(c), bytearray(c)) for p, c in contents.items()]
    return spark.createDataFrame(rows, "path string, length long, content binary").selectExpr("*", "timestamp_seconds(7) AS modification_time")


def test_each_pack_is_one_file(spark, tmp_path):
    contents = {f"d/{i}.H5": bytes([i]) * i for i in range(60)} | {"d/_x.h5": b"1", "d/.h5": b"2", "d/x.txt": b"3"}
    n = packs.write_packs(listing(spark, contents), str(tmp_path), pack_bytes=200)
    index = packs.checked_index(spark, str(tmp_path), n)
    assert n == index.count() == 60
    back = {r.path: bytes(r.content) for r in packs.read_packs(spark, str(tmp_path)).collect()}
    assert back == {p: c for p, c in contents.items() if p.endswith(".H5")}
    assert len(glob.glob(f"{tmp_path}/packs/pack=*/*.parquet")) == index.select("pack").distinct().count() > 8


def test_each_pack_has_its_own_task(spark, tmp_path):
    # Files of over 100 bytes are packs of their own.
    contents = {f"{i}.h5": bytes([i]) * (i * 2) for i in range(70)}
    packs.write_packs(listing(spark, contents), str(tmp_path), pack_bytes=200)
    written = glob.glob(f"{tmp_path}/packs/pack=*/*.parquet")
    tasks = {f.rsplit("/", 1)[-1].split("-")[1] for f in written}
    assert len(tasks) == len(written) > 40


def test_lost_or_changed_files_are_noticed(spark, tmp_path):
    n = packs.write_packs(listing(spark, {"a.h5": b"1", "b.h5": b""}), str(tmp_path / "lost"))
    with pytest.raises(ValueError, match="3 files"):
        packs.checked_index(spark, str(tmp_path / "lost"), n + 1)
    # A pack whose bytes don't match their digest, made up for the test.
    (packs.read_packs(spark, str(tmp_path / "lost")).selectExpr("path", "modification_time", "CAST('x' AS BINARY) AS content", "sha256", "pack")
     .write.partitionBy("pack").parquet(str(tmp_path / "changed/packs")))
    with pytest.raises(ValueError, match="0 of them unchanged"):
        packs.checked_index(spark, str(tmp_path / "changed"), n)


def test_no_files(spark, tmp_path):
    n = packs.write_packs(listing(spark, {"a.txt": b"1"}), str(tmp_path))
    assert n == 0 and packs.checked_index(spark, str(tmp_path), n).count() == 0

"""The corpus jobs against a plain-Python decoding of every track file."""

import csv
import glob
import io
import math
from collections import Counter, defaultdict
from datetime import timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadenza.operators import ingest
from cadenza.plans import corpus_jobs as jobs
from cadenza.schema import TRACK_DETAIL_COLUMNS
from cadenza.sources import tables
from tests import brute_force as bf


def _utc(ts):
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_ingest_rows_match_python_decoder(spark, folder):
    expected = {p: (row, m) for p, m, _, row, reason in bf.decoded_files(folder) if reason is None}
    got = jobs.ingest_track_files(spark, folder).collect()
    assert len(got) == len(expected)
    for r in got:
        row, modified = expected[r["source_path"]]
        for c in bf.SCALARS + ["artist_terms"]:
            assert bf.same_value(r[c], row[c]), (r["source_path"], c, r[c], row[c])
        assert _utc(r["source_modified"]) == _utc(modified)


def test_undecodable_reasons_match_python_decoder(spark, folder):
    expected = {(p, n, reason) for p, _, n, _, reason in bf.decoded_files(folder) if reason}
    got = {(r["path"], r["length"], r["reason"]) for r in jobs.undecodable_files(spark, folder).collect()}
    assert got == expected


def test_field_layout_check(spark, folder):
    import json
    expected = {}
    for f in bf.corpus(folder):
        if not bf.qualifies(f["path"]) or not f["content"]:
            continue
        try:
            obj = json.loads(f["content"].decode("utf-8"))
            fields = {g: obj[g]["songs"]["fields"] for g in ("metadata", "analysis", "musicbrainz")}
        except (ValueError, KeyError, TypeError):
            continue
        if not all(isinstance(v, list) for v in fields.values()):
            continue

        def at(g, i):
            return fields[g][i] if i < len(fields[g]) else None
        expected[f["path"]] = (at("metadata", 9) == "artist_name" and at("metadata", 11) == "genre"
                               and at("metadata", 14) == "release" and at("metadata", 18) == "title"
                               and at("analysis", 3) == "duration" and at("analysis", 30) == "track_id"
                               and at("musicbrainz", 1) == "year")
    got = {r["path"]: r["layout_ok"] for r in jobs.field_layout_check(spark, folder).collect()}
    assert got == expected


def test_delivery_duplicates(spark, folder):
    paths = defaultdict(list)
    for p, _, _, row, reason in bf.decoded_files(folder):
        if reason is None:
            paths[row["track_id"]].append(p)
    expected = {t: (len(v), sorted(v)) for t, v in paths.items() if len(v) > 1}
    got = {r["track_id"]: (r["files"], list(r["paths"]))
           for r in jobs.delivery_duplicate_tracks(spark, folder).collect()}
    assert got == expected


def _current(folder):
    current = {}
    for s in pq.read_table(f"{folder}/songs.parquet").to_pylist():
        old = current.get(s["track_id"])
        if old is None or s["ingested_at"] > old["ingested_at"]:
            current[s["track_id"]] = s
    return current


def test_delivery_changes(spark, folder):
    current = _current(folder)
    expected = {}
    for p, _, _, row, reason in bf.decoded_files(folder):
        if reason is None and row["track_id"] in current:
            cur = current[row["track_id"]]
            changed = sorted(c for c in bf.SCALARS[1:] + ["artist_terms"]
                             if not bf.same_value(row[c], cur[c]))
            expected[p] = (row["track_id"], changed)
    got = {r["source_path"]: (r["track_id"], list(r["changed"]))
           for r in jobs.delivery_changes(spark, folder).collect()}
    assert got == expected


def test_upsert_replaces_delivered_tracks(spark, folder):
    delivered = {}
    for p, m, _, row, reason in bf.decoded_files(folder):
        if reason is None:
            best = delivered.get(row["track_id"])
            if best is None or (m, _neg(p)) > (best[0], _neg(best[1])):
                delivered[row["track_id"]] = (m, p, row)
    songs = pq.read_table(f"{folder}/songs.parquet").to_pylist()
    kept = Counter(s["source_path"] for s in songs if s["track_id"] not in delivered)
    got = jobs.upsert_catalogue(spark, folder).collect()
    got_delivered = {r["track_id"]: r["source_path"] for r in got if r["track_id"] in delivered}
    assert got_delivered == {t: v[1] for t, v in delivered.items()}
    got_kept = Counter(r["source_path"] for r in got if r["track_id"] not in delivered)
    assert got_kept == kept
    assert len(got) == sum(kept.values()) + len(delivered)


def _neg(path):
    return tuple(-ord(c) for c in path)


def test_incremental_ingest_resumes_without_duplicates(spark, folder, tmp_path):
    files = tables.track_files(spark, folder)
    ledger = tables.ingest_ledger(spark, folder)
    cat, led = str(tmp_path / "catalogue"), str(tmp_path / "ledger")
    pending = {r["path"] for r in ingest.pending_files(files, ledger).collect()}
    expected = {p for p, _, _, _, reason in bf.decoded_files(folder) if reason is None and p in pending}
    # A run that stopped after writing catalogue rows but before its ledger commit.
    run = ingest.next_run_id(ledger)
    files.limit(3).select(F.col("path").alias("source_path")).write.parquet(f"{cat}/run_id={run}")
    # Another one that stopped halfway through its ledger rows.
    done = files.where(F.col("path").isin(sorted(expected)[:3])).select("path", "modification_time", "length")
    done.withColumn("outcome", F.lit("ingested")).write.parquet(f"{led}/run_id={run}")
    first = ingest.incremental_ingest(files, ledger, cat, led)
    assert first == run
    second = ingest.incremental_ingest(files, ledger, cat, led)
    assert second == run + 1
    rows = ingest.committed_catalogue(spark, cat, led)
    paths = [r["source_path"] for r in rows.collect()]
    assert len(paths) == len(set(paths))
    assert set(paths) == expected
    assert ingest.pending_files(files, ledger.unionByName(
        spark.read.parquet(led), allowMissingColumns=True)).where("status is not null") \
        .join(rows.select(F.col("source_path").alias("path")), "path", "left_semi").count() == 0


def test_artist_features_job_text_reads_back(spark, folder, tmp_path):
    files = tables.track_files(spark, folder)
    rows = jobs.artist_features_job(files, str(tmp_path)).collect()
    lines = []
    for part in glob.glob(str(tmp_path / "artist_features" / "part-*")):
        with open(part, newline="") as fh:
            lines += fh.read().split("\n")[:-1]
    assert len(lines) == len(rows)

    def num(s):
        return float(s) if s else None
    got = Counter(tuple(num(x) for x in line.split(",")) for line in lines)
    want = Counter(tuple(None if v is None else float(v) for v in
                         (r["year"], r["loudness"], r["artist_hotttnesss"], r["artist_familiarity"]))
                   for r in rows)
    nan_key = lambda c: Counter({tuple("nan" if isinstance(v, float) and math.isnan(v) else v
                                       for v in k): n for k, n in c.items()})
    assert nan_key(got) == nan_key(want)


def test_tag_cooccurrence_job_csv(spark, folder, tmp_path):
    files = tables.track_files(spark, folder)
    top = jobs.tag_cooccurrence_job(files, str(tmp_path)).orderBy("rank").collect()
    parts = sorted(glob.glob(str(tmp_path / "artist_genres" / "part-*")))
    raw = b"".join(open(p, "rb").read() for p in parts)
    assert raw.endswith(b"\r\n") and b"\n" not in raw.replace(b"\r\n", b"")
    read = list(csv.reader(io.StringIO(raw.decode("utf-8"), newline="")))
    assert [(a, b) for a, b, _ in read] == [(r["term_a"], r["term_b"]) for r in top]
    assert [float(p) for _, _, p in read] == [r["pct"] for r in top]


def test_duration_summary_job_lines(spark, folder, tmp_path):
    files = tables.track_files(spark, folder)
    summary = {r["year"]: r for r in jobs.duration_summary_job(files, str(tmp_path)).collect()}
    lines = []
    for part in glob.glob(str(tmp_path / "duration" / "part-*")):
        lines += open(part).read().splitlines()
    assert len(lines) == len(summary)
    for line in lines:
        year, *values = line.split(",")
        row = summary[int(year)]
        for v, c in zip(values, ["min_duration", "p25", "p50", "p75", "max_duration"]):
            assert bf.same_value(float(v), row[c])


def _decoded_known(folder):
    return [row for _, _, _, row, reason in bf.decoded_files(folder)
            if reason is None and row["year"] not in (0, None)]


def _yearly_means(rows, cols):
    sums = defaultdict(lambda: [0.0] * len(cols))
    counts = Counter()
    for r in rows:
        counts[r["year"]] += 1
        for i, c in enumerate(cols):
            sums[r["year"]][i] += r[c]
    return {y: [v / counts[y] for v in s] for y, s in sums.items()}


def test_yearly_correlation_job_matches_numpy(spark, folder, tmp_path):
    import numpy as np
    rows = _decoded_known(folder)
    for r in rows:
        r["artist_name_len"] = float(len(r["artist_name"].encode("utf-8")))
    cols = ["artist_name_len", "artist_hotttnesss", "artist_familiarity", "duration", "loudness", "tempo"]
    means = _yearly_means(rows, cols)
    table = np.array([[float(y)] + m for y, m in sorted(means.items())])
    names = ["year"] + cols
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in
           jobs.yearly_correlation_job(tables.track_files(spark, folder), str(tmp_path)).collect()}
    assert len(got) == 21
    for i, a in enumerate(names):
        for j in range(i + 1, len(names)):
            x, y = table[:, i], table[:, j]
            if np.isnan(x).any() or np.isnan(y).any():
                assert math.isnan(got[(a, names[j])])
            else:
                assert math.isclose(got[(a, names[j])], np.corrcoef(x, y)[0, 1], rel_tol=1e-9, abs_tol=1e-12)


def test_year_regression_job_matches_numpy_descent(spark, folder, tmp_path):
    import hashlib
    import numpy as np
    means = _yearly_means(_decoded_known(folder), ["duration", "tempo", "loudness"])
    usable = {y: m for y, m in means.items() if all(math.isfinite(v) for v in m)}

    def test_year(y):
        h = hashlib.md5(f"15:{y}".encode()).hexdigest()[:8]
        return int(h, 16) / 2 ** 32 >= 0.8
    train = [(y, m) for y, m in usable.items() if not test_year(y)]
    x = np.array([m + [1.0] for _, m in train])
    lab = np.array([float(y) for y, _ in train])
    theta = np.array([0.0, 0.0, 0.0, 1.0])
    for t in range(1, 21):
        delta = 3.33e-5 / math.sqrt(t) * ((x @ theta - lab) @ x) / len(lab)
        theta = theta - delta
        if t >= 2 and np.linalg.norm(delta) < 1e-3 * max(np.linalg.norm(theta), 1.0):
            break
    want = {y: float(np.dot(m + [1.0], theta)) for y, m in usable.items() if test_year(y)}
    got = {r["year"]: r["prediction"] for r in
           jobs.year_regression_job(tables.track_files(spark, folder), str(tmp_path)).collect()}
    assert set(got) == set(want)
    for y in want:
        assert math.isclose(got[y], want[y], rel_tol=1e-9)


def test_track_details_job(spark, folder, tmp_path):
    expected = {p: row for p, _, _, row, reason in bf.decoded_files(folder) if reason is None}
    got = jobs.track_details_job(tables.track_files(spark, folder), str(tmp_path)).collect()
    assert len(got) == len(expected)
    for r in got:
        row = expected[r["source_path"]]
        for c in ("artist_name", "release", "title", "genre", "year", "duration", "track_id",
                  "loudness", "tempo", "energy", "danceability", "artist_hotttnesss",
                  "artist_familiarity", "artist_location"):
            assert bf.same_value(r[c], row[c])
    assert spark.read.parquet(str(tmp_path / "track_details")).columns == [*TRACK_DETAIL_COLUMNS, "source_path"]
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).count()
    assert quarantine == sum(1 for *_, reason in bf.decoded_files(folder) if reason)


def test_quarantine_reason_counts(spark, folder):
    want = Counter()
    size = Counter()
    for p, _, n, _, reason in bf.decoded_files(folder):
        if reason:
            top = p.split("/", 1)[0] if "/" in p else "."
            want[(top, reason)] += 1
            size[(top, reason)] += n
    got = {(r["folder"], r["reason"]): (r["files"], r["bytes"])
           for r in jobs.quarantine_reason_counts(spark, folder).collect()}
    assert got == {k: (v, size[k]) for k, v in want.items()}


def test_quarantine_folders_are_those_below_the_corpus_root(spark, folder, tmp_path):
    files = tables.track_files(spark, folder).where("path like 'data/%'")
    files.withColumn("path", F.concat(F.lit("file:/corpus/"), "path")).write.parquet(str(tmp_path / "track_files.parquet"))
    want = Counter(p.split("/")[1] for p, *_, reason in bf.decoded_files(folder) if reason and p.startswith("data/"))
    got = Counter()
    for r in jobs.quarantine_reason_counts(spark, str(tmp_path)).collect():
        got[r["folder"]] += r["files"]
    assert got == want


def test_uncatalogued_tracks(spark, folder):
    catalogued = {s["track_id"] for s in pq.read_table(f"{folder}/songs.parquet").to_pylist()}
    corpus = defaultdict(list)
    for p, _, _, row, reason in bf.decoded_files(folder):
        if reason is None:
            corpus[row["track_id"]].append(p)
    want = {(t, len(ps), min(ps)) for t, ps in corpus.items() if t not in catalogued}
    got = {(r["track_id"], r["files"], r["path"]) for r in jobs.uncatalogued_tracks(spark, folder).collect()}
    assert got == want

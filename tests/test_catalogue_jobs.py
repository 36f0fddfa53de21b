"""The jobs that write catalogue tables, against plain Python over the same rows."""

import glob
import json
import random
import re
import statistics
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadenza.operators import catalogue, ingest, similar_artists, spellings, year_estimates
from cadenza.plans import catalogue_jobs as jobs
from cadenza.sources import tables, writers
from tests import brute_force as bf

SPACE = r"[\t-\r \x85\xa0  -     　]+"


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def songs(folder):
    return pq.read_table(f"{folder}/songs.parquet").to_pylist()


@pytest.fixture
def written(monkeypatch):
    """The folders that a job writes into."""
    folders, made = [], jobs.fresh_dir
    monkeypatch.setattr(jobs, "fresh_dir", lambda spark, name: folders.append(made(spark, name)) or folders[-1])
    return folders


def current(songs):
    latest = {}
    for r in songs:
        if r["track_id"] not in latest or r["ingested_at"] > latest[r["track_id"]]["ingested_at"]:
            latest[r["track_id"]] = r
    return latest


def key(title):
    return re.sub(SPACE, " ", title.lower()).strip(" ")


def utc(t):
    return t and t.replace(tzinfo=t.tzinfo or timezone.utc).astimezone(timezone.utc)


def rows_by(df, column):
    rows = df.collect()
    found = {r[column]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_open_periods_are_the_catalogue_as_of_any_time(spark, folder, songs):
    history = jobs.track_history(spark, folder)
    assert history.columns[:3] == ["track_id", "valid_from", "valid_to"]
    periods = history.collect()
    values = history.columns[3:]
    times = sorted({utc(r["ingested_at"]) for r in songs})
    for t in (times[0], times[len(times) // 2], times[-1], times[-1] + timedelta(days=1), times[0] - timedelta(days=1)):
        want = current([r for r in songs if utc(r["ingested_at"]) <= t])
        now = [p for p in periods if utc(p["valid_from"]) <= t and (p["valid_to"] is None or utc(p["valid_to"]) > t)]
        assert sorted(p["track_id"] for p in now) == sorted(want)
        for p in now:
            assert all(bf.same_value(p[c], want[p["track_id"]][c]) for c in values)


def test_periods_join_equal_versions(spark):
    def at(day):
        return datetime(2026, 1, day)

    # Made-up versions: an exact repeat, a return to earlier values, NaN and null.
    rows = [("a", at(1), "x", 1.0, "p"), ("a", at(1), "x", 1.0, "p"), ("a", at(2), "x", 1.0, "q"), ("a", at(3), "x", None, "p"), ("a", at(4), "x", 1.0, "p"),
            ("b", at(2), "x", float("nan"), "p"), ("b", at(5), "x", float("nan"), "p"), ("b", at(6), "X", float("nan"), "p")]
    found = catalogue.history(spark.createDataFrame(rows, "track_id string, ingested_at timestamp, title string, tempo double, source_path string"))
    assert [(r.track_id, r.valid_from, r.valid_to) for r in found.orderBy("track_id", "valid_from").collect()] == [
        ("a", at(1), at(3)), ("a", at(3), at(4)), ("a", at(4), None), ("b", at(2), at(6)), ("b", at(6), None)]


def similar(sets, k=10):
    """Every artist compared with every other."""
    out = set()
    for a, own in sets.items():
        near = sorted((-len(own & tags) / len(own | tags), b, len(own & tags)) for b, tags in sets.items() if b != a and own & tags)
        out |= {(a, rank, b, shared, -s) for rank, (s, b, shared) in enumerate(near[:k], 1)}
    return out


def test_similar_artists(spark, folder, songs):
    sets = defaultdict(set)
    for r in songs:
        if r["artist_id"] is not None:
            sets[r["artist_id"]] |= {t for t in r["artist_terms"] or [] if t is not None}
    assert {tuple(r) for r in jobs.similar_artist_report(spark, folder).collect()} == similar(sets)


def test_equal_sets_and_a_tag_that_all_artists_carry(spark):
    sets = {f"a{i:02}": {"rock", f"own{i}", f"pair{i // 2}"} for i in range(30)} | {f"b{i:02}": {"rock"} for i in range(15)} | {f"c{i}": {"alone"} for i in range(2)} | {"d": set()}
    rows = spark.createDataFrame([(a, [*tags, None]) for a, tags in sets.items()], "artist_id string, artist_terms array<string>")
    assert {tuple(r) for r in similar_artists.similar_artists(rows).collect()} == similar(sets)
    assert similar_artists.similar_artists(rows.limit(0)).count() == 0


def test_similar_artists_in_several_groups(spark, monkeypatch, capsys):
    monkeypatch.setattr(similar_artists, "LEAST", 100)
    rng = random.Random(3)
    sets = {f"a{i:03}": {f"t{int(rng.paretovariate(0.5)) % 300}" for _ in range(rng.randint(1, 14))} for i in range(700)}
    found = similar_artists.similar_artists(spark.createDataFrame([(a, [*tags]) for a, tags in sets.items()], "artist_id string, artist_terms array<string>"))
    assert {tuple(r) for r in found.collect()} == similar(sets)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out  # lists of all artists would not fit the driver


def test_year_estimates(spark, folder, songs, written):
    found = rows_by(jobs.track_year_estimates(spark, folder), "track_id")
    tracks = current(songs)
    unknown = {t for t, r in tracks.items() if not r["year"]}
    held_out = found.keys() - unknown
    assert unknown <= found.keys() and 0.15 < len(held_out) / (len(tracks) - len(unknown)) < 0.25
    known = [r for t, r in tracks.items() if t not in found]
    by_artist = defaultdict(list)
    for r in known:
        by_artist[r["artist_id"]].append(r["year"])
    by_artist.pop(None, None)
    overall = statistics.median(r["year"] for r in known)
    plain = [abs(tracks[t]["year"] - (statistics.median(by_artist[a]) if (a := tracks[t]["artist_id"]) in by_artist else overall)) for t in held_out]
    own = [abs(tracks[t]["year"] - found[t]["predicted_year"]) for t in held_out]
    assert sum(own) <= 1.1 * sum(plain)
    report = json.loads(open(glob.glob(f"{written[0].removeprefix('file:')}/report/part-*")[0]).read())
    assert report == {"held_out": len(held_out), "mean_absolute_error": pytest.approx(sum(own) / len(own))}


def test_held_out_years_have_no_effect(spark, folder):
    songs = tables.songs(spark, folder)
    first = {r["track_id"]: r["predicted_year"] for r in year_estimates.year_estimates(songs).collect()}
    held_out = year_estimates.is_test(F.col("track_id")) & (F.col("year") != 0)
    changed = songs.withColumn("year", F.when(held_out, F.lit(1900)).otherwise(F.col("year")))
    assert {r["track_id"]: r["predicted_year"] for r in year_estimates.year_estimates(changed).collect()} == first


def test_estimates_need_a_known_year(spark, folder):
    with pytest.raises(ValueError):
        year_estimates.year_estimates(tables.songs(spark, folder).withColumn("year", F.lit(0)))


def test_clean_tags(spark, folder, songs, written):
    artists = defaultdict(set)
    for r in songs:
        for t in r["artist_terms"] or []:
            if t is not None:
                artists[t] |= {r["artist_id"]} - {None}
    same = defaultdict(list)
    for t in artists:
        same[key(t)].append(t)
    clean = {t: min(same[key(t)], key=lambda x: (-len(artists[x]), x.encode())) for t in artists}
    assert {tuple(r) for r in jobs.clean_tags(spark, folder).collect()} == {(t, len(a), clean[t]) for t, a in artists.items()}

    def line(r, terms):
        return repr([r[c] if c != "ingested_at" else utc(r[c]) for c in songs[0] if c != "artist_terms"] + [terms])

    got = sorted(line(r.asDict(), r["artist_terms"]) for r in spark.read.parquet(f"{written[0]}/catalogue").collect())
    assert got == sorted(line(r, r["artist_terms"] if r["artist_terms"] is None else [clean.get(t) for t in r["artist_terms"]]) for r in songs)


def test_spellings(spark):
    # Made-up spellings: letter case, several kinds of white space, and tags that only look alike.
    rows = [("a", ["Hip  Hop", "hip-hop"]), ("b", ["hip hop ", "hip hop"]), ("c", ["hip hop", None]), (None, ["HIP\thop", "É"]), ("d", ["é", "e"]), ("e", None)]
    songs = spark.createDataFrame(rows, "artist_id string, artist_terms array<string>")
    found = spellings.tag_spellings(songs)
    assert {r.term: (r.artists, r.clean_term) for r in found.collect()} == {
        "Hip  Hop": (1, "hip hop"), "hip-hop": (1, "hip-hop"), "hip hop ": (1, "hip hop"), "hip hop": (2, "hip hop"), "HIP\thop": (0, "hip hop"),
        "É": (0, "é"), "é": (1, "é"), "e": (1, "e")}
    assert {r.artist_id: r.artist_terms for r in spellings.with_clean_tags(songs, found).collect()} == {
        "a": ["hip hop", "hip-hop"], "b": ["hip hop", "hip hop"], "c": ["hip hop", None], None: ["hip hop", "é"], "d": ["é", "e"], "e": None}


def test_normalized_catalogue(spark, folder, songs, written):
    found = rows_by(jobs.normalized_catalogue(spark, folder), "artist_id")
    tracks = current(songs)
    of = defaultdict(list)
    for r in tracks.values():
        of[r["artist_id"]].append(r)
    of.pop(None, None)
    assert found.keys() == of.keys()
    for artist, own in of.items():
        latest = max(r["ingested_at"] for r in own)
        source = min((r for r in own if r["ingested_at"] == latest), key=lambda r: r["track_id"])
        for c in ("artist_name", "artist_location", "artist_hotttnesss", "artist_familiarity"):
            assert bf.same_value(found[artist][c], source[c])
        assert found[artist]["tracks"] == len(own)
        assert found[artist]["terms"] == sorted({t for r in own for t in r["artist_terms"] or [] if t is not None})
    table = rows_by(writers.read_latest_version(spark, f"{written[0]}/catalogue", "tracks"), "track_id")
    assert table.keys() == tracks.keys()
    assert all(bf.same_value(r[c], tracks[t][c]) for t, r in table.items() for c in jobs.TRACK_COLUMNS)


def test_tables_are_published_together(spark, tmp_path, monkeypatch):
    def read():
        return [writers.read_latest_version(spark, f"{tmp_path}/t", n).first()[0] for n in ("one", "two")]

    def pair(n):
        return {"one": spark.range(n, n + 1), "two": spark.range(n, n + 1)}

    writers.write_version(pair(1), f"{tmp_path}/t")
    broken = {**pair(2), "two": spark.range(2).select(F.raise_error(F.lit("stopped")).alias("id"))}
    with pytest.raises(Exception, match="stopped"):
        writers.write_version(broken, f"{tmp_path}/t")
    assert read() == [1, 1]
    writers.write_version(pair(3), f"{tmp_path}/t")
    assert read() == [3, 3]


def test_ledger_mismatches(spark, folder, songs):
    counts = defaultdict(lambda: [0, 0])
    for r in pq.read_table(f"{folder}/ingest_ledger.parquet").to_pylist():
        counts[r["path"]][0] += r["outcome"] == "ingested"
    for r in songs:
        counts[r["source_path"]][1] += utc(r["ingested_at"]) >= jobs.LEDGER_SINCE
    got = {tuple(r) for r in jobs.ledger_catalogue_mismatches(spark, folder).collect()}
    assert got == {(p, a, b) for p, (a, b) in counts.items() if a != b}


def test_ledger_mismatches_of_one_side(spark):
    before, after = jobs.LEDGER_SINCE - timedelta(days=1), jobs.LEDGER_SINCE
    songs = spark.createDataFrame([("twice", after), ("twice", after), ("old", before), ("new", after), ("fine", after)], "source_path string, ingested_at timestamp")
    ledger = spark.createDataFrame([("twice", "ingested"), ("lost", "ingested"), ("fine", "ingested"), ("failed", "failed")], "path string, outcome string")
    assert {tuple(r) for r in ingest.ledger_mismatches(songs, ledger, jobs.LEDGER_SINCE).collect()} == {("twice", 1, 2), ("new", 0, 1), ("lost", 1, 0)}


def test_same_songs(spark, folder, songs):
    same = defaultdict(list)
    for t, r in current(songs).items():
        if r["artist_id"] is not None and r["title"] is not None and key(r["title"]):
            same[r["artist_id"], key(r["title"])].append(t)
    assert {tuple(r) for r in jobs.same_song_tracks(spark, folder).collect()} == {(t, min(own), len(own)) for own in same.values() if len(own) > 1 for t in own}

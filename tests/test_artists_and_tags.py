"""Merged artists, the tree of genre tags and their sound, against plain Python over the same rows."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cadenza.operators import same_artists, tag_sound, tag_tree
from cadenza.plans import catalogue_jobs as jobs
from tests.test_catalogue_jobs import current, folder, key, rows_by, songs, utc, written  # fixtures among them


def test_merged_artists(spark, folder, songs, written):
    tracks = defaultdict(lambda: defaultdict(set))
    for r in songs:
        if r["artist_id"] is not None:
            names = tracks[r["artist_id"]]
            if r["artist_name"] is not None and key(r["artist_name"]):
                names[key(r["artist_name"])].add(r["track_id"])
    same = defaultdict(list)
    for artist, names in tracks.items():
        same[min(names, key=lambda n: (-len(names[n]), n.encode())) if names else (artist,)].append(artist)
    want = {a: (min(ids), len(ids)) for ids in same.values() for a in ids}
    found = rows_by(jobs.merged_artists(spark, folder), "artist_id")
    assert {a: (r.main_artist_id, r.ids) for a, r in found.items()} == want

    def line(r):
        return repr([r[c] if c != "ingested_at" else utc(r[c]) for c in songs[0]])

    got = sorted(line(r.asDict()) for r in spark.read.parquet(f"{written[0]}/catalogue").collect())
    assert got == sorted(line({**r, "artist_id": want.get(r["artist_id"], (None,))[0]}) for r in songs)


def test_ids_of_one_name(spark):
    # Made-up artists: spellings, a name found with more rows but fewer tracks, a tie, and ids without a name.
    rows = [("b", "t1", "The  Band "), ("a", "t2", "the band"), ("c", "t3", "Other"), ("c", "t3", "Other"), ("c", "t4", "THE BAND"), ("c", "t5", "the band"),
            ("d", "t6", "zeta"), ("d", "t7", "Alpha"), ("e", "t8", "ALPHA"), ("f", "t9", None), ("g", "t10", " \t"), (None, "t11", "alpha"), ("h", "t12", "thé band")]
    table = spark.createDataFrame(rows, "artist_id string, track_id string, artist_name string")
    found = same_artists.main_artists(table)
    assert {tuple(r) for r in found.collect()} == {
        ("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 2), ("e", "d", 2), ("f", "f", 1), ("g", "g", 1), ("h", "h", 1)}
    merged = Counter(r.artist_id for r in same_artists.with_main_artists(table, found).collect())
    assert merged == {"a": 6, "d": 3, "f": 1, "g": 1, "h": 1, None: 1}


def tree(sets, least=10):
    """Every tag compared with every other."""
    artists = defaultdict(set)
    for a, tags in sets.items():
        for t in tags:
            artists[t].add(a)
    artists = {t: a for t, a in artists.items() if len(a) >= least}
    parent = {t: min(((len(b), s) for s, b in artists.items() if len(b) > len(a) and 10 * len(a & b) >= 8 * len(a)), default=(0, None))[1]
              for t, a in artists.items()}
    rows = set()
    for t, a in artists.items():
        root, depth = t, 0
        while parent[root] is not None:
            root, depth = parent[root], depth + 1
        rows.add((t, len(a), parent[t], root, depth))
    return rows


def test_tag_hierarchy(spark, folder, songs):
    sets = defaultdict(set)
    for r in songs:
        if r["artist_id"] is not None:
            sets[r["artist_id"]] |= set(r["artist_terms"] or []) - {None}
    assert {tuple(r) for r in jobs.tag_hierarchy(spark, folder).collect()} == tree(sets)


def test_a_deep_tree(spark):
    # Tag k is carried by the first 10 + k artists, so each one's parent is the next; "twin" equals tag 3 and parts a tie.
    sets = {f"a{i:02}": {f"t{k:02}" for k in range(12) if i < 10 + k} | ({"twin"} if i < 13 else set()) for i in range(21)} | {"z": {"rare"}}
    table = spark.createDataFrame([(a, [*tags, None]) for a, tags in sets.items()] + [(None, ["t00"])], "artist_id string, artist_terms array<string>")
    found = {tuple(r) for r in tag_tree.tag_tree(table).collect()}
    assert found == tree(sets) and max(r[4] for r in found) == 11
    assert tag_tree.tag_tree(table.limit(0)).count() == 0


def sound(tracks):
    """Every track with a tag compared with every track without it."""
    rows = {}
    for term in {t for r in tracks for t in r["artist_terms"] or [] if t is not None}:
        for m in tag_sound.MEASURES:
            having, others = Counter(), Counter()
            for r in tracks:
                if r[m] is not None and not math.isnan(r[m]) and not (m in ("year", "tempo") and r[m] == 0):
                    (having if term in (r["artist_terms"] or []) else others)[r[m]] += 1
            n, rest = having.total(), others.total()
            values, below, smaller = sorted(having | others), 0, {}
            for v in values:
                smaller[v] = below + others[v] / 2
                below += others[v]
            rows[term, m] = (n, rest, sum(c * smaller[v] for v, c in having.items()) / (n * rest) if n and rest else None)
    return rows


def same_sound(found, want):
    assert found.keys() == want.keys()
    for k, (n, rest, higher) in want.items():
        assert (found[k].tracks, found[k].others) == (n, rest)
        assert found[k].higher == (higher if higher is None else pytest.approx(higher, abs=1e-12))


def test_genre_sound(spark, folder, songs):
    rows = jobs.genre_sound(spark, folder).collect()
    found = {(r.term, r.measure): r for r in rows}
    assert len(found) == len(rows)
    same_sound(found, sound(list(current(songs).values())))


def test_sound_of_odd_values(spark):
    nan, inf = float("nan"), float("inf")
    # Made-up tracks: a tag that all carry, one whose tracks have no year, infinities and both zeros.
    rows = [("a", 1, ["all", "x", "x", None], 2000, 1.0, -inf, 0.0), ("b", 1, ["all", "x"], 1990, inf, 0.0, 120.0), ("c", 1, ["all", "none"], 0, nan, -0.0, 90.0),
            ("d", 1, ["all"], None, None, None, nan), ("d", 0, ["old"], 1980, 9.0, 9.0, 9.0)]
    table = spark.createDataFrame(rows, "track_id string, at long, artist_terms array<string>, year int, duration double, loudness double, tempo double")
    table = table.withColumn("ingested_at", F.timestamp_seconds("at"))
    names = ("track_id", "at", "artist_terms", *tag_sound.MEASURES)
    found = {(r.term, r.measure): r for r in tag_sound.tag_sound(table).collect()}
    same_sound(found, sound([dict(zip(names, r)) for r in rows[:4]]))
    assert found["x", "loudness"].higher == 0.25 and found["none", "year"].higher is None
    assert tag_sound.tag_sound(table.limit(0)).count() == 0


def test_only_numbers_are_looked_up_among_the_ranks(spark, capsys):
    rows = [("a", ["x"], 2000, 1.0, -1.0, 90.0)]
    table = spark.createDataFrame(rows, "track_id string, artist_terms array<string>, year int, duration double, loudness double, tempo double")
    tag_sound.tag_sound(table.withColumn("ingested_at", F.timestamp_seconds(F.lit(1)))).explain("formatted")
    lines = capsys.readouterr().out.splitlines()
    assert any("terms#" in line for line in lines) and any("value#" in line for line in lines)
    # Rows with a value to look up hold no tags.
    assert not any("terms#" in line and " value#" in line for line in lines)

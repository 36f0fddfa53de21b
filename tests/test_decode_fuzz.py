"""Randomly mutated track files: the JVM decoder must agree with the plain-Python decoder."""

import json
import random
from datetime import datetime

import pytest

from cadenza.sources import decode
from tests import brute_force as bf

META = ["artist_id", "artist_name", "release", "title", "genre", "artist_location",
        "artist_hotttnesss", "artist_familiarity", "artist_mbid"]
ANALYSIS = ["track_id", "duration", "loudness", "tempo", "energy", "danceability", "key"]


def _value(rnd, name):
    if name in bf.DOUBLES or name == "key":
        return rnd.choice([rnd.uniform(-50, 500), 0.0, -0.0, float("nan"), float("inf"), 1e-7, 12, None])
    return rnd.choice(["x", "", " a ", "Café", 'ü, "q"', "名前", "TR" + str(rnd.randint(0, 99)), None])


def _group(rnd, fields):
    names = list(fields)
    rnd.shuffle(names)
    if rnd.random() < 0.1:
        names.remove(rnd.choice(names))
    row = [_value(rnd, n) for n in names]
    if rnd.random() < 0.05:
        row = row[:rnd.randint(0, len(row))]
    return {"songs": {"fields": names, "rows": [row, [1, 2]] if rnd.random() < 0.3 else [row]}}


def _file(rnd):
    obj = {"metadata": _group(rnd, META), "analysis": _group(rnd, ANALYSIS),
           "musicbrainz": {"songs": {"fields": ["idx", "year"],
                                     "rows": [[0, rnd.choice([2001, 0, -1, None])]]}}}
    obj["metadata"]["artist_terms"] = rnd.choice([["rock", "pop"], [], ["a", None, "a"], None])
    if obj["metadata"]["artist_terms"] is None:
        del obj["metadata"]["artist_terms"]
    roll = rnd.random()
    if roll < 0.05:
        del obj[rnd.choice(list(obj))]
    elif roll < 0.08:
        obj["analysis"] = rnd.choice([5, "text", [], {"songs": []}, {"songs": {"rows": []}}])
    text = json.dumps(obj, ensure_ascii=rnd.random() < 0.5)
    roll = rnd.random()
    if roll < 0.05:
        text = text[:rnd.randint(1, len(text) - 1)]
    elif roll < 0.08:
        text = rnd.choice([" ", "\n\t", "\r\n"]) + text + rnd.choice([" ", "\n", ""])
    data = text.encode("utf-8")
    if rnd.random() < 0.03:
        cut = rnd.randint(0, len(data))
        data = data[:cut] + b"\xff\xfe" + data[cut:]
    return data


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fuzzed_files_decode_like_python(spark, seed):
    rnd = random.Random(seed)
    # Made-up, partly corrupted track files generated for the test.
    contents = [_file(rnd) for _ in range(300)]
    rows = [(f"f/{i}.h5", datetime(2026, 1, 1), len(c), c) for i, c in enumerate(contents)]
    df = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")
    got = {r["source_path"]: r for r in decode.decode_qualifying(df).collect()}
    for path, _, _, content in rows:
        want_row, want_reason = bf.decode(content)
        r = got[path]
        assert r["reason"] == want_reason, (path, content[:200])
        if want_row is not None:
            for c in bf.SCALARS + ["artist_terms"]:
                assert bf.same_value(r[c], want_row[c]), (path, c, r[c], want_row[c])

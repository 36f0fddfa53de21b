"""The JVM-side decoder against the plain-Python decoder on hand-made track files."""

import json
import math
from datetime import datetime

import pytest

from cadenza.sources import decode
from tests import brute_force as bf


def _file(meta_row=None, analysis_row=None, year=2001, terms=("rock", "pop"), drop=()):
    meta_fields = ["artist_id", "artist_name", "release", "title", "genre", "artist_location",
                   "artist_hotttnesss", "artist_familiarity"]
    analysis_fields = ["track_id", "duration", "loudness", "tempo", "energy", "danceability"]
    meta_row = meta_row or ["AR1", "Café, Bo", 'Rel "x"', "T", "", "Loc", 0.5, 0.25]
    analysis_row = analysis_row or ["TR1", 200.5, -7.0, 120.0, 0.0, 0.0]
    mf = [f for f in meta_fields if f not in drop]
    mr = [v for f, v in zip(meta_fields, meta_row) if f not in drop]
    af = [f for f in analysis_fields if f not in drop]
    ar = [v for f, v in zip(analysis_fields, analysis_row) if f not in drop]
    obj = {"metadata": {"songs": {"fields": mf, "rows": [mr]}, "artist_terms": list(terms)},
           "analysis": {"songs": {"fields": af, "rows": [ar]}, "segments": [[1, 2], [3, 4]]},
           "musicbrainz": {"songs": {"fields": ["year"], "rows": [[year]]}}}
    return json.dumps(obj)


# Made-up file contents for the test, including deliberately broken ones.
CASES = {
    "ok.h5": _file(),
    "nan.h5": _file(analysis_row=["TR2", float("nan"), float("-inf"), float("inf"), 0.0, 0.0]),
    "nulls.h5": _file(meta_row=["AR3", None, None, None, None, None, None, None]),
    "no_terms.h5": _file().replace(', "artist_terms": ["rock", "pop"]', ""),
    "missing_field.h5": _file(drop=("tempo",)),
    "short_row.h5": _file().replace('"TR1", 200.5, -7.0, 120.0, 0.0, 0.0', '"TR1", 200.5'),
    "bad_group.h5": _file().replace('"musicbrainz": {"songs"', '"musicbrainz": 5, "x": {"songs"'),
    "no_rows.h5": _file().replace('"rows": [[2001]]', '"rows": []'),
    "trailing.h5": _file() + " extra",
    "truncated.h5": _file()[:-40],
    "array.h5": "[1, 2, 3]",
    "spaces.h5": "  \n" + _file() + "\n ",
    "empty.h5": "",
}


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(f"d/{name}", datetime(2026, 1, 1), len(text.encode()), text.encode())
            for name, text in CASES.items()]
    rows.append(("d/latin1.h5", datetime(2026, 1, 1), 3, b"\xe9t\xe9"))
    df = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")
    return {r["source_path"]: r for r in decode.decode_qualifying(df).collect()}, rows


def test_every_file_decodes_as_python_decodes_it(decoded):
    got, rows = decoded
    assert len(got) == len(rows)
    for path, _, _, content in rows:
        want_row, want_reason = bf.decode(content)
        r = got[path]
        assert r["reason"] == want_reason, path
        if want_row is not None:
            for c in bf.SCALARS + ["artist_terms"]:
                assert bf.same_value(r[c], want_row[c]), (path, c, r[c], want_row[c])


def test_non_finite_numbers_survive(decoded):
    r = decoded[0]["d/nan.h5"]
    assert math.isnan(r["duration"]) and r["loudness"] == -math.inf and r["tempo"] == math.inf

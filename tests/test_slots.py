"""Decoding by slot against a plain-Python statement of the same rules."""

import copy
import json
import math
from datetime import datetime

import pytest

from cadenza.plans import corpus_jobs as jobs
from cadenza.schema import GROUP_FIELDS, POSITIONAL_LAYOUT, TRACK_DETAIL_COLUMNS
from cadenza.sources import slots
from tests import brute_force as bf

TEXTS = {"artist_name", "release", "title", "genre", "track_id", "artist_location"}
OWNER = {name: g for g, fields in GROUP_FIELDS.items() for name, _ in fields}
SLOTS = {name: i for fields in POSITIONAL_LAYOUT.values() for i, name in fields}


def decode(content: bytes):
    """(record, None) or (None, reason)."""
    if not content:
        return None, "empty"
    try:
        whole = json.loads(content.decode("utf-8"))
    except UnicodeDecodeError:
        return None, "not_utf8"
    except ValueError:
        return None, "not_json"
    if not isinstance(whole, dict):
        return None, "not_json"
    tables = {}
    for g in GROUP_FIELDS:
        try:
            tables[g] = whole[g]["songs"]["rows"][0], whole[g]["songs"].get("fields") or []
        except (KeyError, TypeError, IndexError, AttributeError):
            return None, "missing_group"
        if not isinstance(tables[g][0], list):
            return None, "missing_group"
    record = {}
    for name in TRACK_DETAIL_COLUMNS:
        row, fields = tables[OWNER[name]]
        place = SLOTS.get(name, fields.index(name) if name in fields else len(row))
        if place >= len(row):
            return None, "missing_field"
        record[name] = row[place]
    for name, value in record.items():
        number = isinstance(value, (int, float)) and not isinstance(value, bool)
        if value is not None and (not isinstance(value, str) if name in TEXTS else not number):
            return None, "wrong_type"
        if name == "year" and value is not None and not (math.isfinite(value) and value == int(value) and abs(value) < 2**31):
            return None, "wrong_type"
    return {k: v if v is None or k in TEXTS or k == "year" else float(v) for k, v in record.items()}, None


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_job_equals_plain_decoding(spark, request, name):
    folder = request.getfixturevalue(name)
    want = {f["path"]: decode(f["content"])[0] for f in bf.corpus(folder) if bf.qualifies(f["path"])}
    got = jobs.positional_track_details_report(spark, folder)
    assert got.columns == ["source_path", *TRACK_DETAIL_COLUMNS] or set(got.columns) == {"source_path", *TRACK_DETAIL_COLUMNS}
    rows = {r["source_path"]: r for r in got.collect()}
    assert rows.keys() == {p for p, record in want.items() if record}
    for path, row in rows.items():
        assert all(bf.same_value(row[c], want[path][c]) for c in TRACK_DETAIL_COLUMNS), path


def made_up_files():
    """One good track file made up for the test, and variants with other names, types and breaks."""
    tables = {"metadata": 20, "analysis": 31, "musicbrainz": 2}
    good = {g: {"songs": {"fields": [f"x{i}" for i in range(n)], "rows": [[0.5] * n]}} for g, n in tables.items()}
    for i, name in ((0, "artist_hotttnesss"), (1, "artist_familiarity"), (2, "artist_location")):
        good["metadata"]["songs"]["fields"][i] = name
    for i, name in ((4, "loudness"), (5, "tempo"), (6, "energy"), (7, "danceability")):
        good["analysis"]["songs"]["fields"][i] = name
    for g, i, text in (("metadata", 2, "Hier"), ("metadata", 9, "Zoë, \"Z\""), ("metadata", 11, ""), ("metadata", 14, " r "), ("metadata", 18, "1999"), ("analysis", 30, "TR1")):
        good[g]["songs"]["rows"][0][i] = text
    good["musicbrainz"]["songs"]["rows"][0][1] = 1999

    def changed(group, place, value):
        other = copy.deepcopy(good)
        other[group]["songs"]["rows"][0][place] = value
        return json.dumps(other)

    text = json.dumps(good)
    cases = {"good": text, "text in duration": changed("analysis", 3, "0.5"), "number in title": changed("metadata", 18, 1999), "true in tempo": changed("analysis", 5, True),
             "half year": changed("musicbrainz", 1, 1999.5), "year as 1999.0": changed("musicbrainz", 1, 1999.0), "huge year": changed("musicbrainz", 1, 1e12),
             "year NaN": changed("musicbrainz", 1, math.nan), "duration NaN": changed("analysis", 3, math.nan), "nulls": changed("metadata", 18, None),
             "list in genre": changed("metadata", 11, ["a"]), "short row": text.replace(', "TR1"]', "]"), "no name": text.replace("tempo", "speed"),
             "null row": text.replace("[[0.5, 1999]]", "[null]"), "no row": text.replace("[[0.5, 1999]]", "[]"), "no group": text.replace("analysis", "other"),
             "second object": text + text, "more keys": text + ',"b":{}', "closed early": text + '},{"b":1', "list": f"[{text}]", "cut": text[:-9], "spaces": f" \n{text}\t", "none": ""}
    return [(f"{name}.h5", c.encode()) for name, c in cases.items()] + [("latin.h5", text.replace("Hier", "é").encode("latin-1"))]


def test_made_up_files(spark):
    files = [(path, datetime(2026, 1, 1), len(c), c) for path, c in made_up_files()]
    got = {r["source_path"]: r for r in slots.decode_by_slot(
        spark.createDataFrame(files, "path string, modification_time timestamp, length long, content binary")).collect()}
    for path, content in made_up_files():
        record, reason = decode(content)
        assert got[path]["reason"] == reason, path
        assert record is None or all(bf.same_value(got[path][c], record[c]) for c in TRACK_DETAIL_COLUMNS), path
    assert got["text in duration.h5"]["reason"] == "wrong_type"

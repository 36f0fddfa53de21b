"""Plain-Python statements of the corpus rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq

GROUP_FIELDS = {
    "metadata": ["artist_id", "artist_name", "release", "title", "genre", "artist_location",
                 "artist_hotttnesss", "artist_familiarity"],
    "analysis": ["track_id", "duration", "loudness", "tempo", "energy", "danceability"],
    "musicbrainz": ["year"],
}
DOUBLES = {"artist_hotttnesss", "artist_familiarity", "duration", "loudness", "tempo", "energy",
           "danceability"}
SCALARS = ["track_id", "artist_id", "artist_name", "release", "title", "genre", "artist_location",
           "year", "duration", "loudness", "tempo", "energy", "danceability", "artist_hotttnesss",
           "artist_familiarity"]


def qualifies(path: str) -> bool:
    name = path.rsplit("/", 1)[-1]
    return name.lower().endswith(".h5") and not name.startswith(("_", "."))


def decode(content: bytes):
    """(row, None) for a decodable file, (None, reason) otherwise."""
    if len(content) == 0:
        return None, "empty"
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return None, "not_utf8"
    try:
        obj = json.loads(text)
    except ValueError:
        return None, "not_json"
    if not isinstance(obj, dict):
        return None, "not_json"
    firsts = {}
    for g in GROUP_FIELDS:
        group = obj.get(g)
        songs = group.get("songs") if isinstance(group, dict) else None
        rows = songs.get("rows") if isinstance(songs, dict) else None
        if not isinstance(rows, list) or not rows:
            return None, "missing_group"
        fields = songs.get("fields") or []
        firsts[g] = {f: v for f, v in zip(fields, rows[0])}
    row = {}
    for g, names in GROUP_FIELDS.items():
        for n in names:
            if n not in firsts[g]:
                return None, "missing_field"
            v = firsts[g][n]
            if n in DOUBLES and v is not None:
                v = float(v)
            elif n == "year" and v is not None:
                v = int(v)
            row[n] = v
    terms = obj["metadata"].get("artist_terms")
    row["artist_terms"] = list(terms) if terms is not None else []
    return row, None


def corpus(folder: str):
    t = pq.read_table(f"{folder}/track_files.parquet").to_pylist()
    return t


def decoded_files(folder: str):
    """(path, modification_time, length, row, reason) for every qualifying file."""
    out = []
    for f in corpus(folder):
        if qualifies(f["path"]):
            row, reason = decode(f["content"])
            out.append((f["path"], f["modification_time"], f["length"], row, reason))
    return out


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b

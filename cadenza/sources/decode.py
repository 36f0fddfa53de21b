"""Decoding track files into catalogue rows, on the JVM.

A track file is a UTF-8 JSON object with three groups, ``metadata``,
``analysis`` and ``musicbrainz``.  Each group holds a record table ``songs``
of the form ``{"fields": [names], "rows": [[values]]}`` whose first row
carries the catalogue fields; ``metadata`` also holds ``artist_terms``.

Decoding uses Spark's own JSON reader (``from_json``) rather than Python, in
one pass per file: the schema names only the three groups' record tables and
``artist_terms``, so every other field (large analysis arrays included) is
skipped by the parser without being materialised.  Record values are kept as
their JSON text, picked by field name and cast to the catalogue types.  JSON
``NaN`` and ``Infinity`` tokens are accepted, as Python's ``json`` accepts them.
A file whose groups have an unexpected shape is still valid JSON: it keeps the groups
that do fit.  The same parse tells whether the text is one object and nothing else.

Files that cannot be decoded get the first reason that applies:
``empty``, ``not_utf8``, ``not_json``, ``missing_group``, ``missing_field``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.schema import GROUP_FIELDS, POSITIONAL_LAYOUT, SCALAR_COLUMNS, scalar_type
from cadenza.sources.files import qualifies

GROUPS = tuple(GROUP_FIELDS)
_RECORD_TABLE = "songs: struct<fields: array<string>, rows: array<array<string>>>"
_FILE_SCHEMA = ", ".join(
    f"{g} struct<{_RECORD_TABLE}" + (", artist_terms: array<string>" if g == "metadata" else "") + ">"
    for g in GROUPS)
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}
# JSON's insignificant whitespace.
_JSON_SPACE = " \t\n\r"

REASONS = ("empty", "not_utf8", "not_json", "missing_group", "missing_field")


def _text(content: Column) -> Column:
    return content.cast("string")


def parse_groups(files: DataFrame, content: str = "content") -> DataFrame:
    """``_utf8_ok``, ``_json_ok`` and one parsed struct column per group (``_g_<group>``) in place of the content."""
    text = _text(F.col(content))
    # The text is parsed inside an object with a second key: text after the first value breaks it or adds keys.
    framed = F.from_json(F.concat(F.lit('{"file":'), text, F.lit(',"end":{}}')), f"map<string, struct<{_FILE_SCHEMA}>>", _JSON_OPTIONS)
    json_ok = F.coalesce(F.size("_frame") == 2, F.lit(False)) & F.col("_opens")
    kept = [c for c in files.columns if c != content]
    # The parsed file leaves through a generator, so that no later step repeats the parse.
    out = (files.select(F.inline(F.array(F.struct(
               *kept, F.is_valid_utf8(text).alias("_utf8_ok"), F.btrim(text, F.lit(_JSON_SPACE)).startswith("{").alias("_opens"), framed.alias("_frame")))))
           .withColumn("_file", F.element_at("_frame", "file"))
           .withColumn("_json_ok", json_ok))
    for g in GROUPS:
        out = out.withColumn(f"_g_{g}", F.col("_file")[g])
    return out


def _songs(group: str) -> Column:
    return F.col(f"_g_{group}")["songs"]


def _row0(group: str) -> Column:
    return F.get(_songs(group)["rows"], 0)


def _has_rows(group: str) -> Column:
    return F.coalesce(F.size(_songs(group)["rows"]) > 0, F.lit(False))


def _field_index(group: str, name: str) -> Column:
    """Zero-based index of ``name`` in the group's record; -1 when absent."""
    return F.coalesce(F.array_position(_songs(group)["fields"], F.lit(name)), F.lit(0)) - 1


def _field_present(group: str, name: str) -> Column:
    idx = _field_index(group, name)
    return (idx >= 0) & F.coalesce(idx < F.size(_row0(group)), F.lit(False))


def _field_value(group: str, name: str) -> Column:
    raw = F.get(_row0(group), _field_index(group, name))
    dtype = scalar_type(name)
    if dtype.simpleString() == "string":
        return raw
    # Spark renders the non-finite tokens NaN and Infinity as quoted text.
    text = F.btrim(raw, F.lit('"'))
    if dtype.simpleString() != "int":
        return text.try_cast(dtype)
    number = text.try_cast("double")  # whole numbers may be written as 1999.0
    return F.when(number % 1 == 0, number.try_cast(dtype))


def _reason() -> Column:
    groups_ok = F.lit(True)
    for g in GROUPS:
        groups_ok = groups_ok & _has_rows(g)
    fields_ok = F.lit(True)
    for g, fields in GROUP_FIELDS.items():
        for name, _ in fields:
            fields_ok = fields_ok & _field_present(g, name)
    return (F.when(F.col("length") == 0, F.lit("empty"))
            .when(~F.col("_utf8_ok"), F.lit("not_utf8"))
            .when(~F.col("_json_ok"), F.lit("not_json"))
            .when(~groups_ok, F.lit("missing_group"))
            .when(~fields_ok, F.lit("missing_field")))


def decode_track_files(files: DataFrame, content: str = "content") -> DataFrame:
    """Decode every row of a corpus listing.

    Returns the 15 scalar catalogue columns, ``artist_terms`` (stored order,
    empty when absent), ``source_path``, ``source_modified``, ``length`` and
    ``reason`` (null for a decodable file).  Fields are matched by name (by slot:
    :mod:`cadenza.sources.slots`).  The caller filters on qualifying names first; see :func:`decode_qualifying`.
    """
    parsed = parse_groups(files, content)
    owner = {name: g for g, fields in GROUP_FIELDS.items() for name, _ in fields}
    columns = [_field_value(owner[c], c).alias(c) for c in SCALAR_COLUMNS]
    terms = F.coalesce(F.col("_g_metadata")["artist_terms"], F.array().cast("array<string>"))
    record = F.struct(
        *columns,
        terms.alias("artist_terms"),
        F.col("path").alias("source_path"),
        F.col("modification_time").alias("source_modified"),
        F.col("length"),
        _reason().alias("reason"),
    )
    # The record leaves through a generator.  A later filter on its fields
    # (such as ``reason IS NULL``) then stays above the parse instead of being
    # pushed below it with every JSON parse copied into the predicate, so each
    # file is parsed exactly once.
    return parsed.select(F.inline(F.array(record)))


def decode_qualifying(files: DataFrame, suffix: str = ".h5") -> DataFrame:
    """Decode the qualifying files of a listing (see :func:`decode_track_files`)."""
    return decode_track_files(files.where(qualifies("path", suffix)))


def decoded_rows(decoded: DataFrame) -> DataFrame:
    """The catalogue rows of the decodable files."""
    return decoded.where(F.col("reason").isNull()).drop("reason", "length")


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """``(path, length, reason)`` of the files that did not decode."""
    return decoded.where(F.col("reason").isNotNull()).select(
        F.col("source_path").alias("path"), "length", "reason")


def field_layout(files: DataFrame, suffix: str = ".h5") -> DataFrame:
    """``(path, layout_ok)`` for qualifying JSON track files whose three groups list fields.

    ``layout_ok`` holds when every position that positional decoding reads
    names the expected field; a position past the end is a mismatch.
    """
    parsed = parse_groups(files.where(qualifies("path", suffix)))
    has_fields = F.lit(True)
    ok = F.lit(True)
    for g, positions in POSITIONAL_LAYOUT.items():
        fields = _songs(g)["fields"]
        has_fields = has_fields & fields.isNotNull()
        for pos, name in positions:
            ok = ok & F.coalesce(F.get(fields, pos) == F.lit(name), F.lit(False))
    eligible = (F.col("length") > 0) & F.col("_utf8_ok") & F.col("_json_ok") & has_fields
    record = F.struct(F.col("path"), ok.alias("layout_ok"), eligible.alias("_eligible"))
    # Filter after a generator so the JSON parse is not copied into the predicate.
    return (parsed.select(F.inline(F.array(record)))
            .where(F.col("_eligible")).drop("_eligible"))

"""Decoding track files by slot, for corpora whose field names differ.

Seven fields of the track record have a fixed slot in their record table.  They are read from there, whatever
the field list calls them; the other fields go by name.  Files are parsed into Spark's VARIANT type,
which keeps text and numbers apart.  So when another layout puts a text into a number's slot, the file is
set aside instead of giving a wrong record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.schema import GROUP_FIELDS, POSITIONAL_LAYOUT, TRACK_DETAIL_COLUMNS, scalar_type
from cadenza.sources.files import qualifies

REASONS = ("empty", "not_utf8", "not_json", "missing_group", "missing_field", "wrong_type")
_NUMBER = r"^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"
_INT_RANGE = (-2**31, 2**31 - 1)


def single_object(text: Column) -> Column:
    """The VARIANT of a text that is one JSON object and nothing else; null for any other text.

    The text is parsed inside an object with a second key.  Where text follows the first value, that object
    breaks or does not have two keys.  An object that repeats a key counts as broken.
    """
    options = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
    frame = F.from_json(F.concat(F.lit('{"file":'), text, F.lit(',"end":0}')), "map<string, variant>", options)
    file = F.element_at(frame, "file")
    return F.when((F.size(frame) == 2) & F.schema_of_variant(file).startswith("OBJECT"), file)


def _value(group: str, name: str) -> Column:
    """The VARIANT of a field, by slot if it has one; null if the slot or name is missing."""
    row = F.col(f"_row_{group}")
    slot = next((i for i, field in POSITIONAL_LAYOUT[group] if field == name), None)
    if slot is not None:
        return F.get(row, F.lit(slot))
    place = F.array_position(F.col(f"_fields_{group}"), name)
    return F.when(place > 0, F.get(row, (place - 1).cast("int")))


def decode_by_slot(files: DataFrame, suffix: str = ".h5") -> DataFrame:
    """The 14-field track record, ``source_path``, ``length`` and ``reason`` of every qualifying file of a listing.

    ``reason`` is null for a decoded file, else the first that applies of ``REASONS``.  A field's null stays null.
    Text where a number belongs, a number where text belongs, and a year that isn't whole are ``wrong_type``.
    """
    text = F.col("content").cast("string")
    read = files.where(qualifies("path", suffix)).select(
        "path", "length", F.is_valid_utf8(text).alias("_utf8"), F.when(F.is_valid_utf8(text), single_object(text)).alias("_file"))
    # Each step leaves through a generator, so that no later one repeats the parse.
    groups = [column for g in GROUP_FIELDS for column in (
        F.try_variant_get("_file", F.lit(f"$.{g}.songs.rows[0]"), "array<variant>").alias(f"_row_{g}"),
        F.try_variant_get("_file", F.lit(f"$.{g}.songs.fields"), "array<string>").alias(f"_fields_{g}"))]
    read = read.select(F.inline(F.array(F.struct("path", "length", "_utf8", "_file"))))
    read = read.select(F.inline(F.array(F.struct("path", "length", "_utf8", F.col("_file").isNotNull().alias("_json"), *groups))))

    owner = {name: g for g, fields in GROUP_FIELDS.items() for name, _ in fields}
    found = read.select("path", "length", "_utf8", "_json",
                        F.forall(F.array(*[F.col(f"_row_{g}") for g in GROUP_FIELDS]), lambda r: r.isNotNull()).alias("_groups"),
                        *[_value(owner[c], c).alias(c) for c in TRACK_DETAIL_COLUMNS])
    columns, present, typed = [], F.lit(True), F.lit(True)
    for c in TRACK_DETAIL_COLUMNS:
        kind, wanted = F.schema_of_variant(c), scalar_type(c).simpleString()
        fits = kind == "STRING" if wanted == "string" else kind.rlike(_NUMBER)
        if wanted == "int":
            number = F.try_variant_get(c, F.lit("$"), "double")
            fits = fits & (number == F.floor(number)) & number.between(*_INT_RANGE)
        present = present & F.col(c).isNotNull()
        typed = typed & (fits | (kind == "VOID"))
        columns.append(F.try_variant_get(c, F.lit("$"), "double" if wanted == "int" else wanted).try_cast(wanted).alias(c))
    reason = (F.when(F.col("length") == 0, "empty").when(~F.col("_utf8"), "not_utf8").when(~F.col("_json"), "not_json")
              .when(~F.col("_groups"), "missing_group").when(~present, "missing_field").when(~typed, "wrong_type"))
    return found.select(F.inline(F.array(F.struct(F.col("path").alias("source_path"), *columns, "length", reason.alias("reason")))))

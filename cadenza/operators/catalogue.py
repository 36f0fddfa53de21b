"""Maintenance views of the append-only catalogue: versions, repeats and data quality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.columns import spelling_key
from cadenza.operators.cooccurrence import term_sets


def latest_versions(songs: DataFrame, key: str = "track_id", order: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value, all columns unchanged.

    ``row_number() == 1`` over a window lets Spark apply a per-partition group
    limit before the shuffle, so repeats and older versions are dropped early.
    Rows tied on ``order`` are copies of each other, so any of them is the answer.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return (songs.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def as_of(songs: DataFrame, when: datetime | str, key: str = "track_id",
          order: str = "ingested_at") -> DataFrame:
    """The catalogue as it stood at ``when``: latest version per key among rows up to then.

    The time filter is pushed into the Parquet scan.
    """
    return latest_versions(songs.where(F.col(order) <= F.lit(when).cast("timestamp")), key, order)


def duplicate_keys(songs: DataFrame, key: str = "track_id", version: str = "ingested_at") -> DataFrame:
    """Keys with more than one row: ``rows`` and ``versions`` (distinct ``version`` values)."""
    per_version = songs.groupBy(key, version).agg(F.count(F.lit(1)).alias("_c"))
    return (per_version.groupBy(key)
            .agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") > 1))


def column_quality(df: DataFrame) -> DataFrame:
    """Per column: ``rows``, ``nulls``, ``nans`` (doubles) and ``empties`` (strings and arrays).

    One aggregation pass over the table, then one row per column.  A string of
    spaces is not empty; a null is never also counted as NaN or empty.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    specs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.sum(F.when(c.isNull(), 1).otherwise(0)).alias(f"_n{i}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.sum(F.when(F.isnan(c), 1).otherwise(0)).alias(f"_x{i}"))
        else:
            aggs.append(F.lit(0).alias(f"_x{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.sum(F.when(c == F.lit(""), 1).otherwise(0)).alias(f"_e{i}"))
        elif isinstance(f.dataType, T.ArrayType):
            aggs.append(F.sum(F.when(F.size(c) == 0, 1).otherwise(0)).alias(f"_e{i}"))
        else:
            aggs.append(F.lit(0).alias(f"_e{i}"))
        specs.append((i, f.name))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(name).alias("column_name"),
        F.col("_rows").cast("long").alias("rows"),
        F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.col(f"_x{i}"), F.lit(0)).cast("long").alias("nans"),
        F.coalesce(F.col(f"_e{i}"), F.lit(0)).cast("long").alias("empties"),
    ) for i, name in specs])
    return wide.select(F.inline(rows))


def attribute_conflicts(songs: DataFrame, key: str = "artist_id",
                        attributes: Sequence[tuple[str, str]] = (
                            ("artist_name", "names"),
                            ("artist_hotttnesss", "hotttnesss_values"),
                            ("artist_familiarity", "familiarity_values"))) -> DataFrame:
    """Keys whose repeated per-row attributes take more than one distinct non-null value.

    NaN counts as one value.  Distinct counting runs as grouped partial
    aggregates on (key, value), so a hot artist's repeated values collapse
    before any shuffle.
    """
    counts = (songs.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("rows"),
                   *[F.count_distinct(a).alias(out) for a, out in attributes]))
    cond = F.lit(False)
    for _, out in attributes:
        cond = cond | (F.col(out) > 1)
    return counts.where(cond)


def history(songs: DataFrame, key: str = "track_id", order: str = "ingested_at",
            ignored: Sequence[str] = ("source_path",)) -> DataFrame:
    """Periods in which a key's values stayed the same: key, ``valid_from``, ``valid_to`` and the values.

    ``valid_to`` is the start of the key's next period, null for the last one.  A version starts a period when any
    column but ``ignored`` differs from the version before; NaN equals NaN and null equals only null.  Repeated rows
    never do, as they are copies.  Both window steps share one shuffle by key.
    """
    values = [c for c in songs.columns if c not in {key, order, *ignored}]
    w = Window.partitionBy(key).orderBy(order)
    before = F.lag(F.struct(*values)).over(w)
    starts = (songs.select(key, order, *values, (before.isNull() | ~before.eqNullSafe(F.struct(*values))).alias("_new"))
              .where("_new"))
    return starts.select(key, F.col(order).alias("valid_from"), F.lead(order).over(w).alias("valid_to"), *values)


def same_songs(songs: DataFrame) -> DataFrame:
    """``track_id, main_track_id, tracks``: the tracks whose song one artist has under several track ids.

    Tracks are the same song when artist and title agree, the title up to letter case and white space.  The smallest
    track id stands for the song.  Tracks without an artist or a title are left out.
    """
    current = latest_versions(songs.select("track_id", "artist_id", "title", "ingested_at"))
    named = (current.withColumn("_title", spelling_key("title"))
             .where(F.col("artist_id").isNotNull() & (F.col("_title") != "")))
    w = Window.partitionBy("artist_id", "_title")
    return (named.select("track_id", F.min("track_id").over(w).alias("main_track_id"),
                         F.count(F.lit(1)).over(w).alias("tracks")).where("tracks > 1"))


def artist_table(current: DataFrame) -> DataFrame:
    """One row per artist of the current tracks: figures, number of ``tracks`` and sorted tag set.

    The figures come together from the artist's latest track, ties going to the smallest track id.  Partial
    aggregates meet before the shuffle, so an artist with very many tracks costs no more there than others.
    """
    figures = ("artist_name", "artist_location", "artist_hotttnesss", "artist_familiarity")
    latest = F.struct(-F.unix_micros("ingested_at"), "track_id")
    rows = current.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.min_by(F.struct(*figures), latest).alias("_of"), F.count(F.lit(1)).alias("tracks"))
    return (rows.join(term_sets(current.select("artist_id", "artist_terms")), "artist_id")
            .select("artist_id", "_of.*", "tracks", "terms"))

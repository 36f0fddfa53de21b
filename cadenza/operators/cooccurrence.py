"""Genre-tag co-occurrence across artists.

An artist's term set is the distinct union of the tags on its tracks.  A pair
is two different terms of one set, ``term_a < term_b`` in code-point order,
and its count ``n`` is the number of artists whose set holds both.

Plan shape: the (artist, term) rows are deduplicated with a partial
aggregation before the shuffle, so a hot artist with many tracks contributes
only its distinct terms.  Pairs are generated from each artist's sorted set
without a join, and counted with another partial aggregation.  The total
used for shares is a one-row aggregate joined back to every pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.session import fresh_dir
from cadenza.sources.writers import stored


def _empty_terms():
    return F.array().cast(T.ArrayType(T.StringType()))


def artist_terms(df: DataFrame, key: str = "artist_id", terms: str = "artist_terms") -> DataFrame:
    """Distinct ``(key, term)`` rows over all rows with a non-null key and term."""
    return (df.where(F.col(key).isNotNull())
            .select(key, F.explode(terms).alias("term"))
            .where(F.col("term").isNotNull())
            .distinct())


def term_sets(df: DataFrame, key: str = "artist_id", terms: str = "artist_terms") -> DataFrame:
    """``(key, terms)``: each key's distinct terms, sorted; empty when it has none.

    ``collect_set`` runs as a partial aggregate, so duplicates collapse before
    the shuffle and one artist's set is only as large as its distinct terms.
    """
    exploded = (df.where(F.col(key).isNotNull())
                .select(key, F.explode_outer(terms).alias("term")))
    return exploded.groupBy(key).agg(
        F.coalesce(F.sort_array(F.collect_set("term")), _empty_terms()).alias("terms"))


def term_pairs(sets: DataFrame, key: str = "artist_id", terms: str = "terms") -> DataFrame:
    """``(key, term_a, term_b)`` for every 2-combination of each sorted set.

    ``posexplode`` gives each term its position; the partners are the later
    elements of the same sorted array, so ``term_a < term_b`` and no join or
    shuffle is needed.  A set of k terms yields k(k-1)/2 rows.
    """
    first = sets.select(key, terms, F.posexplode(terms).alias("_i", "term_a"))
    return first.select(
        key, "term_a",
        F.explode(F.slice(F.col(terms), F.col("_i") + 2, F.size(terms))).alias("term_b"))


def total_pairs(sets: DataFrame, terms: str = "terms", key: str = "artist_id") -> DataFrame:
    """One row: ``total`` pair occurrences (sum of k(k-1)/2) and the number of ``artists``."""
    k = F.size(terms).cast("long")
    # Each k(k-1) is even, so halving the 64-bit sum with a shift is exact.
    return sets.agg(
        F.coalesce(F.shiftright(F.sum(k * (k - 1)), 1), F.lit(0).cast("long")).alias("total"),
        F.count(key).alias("artists"))


def pair_counts(pairs: DataFrame) -> DataFrame:
    """``(term_a, term_b, n)``: artists per pair."""
    return pairs.groupBy("term_a", "term_b").agg(F.count(F.lit(1)).alias("n"))


def pair_shares(counts: DataFrame) -> DataFrame:
    """Add ``pct = 100 * n / total``, the total taken over all pairs.

    The total is a one-row aggregate of the same counts; joining a one-row
    table is a broadcast of fixed size, whatever the number of pairs.
    """
    total = counts.agg(F.sum("n").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .select("term_a", "term_b", "n",
                    (F.col("n") * F.lit(100.0) / F.col("_total")).alias("pct")))


def top_pairs(shares: DataFrame, k: int = 50) -> DataFrame:
    """The k pairs with the largest n, ties by term_a then term_b, ranked from 1.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge
    of at most k rows per partition.
    """
    top = shares.orderBy(F.desc("n"), F.asc("term_a"), F.asc("term_b")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("term_a"), F.asc("term_b"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "term_a", "term_b", "n", "pct")


def term_artist_counts(df: DataFrame, key: str = "artist_id",
                       terms: str = "artist_terms") -> DataFrame:
    """``(term, artists, tracks)`` for every term in some artist's set.

    ``artists`` counts the artists (non-null key) whose set holds the term;
    ``tracks`` counts the rows whose list holds it.  Both come from one
    exploded pass: each row's list is deduplicated first, so a row counts once
    per term, and the per-(term, artist) partial counts collapse a hot artist
    before the final shuffle by term.
    """
    rows = (df.select(key, F.explode(F.array_distinct(terms)).alias("term"))
            .where(F.col("term").isNotNull()))
    per_artist = rows.groupBy("term", key).agg(F.count(F.lit(1)).alias("_tracks"))
    return (per_artist.groupBy("term")
            .agg(F.count(key).alias("artists"), F.sum("_tracks").alias("tracks"))
            .where(F.col("artists") > 0))


def approx_top_pairs(pairs: DataFrame, k: int = 50, slots: int = 1 << 20, error: float = 0.0001) -> DataFrame:
    """The k most shared pairs with their counts ``n_est``, without a count for every pair.

    Pairs are first counted in a table of hashed slots, so memory and shuffle stay bounded by ``slots`` however many
    different pairs exist.  No pair is more frequent than its slot.  Then the pairs of the fullest slots
    are counted by themselves, and those of every further slot that could hold a pair more frequent than the k-th found by over
    ``error`` of all occurrences.  So the counts are exact, and a pair is missed only if it exceeds the k-th by less.
    ``pairs`` is read two or three times.
    """
    keyed = pairs.select("term_a", "term_b", F.pmod(F.xxhash64("term_a", "term_b"), F.lit(slots)).alias("slot"))
    spark = pairs.sparkSession
    held = stored(keyed.groupBy("slot").agg(F.count(F.lit(1)).alias("n")), fresh_dir(spark, "pair-slots"))
    total = held.agg(F.sum("n")).first()[0] or 0
    least = min((r["n"] for r in held.orderBy(F.desc("n")).limit(4 * k).collect()), default=0)

    def counted(least: float) -> DataFrame:
        full = held.where(F.col("n") >= least).select("slot")
        return top_pairs_of(keyed.join(F.broadcast(full), "slot", "left_semi").groupBy("term_a", "term_b").agg(F.count(F.lit(1)).alias("n_est")))

    def top_pairs_of(counts: DataFrame) -> DataFrame:
        return counts.orderBy(F.desc("n_est"), "term_a", "term_b").limit(k)

    found = counted(least).collect()  # k rows at most
    needed = (found[-1]["n_est"] if len(found) == k else 0) + int(error * total)
    if needed < least - 1:
        found = counted(needed + 1 if len(found) == k else 0).collect()
    return spark.createDataFrame(found, "term_a string, term_b string, n_est long")


def yearly_term_shares(df: DataFrame, year: str = "year", terms: str = "artist_terms") -> DataFrame:
    """Per year and tag: ``tracks`` carrying the tag and their ``share`` of the year's rows.

    A row counts once per tag however often its list repeats it.  Both counts
    are partial aggregates; the per-year totals are one row per year, joined
    back by year.
    """
    per_year = df.groupBy(year).agg(F.count(F.lit(1)).alias("_rows"))
    carried = (df.select(year, F.explode(F.array_distinct(terms)).alias("term"))
               .where(F.col("term").isNotNull())
               .groupBy(year, "term").agg(F.count(F.lit(1)).alias("tracks")))
    return (carried.join(per_year, year)
            .select(year, "term", "tracks", (F.col("tracks") / F.col("_rows")).alias("share")))

"""How the word use of sources differs, and the words that mark each source.

Texts are read once.  Every task counts its terms by fingerprint and writes the counts next to the terms'
strings.  From then on only the fixed-width columns are read and shuffled; strings are read again for the
terms that are frequent enough, to check their fingerprints, and for the rows of the result.

Two terms with one fingerprint would be counted as one.  The smallest and the largest string of each
fingerprint tell: where they differ, its terms are counted by their strings instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.textio import CHUNK_BYTES, piece_hashes, read_table, text_chunks
from cadenza.session import fresh_dir

#: A term counts from so many documents of its language on; terms reported for each source.
MIN_DOCS, TOP = 30, 50
#: Shares are whole numbers of this unit; so many occurrences are added to each term.
UNIT, SMOOTHING = 1_000_000_000, 5
#: Fingerprints that are sent to every task at most; more are joined by a shuffle.
BROADCAST_TERMS = 1_000_000
#: Terms of a block that the distances between sources are summed over at once.
BLOCK_TERMS = 2_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


def count_terms(texts: list[str], groups: np.ndarray,
                fingerprint: Callable[[np.ndarray, np.ndarray], np.ndarray] = piece_hashes) -> pa.Table:
    """``group``, ``print`` (the fingerprint), ``n`` (occurrences), ``docs`` and ``term`` of every term of the texts.

    A term is a run of A-Z, a-z and characters beyond ASCII; A-Z count as a-z.  Terms that share a fingerprint
    have rows of their own.
    """
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw)) + 1
    codes = _LOWER[np.frombuffer(b" ".join([*raw, b""]), np.uint8)]
    inside = np.concatenate([[False], _LETTER[codes], [False]])
    begins, ends = (np.flatnonzero(x) for x in (inside[1:] & ~inside[:-1], ~inside[1:] & inside[:-1]))
    if not len(begins):
        return pa.table({"group": pa.array([], "int64"), "print": pa.array([], "int64"), "n": pa.array([], "int64"),
                         "docs": pa.array([], "int64"), "term": pa.array([], "string")})
    lengths = ends - begins
    starts = np.cumsum(lengths) - lengths
    solid = codes[_LETTER[codes]]
    prints = fingerprint(solid, starts).view(np.int64)
    _, first, term = np.unique(prints, return_index=True, return_inverse=True)

    # Compare every occurrence with the first one of its fingerprint; the few that differ are told apart by their text.
    other = first[term]
    same = lengths == lengths[other]
    rows = np.flatnonzero(same & (other != np.arange(len(term))))
    for part in np.array_split(rows, max(1, len(rows) // 200_000)):
        own = lengths[part]
        step = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
        differs = solid[np.repeat(starts[part], own) + step] != solid[np.repeat(starts[other[part]], own) + step]
        same[part[np.repeat(np.arange(len(part)), own)[differs]]] = False
    texts_of, known = list(first), {}
    for i in np.flatnonzero(~same):
        key = (prints[i], bytes(solid[starts[i]:starts[i] + lengths[i]]))
        if key not in known:
            known[key] = len(texts_of)
            texts_of.append(i)
        term[i] = known[key]

    doc = np.searchsorted(np.cumsum(sizes), begins, side="right")
    per_doc, n = np.unique(doc * np.int64(len(texts_of)) + term, return_counts=True)
    doc, term = np.divmod(per_doc, len(texts_of))
    names, place = np.unique(groups, return_inverse=True)
    key, back = np.unique(place[doc] * np.int64(len(texts_of)) + term, return_inverse=True)
    group, term = np.divmod(key, len(texts_of))
    at = np.array(texts_of)[term]
    chosen = [bytes(solid[a:a + b]) for a, b in zip(starts[at].tolist(), lengths[at].tolist())]
    return pa.table({"group": names[group], "print": prints[at], "n": np.bincount(back, n).astype(np.int64),
                     "docs": np.bincount(back), "term": pa.array(chosen, pa.binary()).cast(pa.string())})


def _share(n: Column | str, total: str, terms: str) -> Column:
    """The whole-number share of a term that occurs ``n`` times; decimals, as products outgrow 64 bits."""
    wide = [F.col(c).cast("decimal(19,0)") if isinstance(c, str) else c.cast("decimal(19,0)") for c in (n, total, terms)]
    return F.call_function("div", (wide[0] + SMOOTHING) * F.lit(UNIT).cast("decimal(11,0)"), wide[1] + wide[2] * SMOOTHING) + 1


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over blocks of terms of the difference between every two sources of a language."""
    for batch in batches:
        for lang, unseen, places, shares in zip(*(batch.column(c) for c in ("lang", "unseen", "places", "shares"))):
            unseen = unseen.values.to_numpy(zero_copy_only=False)
            table = np.repeat(unseen[None], len(places), 0)
            size = np.array([len(x) for x in places.values.to_pylist()], np.int64)
            table[np.repeat(np.arange(len(size)), size), places.values.flatten().to_numpy()] = shares.values.flatten().to_numpy()
            yield pa.record_batch({"lang": [lang.as_py()] * len(unseen), "place": pa.array(np.arange(len(unseen)), "int32"),
                                   "sums": [np.abs(table - table[:, [s]]).sum(0) for s in range(len(unseen))]})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP,
                      fingerprint: Callable[[np.ndarray, np.ndarray], np.ndarray] = piece_hashes) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far each source is from the others, and its own terms.

    A language keeps the terms found in at least ``min_docs`` of its documents.  Each source, and the whole
    language, gives every kept term the share ``1 + UNIT * (n + 5) // (N + 5 * V)``, for ``n`` of its ``N``
    kept occurrences and ``V`` kept terms.  Part ``pair`` holds, for every other source of the language, the sum of
    differences over all kept terms.  Part ``term`` holds the ``top`` terms whose share exceeds the language's the
    most.  Equal values rank by item.

    Null texts, languages and sources count as empty.  A source without terms is compared like any other.  Copies of
    a document count each; other columns have no effect.  An empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Sources of a language are numbered; the report has a row for every two of them, so their list is small beside it.
    order = Window.partitionBy("lang").orderBy("source")
    groups = _stored(rows.select("lang", "source").distinct().withColumn("place", F.row_number().over(order) - 1)
                     .withColumn("group", F.xxhash64("lang", "source")), "sources")
    if groups.select("group").distinct().count() < groups.count():
        raise ValueError("two pairs of language and source share a fingerprint")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, CHUNK_BYTES):
            yield from count_terms(chunk.column("text").to_pylist(), chunk.column("group").to_numpy(), fingerprint).to_batches()

    cells = _stored(rows.select("text", F.xxhash64("lang", "source").alias("group"))
                    .mapInArrow(count, "group long, print long, n long, docs long, term string"), "terms")
    named = cells.join(F.broadcast(groups), "group")

    # Fingerprints with enough documents, and those of several terms.
    frequent = _stored(named.groupBy("lang", "print").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
                       .select("print").distinct(), "frequent")
    small = F.broadcast if frequent.count() <= BROADCAST_TERMS else lambda x: x
    texts = _stored(cells.select("print", "term").join(small(frequent), "print", "left_semi")
                    .groupBy("print").agg(F.min("term").alias("term"), F.max("term").alias("last")), "strings")
    shared = texts.where("term < last").select("print", F.lit(True).alias("shared"))
    if shared.limit(1).count():
        strings = named.join(shared, "print", "left").withColumn("own", F.when(F.col("shared"), F.col("term")).otherwise(""))
    else:
        strings = named.withColumn("own", F.lit(""))

    key = ["lang", "print", "own"]
    counts = (strings.join(small(frequent), "print", "left_semi").groupBy(*key, "place")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = _stored(counts.groupBy(*key).agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"),
                                            F.sort_array(F.collect_list(F.struct("place", "n"))).alias("found"))
                   .where(F.col("docs") >= min_docs), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = (kept.select("lang", F.inline("found")).groupBy("lang", "place").agg(F.sum("n").alias("total")))
    sources = _stored(groups.join(langs, "lang", "left").join(totals, ["lang", "place"], "left")
                      .fillna(0, ["terms", "lang_total", "total"]), "source-totals")
    each = (kept.select("lang", "print", "own", "lang_n", F.inline("found"))
            .join(F.broadcast(sources.select("lang", "place", "source", "total", "terms", "lang_total")), ["lang", "place"])
            .withColumn("p", _share("n", "total", "terms")))

    # Distances: blocks of terms as rows, with what a source gives to terms that it lacks.
    unseen = (sources.where("terms > 0").groupBy("lang")
              .agg(F.sort_array(F.collect_list(F.struct("place", _share(F.lit(0), "total", "terms").alias("p")))).alias("all"), F.max("terms").alias("terms"))
              .select("lang", F.col("all.p").alias("unseen"), F.ceil(F.col("terms") / BLOCK_TERMS).alias("blocks")))
    by_term = each.groupBy(*key).agg(F.collect_list(F.struct("place", "p")).alias("found"))
    blocks = (by_term.join(F.broadcast(unseen.select("lang", "blocks")), "lang")
              .groupBy("lang", F.pmod(F.xxhash64("print", "own"), "blocks").alias("block"))
              .agg(F.collect_list("found").alias("found"))
              .join(F.broadcast(unseen), "lang")
              .select("lang", "unseen", F.transform("found", lambda x: x["place"]).alias("places"), F.transform("found", lambda x: x["p"]).alias("shares")))
    sums = (blocks.mapInArrow(_distances, "lang string, place int, sums array<long>")
            .select("lang", "place", F.posexplode("sums").alias("to", "value"))
            .groupBy("lang", "place", "to").agg(F.sum("value").alias("value")))
    one, other = sources.select("lang", "source", "place"), sources.select("lang", F.col("source").alias("item"), F.col("place").alias("to"))
    pairs = (one.join(other, "lang").where("place <> to").join(sums, ["lang", "place", "to"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    # The leading terms by fingerprint, with all that tie for the last rank; their strings then settle the order.
    lead = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    above = (each.withColumn("value", F.col("p") - _share("lang_n", "lang_total", "terms")).where("value > 0")
             .withColumn("lead", F.rank().over(lead)).where(F.col("lead") <= top))
    terms = (above.join(texts.select("print", "term"), "print")
             .select("lang", "source", F.lit("term").alias("part"), F.when(F.col("own") != "", F.col("own")).otherwise(F.col("term")).alias("item"), "value"))
    final = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (pairs.unionByName(terms).withColumn("rank", F.row_number().over(final))
            .where((F.col("part") == "pair") | (F.col("rank") <= top)))


def document_source_terms(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of the documents differ in their use of words."""
    return source_divergence(read_table(spark, folder, "documents"))

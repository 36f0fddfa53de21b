"""Genre tags as a tree, from broad to narrow.

A tag is broader than another if more artists carry it and most artists of the other carry it too.  The parent of a
tag is the narrowest of its broader tags.  Parents always have more artists than their children, so there are no
circles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.cooccurrence import artist_terms
from cadenza.operators.joins import keys_for_join
from cadenza.session import fresh_dir
from cadenza.sources.writers import stored


def _roots(nodes: DataFrame, work: str) -> DataFrame:
    """``term, root_term, depth`` of every node with its ``parent_term``.

    Each pass doubles the distance that a tag looks upwards, so a tree of depth d takes about log2(d) passes.
    """
    up = nodes.select("term", F.coalesce("parent_term", "term").alias("root_term"), F.col("parent_term").isNotNull().cast("int").alias("depth"))
    n = 0
    while True:
        above = up.select(F.col("term").alias("root_term"), F.col("root_term").alias("next"), F.col("depth").alias("more"))
        up = stored(up.drop("more").join(above, "root_term").select("term", F.col("next").alias("root_term"), (F.col("depth") + F.col("more")).alias("depth"), "more"),
                    f"{work}/up-{n}")
        if not up.where("more > 0").limit(1).count():
            return up.drop("more")
        n += 1


def tag_tree(songs: DataFrame, least_artists: int = 10, percent: int = 80) -> DataFrame:
    """``term, artists, parent_term, root_term, depth`` of every tag that ``least_artists`` or more artists carry.

    ``percent`` of a tag's artists must carry a broader tag as well.  Ties for the parent go to the smallest tag.  A tag
    without a broader one has no parent, is its own root and has depth 0.
    """
    work = fresh_dir(songs.sparkSession, "tag-tree")
    carried = stored(artist_terms(songs), f"{work}/carried")
    counts = stored(carried.groupBy("term").agg(F.count(F.lit(1)).alias("artists")).where(F.col("artists") >= least_artists), f"{work}/counts")
    narrow = carried.join(keys_for_join(counts), "term")
    broad = narrow.select("artist_id", F.col("term").alias("broad"), F.col("artists").alias("broad_artists"))
    both = (narrow.join(broad, "artist_id").where(F.col("broad_artists") > F.col("artists"))
            .groupBy("term", "artists", "broad", "broad_artists").agg(F.count(F.lit(1)).alias("common")))
    parents = (both.where(F.col("common") * 100 >= F.col("artists") * percent).groupBy("term")
               .agg(F.min(F.struct("broad_artists", "broad"))["broad"].alias("parent_term")))
    nodes = stored(counts.join(parents, "term", "left"), f"{work}/nodes")
    return nodes.join(_roots(nodes, work), "term").select("term", "artists", "parent_term", "root_term", "depth")

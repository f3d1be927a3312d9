"""Mix sources to target weights by Pareto order sampling.

A source that should fill more of the mix than it holds is repeated: every
document gets the same number of certain whole copies. What is left over is a
sample of fixed size. Each document draws a random number and is ranked by its
odds divided by the odds of its inclusion; the first in that order are taken
until the source's target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from rockframe.llm.storage import cut

#: Ranks are first summed in this many buckets per source; only one bucket per source is then ordered row by row.
RANK_BUCKETS = 1 << 14
#: Exchanges by which a source may come nearer to its target after the draw.
EXCHANGES = 4


def word_count(text: str | Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], most_copies: float = 3.0) -> DataFrame:
    """Share the total of all sources by weight, none above ``most_copies`` times its size.

    ``sizes`` has one row ``source, source_size`` per source. Sources take the
    weights in code-point order, null last, and begin again when the weights run
    out. What a source cannot take goes to the others by weight: sources are
    filled in the order in which they reach their limit. Adds ``target``.
    """
    by_name, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("level", F.col("source").asc_nulls_last())
    limit = F.col("source_size") * most_copies
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("level", limit / F.col("weight"))
        # the common level if this source and all that come later stay below their limits
        .withColumn("rest", F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
        .withColumn("share", F.try_divide("rest", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))))
        .withColumn("common", F.max(F.when(F.col("share") <= F.col("level"), F.col("share"))).over(Window.partitionBy()))
        .withColumn("target", F.coalesce(F.least(limit, F.col("weight") * F.col("common")), limit).cast("double"))
        .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: list[float] = (5, 2, 1), most_copies: float = 3.0, seed: int = 17) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored. The mix is as large as the input, in words. Returns a row per input
    row: ``doc_id``, ``source``, ``size`` (words; 0 for null), ``source_size``,
    ``target`` (words the source should give) and ``copies``, at most
    ``most_copies`` rounded up. Documents without words are taken like others.
    The draw depends on the row and ``seed`` only, so reruns agree; equal rows
    are drawn together. Once drawn, up to ``EXCHANGES`` documents of a source are exchanged
    for others as long as that brings its words nearer to the target.
    """
    sized = cut(docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("doc_id", "source", "text", F.lit(seed)).alias("draw")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = cut(targets.withColumn("whole", F.floor(rate + 1e-12)).withColumn("part", F.greatest(rate - F.col("whole"), F.lit(0.0)))
                  .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size")))

    random = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    odds = lambda p: p / (1 - p)
    rank = F.when(F.col("part") > 0, odds(random) / odds(F.col("part")))
    ranked = (sized.join(targets, sized.source.eqNullSafe(targets.source)).drop(targets.source)
              .withColumn("rank", rank)
              # rank / (1 + rank) lies between 0 and 1 and keeps the order
              .withColumn("bucket", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_BUCKETS)))

    running = Window.partitionBy("source").orderBy("bucket")
    buckets = ranked.where("rank is not null").groupBy("source", "bucket", "wanted").agg(F.sum("size").alias("words"))
    edge = (buckets.withColumn("upto", F.sum("words").over(running)).where("upto >= wanted")
            .groupBy("source").agg(F.min_by(F.struct("bucket", (F.col("wanted") - F.col("upto") + F.col("words")).alias("left")), "bucket").alias("edge"))
            .select(F.col("source").alias("edge_source"), "edge.*").withColumnRenamed("bucket", "edge_bucket"))
    ranked = ranked.join(edge, ranked.source.eqNullSafe(edge.edge_source), "left")
    on_edge = (ranked.where("bucket = edge_bucket").groupBy("source", "rank", "left").agg(F.sum("size").alias("words"))
               .withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("rank")))
               # the row that reaches the target is taken if that brings the source nearer to it
               .where(F.col("upto") - F.col("words") / 2 <= F.col("left"))
               .groupBy("source").agg(F.max("rank").alias("last")).withColumnRenamed("source", "last_source"))
    taken = (F.col("rank").isNotNull() & (F.col("edge_bucket").isNull() | (F.col("bucket") < F.col("edge_bucket"))
                                          | ((F.col("bucket") == F.col("edge_bucket")) & (F.col("rank") <= F.col("last")))))
    ranked = cut(ranked.join(on_edge, ranked.source.eqNullSafe(on_edge.last_source), "left")
                 .select(*sized.columns, *(c for c in targets.columns if c != "source"), (F.col("part") > 0).alias("open"), F.coalesce(taken, F.lit(False)).alias("taken")))
    return (ranked.join(_corrections(ranked), "draw", "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("whole") + (F.col("taken") != F.coalesce("changed", F.lit(False))).cast("long")).alias("copies")))


def _corrections(ranked: DataFrame) -> DataFrame:
    """The draws that are to be changed, so that no source stays off its target for a few long documents.

    Up to ``EXCHANGES`` times, the source drops one draw, adds one, or both, whichever
    brings it nearest to its target. Draws of equal size are alike here, so a few of each
    size are enough.
    """
    gap = F.col("wanted") - F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0))
    gaps = cut(ranked.groupBy("source", "wanted").agg(gap.alias("gap")).select("source", "gap"))
    alike = Window.partitionBy("of", "taken", "words").orderBy("draw")
    sizes = (ranked.where("open").groupBy(F.col("source").alias("of"), "draw", "taken").agg(F.sum("size").alias("words"))
             .withColumn("n", F.row_number().over(alike)).where(F.col("n") <= EXCHANGES))
    nothing = gaps.select("*", F.lit(None).cast("long").alias("draw"), F.lit(0).cast("long").alias("words"), F.explode(F.array(F.lit(True), F.lit(False))).alias("taken"))
    pool = sizes.join(gaps, F.col("of").eqNullSafe(F.col("source"))).select(nothing.columns).unionByName(nothing).withColumn("changed", F.lit(False))
    for _ in range(EXCHANGES):
        pool = _exchange(pool)
    return pool.where("changed").select("draw", "changed")


def _exchange(pool: DataFrame) -> DataFrame:
    """Swap the pair of a taken and an open draw of each source that leaves the smallest gap. Null draws stand for none."""
    # What is dropped stands where the size would lie that fills the gap it leaves.
    pool = pool.withColumn("place", F.col("words") + F.when(F.col("taken"), F.col("gap")).otherwise(0.0))
    line = Window.partitionBy("source").orderBy("place", "taken", "draw")
    added = F.when(~F.col("taken"), F.struct("place", F.col("draw").alias("added")))
    near = {"below": F.last(added, ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, 0)),
            "above": F.first(added, ignorenulls=True).over(line.rowsBetween(0, Window.unboundedFollowing))}
    left = lambda c: F.col("place") - F.col(f"{c}.place")
    swap = lambda c: F.when(F.col("taken") & F.col(c).isNotNull(), F.struct(F.abs(left(c)).alias("off"), left(c).alias("left"), F.col("draw").alias("dropped"), F.col(f"{c}.added")))
    pool = pool.withColumns(near).withColumn("best", F.min(F.least(swap("below"), swap("above"))).over(Window.partitionBy("source")))
    pool = pool.withColumn("better", F.col("best.off") < F.abs("gap"))
    hit = F.coalesce(F.col("better") & ((F.col("draw") == F.col("best.dropped")) | (F.col("draw") == F.col("best.added"))), F.lit(False))
    return pool.select("source", F.when(F.col("better"), F.col("best.left")).otherwise(F.col("gap")).alias("gap"), "draw", "words",
                       (F.col("taken") != hit).alias("taken"), (F.col("changed") != hit).alias("changed"))

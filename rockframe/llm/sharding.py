"""Contiguous shards of near-equal bytes from a global prefix sum.

Documents are put in order of their id by a range partitioning. Each partition
reports its total; the totals before it give the position at which it starts, and
a running sum within the partition places every document. The positions are cut
at equal targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from rockframe.llm.storage import cut


def text_bytes(text: str | Column) -> Column:
    """UTF-8 bytes of a text and its line end; 1 for null."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Place documents, in order of ``doc_id``, in shards of near-equal total size.

    ``docs`` needs ``doc_id`` and a positive ``size``; its other columns are kept
    but for ``shard``, ``slot`` and ``offset``, which are replaced. Rows without
    an id come first; rows with equal ids follow each other in any order. Adds
    ``offset`` (bytes before the row, over all shards), ``shard`` (that of the
    row's middle byte, so that a shard's total is off by less than one row) and
    ``slot`` (position in the shard, from 0). With fewer rows than shards some
    shards are empty.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot", "offset")]
    order = [F.col("row.doc_id").asc_nulls_first(), F.col("tie")]
    placed = cut(docs.select(F.struct(*columns).alias("row"), F.xxhash64(*columns).alias("tie"), "size")
                 .repartitionByRange(*order).withColumn("part", F.spark_partition_id()))

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (placed.groupBy("part").agg(F.sum("size").alias("bytes"))
              .withColumn("start", F.coalesce(F.sum("bytes").over(before), F.lit(0)))
              .withColumn("total", F.sum("bytes").over(Window.partitionBy())).drop("bytes"))
    running = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    cuts = (placed.withColumn("upto", F.sum("size").over(running)).join(totals, "part")
            .withColumn("offset", F.col("start") + F.col("upto") - F.col("size"))
            .withColumn("shard", F.least(F.floor((F.col("offset") + F.col("size") / 2) * shards / F.col("total")), F.lit(shards - 1)).cast("int"))
            # position in the part's piece of the shard
            .withColumn("place", F.row_number().over(Window.partitionBy("part", "shard").orderBy("offset")) - 1))
    cuts = cut(cuts.drop("upto", "start", "total"))
    rows = cuts.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    first = rows.withColumn("first", F.coalesce(F.sum("rows").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (cuts.join(first.drop("rows"), ["shard", "part"])
            .select("row.*", "offset", "shard", (F.col("first") + F.col("place")).cast("long").alias("slot")))

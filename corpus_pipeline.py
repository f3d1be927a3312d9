"""Turn a table of documents into a training corpus, stage by stage.

Each stage gets the documents that the one before it kept. It returns them with
the columns of the input; the last returns them with their shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rockframe.llm.decontamination import find_contamination
from rockframe.llm.jaccard_join import near_duplicate_classes
from rockframe.llm.mixing import mix_sources
from rockframe.llm.quality_rules import judge_quality
from rockframe.llm.sharding import balanced_shards, text_bytes
from rockframe.llm.storage import remove, write_new


#: Stands for a missing id, so that tables can be joined by one plain key.
NO_ID = -(1 << 63)


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _only(docs: DataFrame, kept: DataFrame, once: bool = False) -> DataFrame:
    """Documents whose id is in ``kept``; with ``once``, equal texts of one id only once.

    Rows without an id stay or go together.
    """
    name = _unused(docs, "kept_id")
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias(name)
    found = docs.select("*", key).join(kept.select(key), name, "left_semi")
    return (found.dropDuplicates([name, "text"]) if once else found).select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject, so also those without text.

    Of several documents with one id, all stay if one is kept.
    """
    return _only(docs, judge_quality(docs).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates, once."""
    first = near_duplicate_classes(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return _only(docs, first, once=True)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    Documents without words hold none. Of several with one id, all stay if one holds none.
    """
    found = find_contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return _only(docs, found.where(F.size("hits") == 0))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and sample documents so that their sources reach their target weights.

    Documents without a source form one of their own. Those with one id are taken equally often.
    """
    key, times, copy = (_unused(docs, name) for name in ("mixed_id", "mixed_copies", "mixed_copy"))
    copies = mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(times))
    mixed = docs.join(copies, F.col("doc_id").eqNullSafe(F.col(key)))
    return mixed.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each document's shard. Copies of a document share one; a column ``shard`` is replaced."""
    sizes = docs.groupBy("doc_id").agg(F.sum(text_bytes("text")).alias("size"))
    key = _unused(docs, "placed_id")
    shards = balanced_shards(sizes).select(F.col("doc_id").alias(key), "shard")
    return docs.drop("shard").join(shards, F.col("doc_id").eqNullSafe(F.col(key))).drop(key)


STAGES = [
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``{root}/documents.parquet``; each is written and read again."""
    docs, before = spark.read.parquet(f"{root}/documents.parquet"), None
    for _, stage in STAGES:
        path = write_new(stage(spark, docs, root))
        if before:
            remove(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs

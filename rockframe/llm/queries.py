"""Reports over the text tables of a folder, one per operator.

Each takes the session and a folder holding ``{table}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rockframe.llm import (
    byte_pairs, collocations, decontamination, host_reputation, jaccard_join, licenses, mixing, quality_classifier, quality_rules,
    resampling, sharding, substring_dedup, toxicity,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that a mix by source weights takes."""
    mixed = mixing.mix_sources(_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are removed."""
    kept = substring_dedup.drop_repeated_passages(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontamination.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return quality_rules.judge_quality(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicate documents, by three-word shingles at a similarity of 0.9."""
    return jaccard_join.near_duplicate_classes(_table(spark, root, "documents"), percent=90, shingle_words=3)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and position of each document in eight shards of near-equal bytes."""
    rows = _table(spark, root, "documents").select("doc_id", sharding.text_bytes("text").alias("size"), F.crc32("text").alias("text_crc32"))
    return sharding.balanced_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "offset")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learned from two thirds of the labels."""
    return _judged(spark, root, quality_classifier.score_quality, folds=3, held_out=1, threshold=0.5)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document, learned from three quarters of the labels."""
    return _judged(spark, root, toxicity.score_toxicity, folds=4, held_out=2, threshold=0.3)


def _judged(spark: SparkSession, root: str, score, folds: int, held_out: int, threshold: float) -> DataFrame:
    held = F.crc32(F.col("doc_id").cast("string")) % folds == held_out
    return score(_table(spark, root, "documents"), _table(spark, root, "labels"), ~held).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


#: Addresses with a fixed verdict.
PAGE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each web page may be used, by fixed rules or the reputation of its host."""
    pages = _table(spark, root, "pages").withColumn("bad", host_reputation.looks_bad("url", "html"))
    return host_reputation.judge_pages(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict", "bad_bound")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the documents."""
    return licenses.find_licenses(_table(spark, root, "documents"))


def collocation_report(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep closest company."""
    return collocations.find_collocations(_table(spark, root, "documents")).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """A twentieth of the documents, drawn so that their phrases resemble those of the benchmark."""
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def token_round_trip(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Length and digest of each document's tokens, and the digest of the text they decode to."""
    ranks = byte_pairs.read_ranks(rank_file)
    texts = byte_pairs.decode_tokens(byte_pairs.encode_texts(_table(spark, root, "documents"), ranks), ranks)
    return texts.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(F.array_join("tokens", " "), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))

import os

import corpus_pipeline
from corpus import documents, odd_documents, sentence


def written(spark, scratch, name, rows):
    root = os.path.join(scratch, name)
    documents(spark, rows).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("b1", sentence(900, 30))], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_take_effect(spark, scratch):
    clean = [(i, sentence(i, 80), "en", "web") for i in range(300)]
    odd = [(1000, sentence(0, 80), "en", "web"), (1001, "too short", "en", "web"), (1002, f"{sentence(901, 60)} {sentence(900, 30)}", "en", "web"), (1003, None, None, None)]
    root = written(spark, scratch, "pipeline", clean + odd)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns
        docs = kept
    ids = {r.doc_id for r in docs.collect()}
    assert not ids & {1000, 1001, 1002, 1003} and len(ids) >= 290
    out = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in out} <= ids and {r.shard for r in out} == set(range(8))


def test_columns_named_like_the_helpers_pass_through(spark, scratch):
    root = written(spark, scratch, "pipeline-names", [(i, sentence(i, 80), "en", "web") for i in range(40)])
    names = ("kept_id", "KEPT_ID_", "mixed_id", "mixed_copies", "mixed_copy", "placed_id")
    docs = spark.read.parquet(f"{root}/documents.parquet").selectExpr("*", *(f"'own' AS {n}" for n in names))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, root)
        assert out.columns == docs.columns + ["shard"] * (name == "shards")
        assert {tuple(r) for r in out.select(*names).collect()} == {("own",) * len(names)}


def test_odd_and_empty_tables(spark, scratch):
    assert corpus_pipeline.run(spark, written(spark, scratch, "pipeline-odd", odd_documents())).count() > 0
    assert corpus_pipeline.run(spark, written(spark, scratch, "pipeline-none", [])).count() == 0


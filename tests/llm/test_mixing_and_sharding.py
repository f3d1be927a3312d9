import re
from collections import defaultdict

from corpus import documents, odd_documents, same_rows, sentence
from pyspark.sql import functions as F

from rockframe.llm.mixing import mix_sources, source_targets
from rockframe.llm.sharding import balanced_shards, text_bytes


def filled(sizes, weights, most=3.0):
    """Share again and again what sources at their limit leave over."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-6 and open_:
        share, left = left / sum(weight[s] for s in open_), 0.0
        for s in sorted(open_, key=names.index):
            target[s] += share * weight[s]
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


def test_targets_share_what_small_sources_cannot_take(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 500}, {"a": 1, "b": 2, "c": 3, "d": 9000, None: 4}, {"a": 0, "b": 7}, {"a": 0}, {"B": 50, "a": 100, "é": 200, None: 3000}):
        rows = spark.createDataFrame([*sizes.items()], "source string, source_size long")
        got = {r.source: r.target for r in source_targets(rows, (5, 2, 1)).collect()}
        want = filled(sizes, (5, 2, 1))
        assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-3 for s in want), sizes


def test_mix_reaches_its_targets(spark):
    rows = [(i, sentence(i, 5 + i % 90), "en", ("a", "b", "c", None)[(i % 13 > 1) + (i % 13 > 5) + (i % 13 > 11)]) for i in range(3000)]
    got = mix_sources(documents(spark, rows)).collect()
    assert {r.doc_id: r.size for r in got} == {r[0]: len(r[1].split()) for r in rows} and len(got) == len(rows)
    taken, target = defaultdict(int), {}
    for r in got:
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert all(abs(taken[s] - target[s]) <= 95 for s in target)
    assert abs(sum(target.values()) - sum(r["size"] for r in got)) < 1
    same_rows(mix_sources(documents(spark, rows).repartition(7)).collect(), got)


def test_no_exchange_brings_small_sources_nearer(spark):
    rows = [(i, sentence(i, 20 + i * i * 37 % 900), "en", f"s{i % 8}") for i in range(80)]
    sources = defaultdict(list)
    for r in mix_sources(documents(spark, rows)).collect():
        sources[r.source].append(r)
    for got in sources.values():
        wanted, size = got[0].target, sum(r["size"] for r in got)
        whole = int(wanted / size + 1e-12)
        left = wanted - sum(r.copies * r["size"] for r in got)
        dropped = [0] + [r["size"] for r in got if r.copies > whole]
        added = [0] + [r["size"] for r in got if r.copies == whole < 3]
        assert abs(left) <= min(abs(left + d - a) for d in dropped for a in added) + 1e-6


def test_inclusion_does_not_depend_on_length(spark):
    """Of a source of which half is wanted, about half of the short and of the long documents are taken."""
    rows = [(i, sentence(i, 10 if i % 2 else 60), "en", "a" if i % 4 < 3 else "b") for i in range(4000)]
    got = [r for r in mix_sources(documents(spark, rows), (1, 3)).collect() if r.source == "a"]
    share = lambda size: sum(r.copies for r in got if r["size"] == size) / sum(r["size"] == size for r in got)
    assert abs(share(10) - share(60)) < 0.08


def test_mix_of_odd_and_empty_tables(spark):
    got = mix_sources(documents(spark)).collect()
    same_rows([(r.doc_id, r["size"]) for r in got], [(r[0], len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))) for r in odd_documents()])
    assert mix_sources(documents(spark, [])).collect() == []
    assert [r.copies for r in mix_sources(documents(spark, [(1, None, "en", "a")])).collect()] in ([0], [1], [2], [3])


def test_shards_are_contiguous_and_balanced(spark):
    docs = documents(spark).withColumn("size", text_bytes("text"))
    for shards in (1, 3, 8):
        got = balanced_shards(docs.repartition(6), shards).orderBy("offset").collect()
        same_rows([(r.doc_id, r.text, r["size"]) for r in got], [(r[0], r[1], len((r[1] or "").encode()) + 1) for r in odd_documents()])
        at, slots, bytes_ = 0, defaultdict(list), defaultdict(int)
        for r in got:
            assert r.offset == at
            at += r["size"]
            slots[r.shard].append(r.slot)
            bytes_[r.shard] += r["size"]
        ids = [-1 if r.doc_id is None else r.doc_id for r in got]
        assert ids == sorted(ids) and [r.shard for r in got] == sorted(r.shard for r in got)
        assert all(s == [*range(len(s))] for s in slots.values())
        assert all(abs(b - at / shards) <= max(r["size"] for r in got) for b in bytes_.values())


def test_shards_of_an_empty_table_and_of_one_row(spark):
    docs = documents(spark, []).withColumn("size", F.lit(1).cast("long"))
    assert balanced_shards(docs).collect() == []
    one = balanced_shards(documents(spark, [(5, "a", None, None)]).withColumn("size", text_bytes("text")), 8).collect()
    assert [(r["size"], r.slot) for r in one] == [(2, 0)] and 0 <= one[0].shard < 8

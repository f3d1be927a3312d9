import re

from corpus import documents, odd_documents, same_rows, sentence

from rockframe.llm import decontamination

BENCHMARK = [
    ("a1", sentence(1, 40)), ("a1", sentence(1, 40)), ("b2", sentence(2, 120)[200:]), ("short", "one"), ("pair", "A, b!"), ("none", "?!"),
    ("null", None), ("same", sentence(1, 40).upper()), ("straße", "größer straße ärger"), ("w", "la " * 12), (None, sentence(7, 5)), ("missing", "never seen anywhere"),
]


def passages_found(rows, benchmark, length=10):
    """Compare every item window with every place of every document."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in benchmark:
        words = split(text)
        for k in range(max(1, len(words) - length + 1) if words else 0):
            windows.setdefault(tuple(words[k : k + length]), set()).add(item)
    out = []
    for i, text, *_ in rows:
        words, hits, items = split(text), set(), set()
        for window, sources in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hits.update(range(k, k + len(window)))
                    items |= sources - {None}
        out.append((i, len(words), sorted(hits), sorted(items)))
    return out


def found(spark, rows=None, benchmark=BENCHMARK):
    items = spark.createDataFrame(benchmark, "item_id string, text string").selectExpr("*", "1 AS doc_id")
    return decontamination.find_contamination(documents(spark, rows), items).collect()


def test_equals_a_comparison_of_all_windows(spark):
    same_rows(found(spark), passages_found(odd_documents(), BENCHMARK))


def test_a_large_benchmark_in_blocks_gives_the_same(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    same_rows(found(spark), passages_found(odd_documents(), BENCHMARK))


def test_empty_tables(spark):
    assert found(spark, []) == []
    same_rows(found(spark, benchmark=[]), passages_found(odd_documents(), []))

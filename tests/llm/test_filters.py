"""Quality rules, host reputation and licence notices."""

import re
import textwrap
from collections import Counter

import pytest
from corpus import documents, odd_documents, same_rows, sentence
from pyspark.sql import functions as F

from rockframe.llm.host_reputation import host_bounds, judge_pages, looks_bad, with_host
from rockframe.llm.licenses import LICENSE_NOTICES, find_licenses
from rockframe.llm.quality_rules import judge_quality


def counted(text):
    text = text or ""
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    words = split(text)
    runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often, lines = Counter(runs), [x for x in text.split("\n") if split(x)]
    repeated = {k + i for k, run in enumerate(runs) if often[run] > 1 for i in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics(spark):
    rows = odd_documents() + [(200, "a b c\na b c\n \n\na b c \nx # y | z <a b c>\n" * 3, "en", "web")]
    got = judge_quality(documents(spark, rows)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    want = [(r[0], *(c := counted(r[1])), c[0] < 50 or 100 * c[4] > 50 * c[0]) for r in rows]
    same_rows(got, want)


def test_outliers_go_and_ordinary_documents_stay(spark):
    ordinary = [(i, sentence(i, 60 + i % 100), ("en", "de")[i % 2], "web") for i in range(1500)]
    symbols = [(5000 + i, " ".join(f"{w} #|$" for w in sentence(i, 80).split()), "en", "web") for i in range(60)]
    glued = [(6000 + i, " ".join("".join(sentence(i * 99 + k, 12).split()) for k in range(70)), "de", "web") for i in range(60)]
    kept = {r.doc_id: r.kept for r in judge_quality(documents(spark, ordinary + symbols + glued)).collect()}
    assert not any(kept[r[0]] for r in symbols + glued)
    assert sum(kept[r[0]] for r in ordinary) >= 0.98 * len(ordinary)
    assert judge_quality(documents(spark, [])).collect() == []


def test_small_sources_are_judged_together_and_row_order_does_not_matter(spark):
    rows = [(i, sentence(i, 60 + i % 100), ("en", "de")[i % 10 == 0], ("web", None)[i % 7 == 0]) for i in range(600)]
    docs = documents(spark, rows)
    got = judge_quality(docs, least_docs=80).select("doc_id", "judged_with", "kept").collect()
    assert {r.judged_with for r in got} == {'{"lang":"en","source":"web"}', "all"}
    assert {r.judged_with for r in judge_quality(docs, least_docs=1000).collect()} == {"all"}
    same_rows(judge_quality(docs.orderBy(F.desc("doc_id")).repartition(5), least_docs=80).select("doc_id", "judged_with", "kept").collect(), got)


RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"))


def test_rules_by_longest_match(spark):
    urls = {
        "https://WWW.Example.com/en/a?x#y": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "http://a.b.example.com/en/": ("a.b.example.com", "/en/", "example.com/en/", "block"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?en/": ("example.com", "", None, "allow"),
        "http://shop.net/es/1": ("shop.net", "/es/1", "net/es/", "block"),
        "net/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://a.org/u://b.net/es/#": ("a.org", "/u://b.net/es/", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string").selectExpr("*", "CAST(null AS boolean) AS bad", "'z' AS host", "'z' AS rule", "1 AS n")
    got = judge_pages(pages, RULES).select("page_id", "host", "path", "rule", "verdict").collect()
    same_rows(got, [(i, *v) for i, v in enumerate(urls.values())])


def test_few_outcomes_are_drawn_towards_the_domain(spark):
    pages = [(f"http://h{i}.bad.org/", i % 10 > 0) for i in range(200)] + [(f"http://h{i}.good.org/", i % 50 == 0) for i in range(200)]
    pages += [("http://new.bad.org/", None), ("http://new.good.org/", None), ("http://one.good.org/", True), ("http://10.0.0.1/", False)] + [("http://known.bad.org/", False)] * 60
    hosts = with_host(spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, bad boolean"))
    bound = {r.host: r.bad_bound for r in host_bounds(hosts).collect()}
    assert all(0 <= b <= 1 for b in bound.values())
    assert bound["new.bad.org"] > bound["new.good.org"]
    assert bound["one.good.org"] < 0.5 and bound["known.bad.org"] < 0.2 and bound["h1.bad.org"] > bound["h1.good.org"]


def test_outcome_of_a_page(spark):
    rows = [("http://casino.org/", None, True), ("http://a.org/", "<p>plain words of a page</p>", False), ("http://a.org/", "<b>$$$ ### $$$</b> *", True),
            (None, None, None), (None, "plain words", False), ("http://a.org/", None, False)]
    got = spark.createDataFrame(rows, "url string, html string, want boolean").select("want", looks_bad("url", "html").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def dice(a, b):
    grams = lambda t: {*zip(w := re.sub(r"[\W_]+", " ", t.lower()).split(), w[1:])}
    a, b = grams(a), grams(b)
    return 2 * len(a & b) / (len(a) + len(b)) if a and b else 0.0


@pytest.mark.parametrize("similarity", [0.6, 0.8, 1.0])
def test_notices_equal_a_comparison_with_every_template(spark, similarity):
    texts = [
        "Some text here.\nLicensed under the MIT License.\nMore text", "licensed  UNDER the -- mit license", "Licensed under a MIT License", None, "", "MIT",
        "It works. This work is licensed under the GNU General Public License, version 3. It goes on.", "Licensed under CC BY-SA 4.0\r\nLicensed under CC BY 4.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files",
    ]
    rows = [(i, t, "en", "web") for i, t in enumerate(texts)]
    want = []
    for i, text in enumerate(texts):
        for k, part in enumerate(re.split(r"\r\n|\n|(?<=[.!?])[ \t]+(?=[A-Z])", text) if text is not None else []):
            best = max((dice(part, t), -n, name) for n, (name, t) in enumerate(sorted(LICENSE_NOTICES)))
            if best[0] >= similarity:
                want.append((i, k, best[2], round(best[0], 9), part))
    got = find_licenses(documents(spark, rows), similarity=similarity).collect()
    same_rows([(r.doc_id, r.passage, r.license, round(r.similarity, 9), r.notice) for r in got], want)
    assert want and find_licenses(documents(spark, [])).collect() == []


def test_notices_over_several_lines(spark):
    """Licence texts as they stand in files: wrapped, indented, and between other lines."""
    full = {(name, len(text)): text for name, text in LICENSE_NOTICES if len(text) > 150}
    for width in (60, 78, 10_000):
        rows = [(i, f"Some words before it\n\n{textwrap.fill(text, width, initial_indent='  ')}\n\nand others after it", "en", "web") for i, text in enumerate(full.values())]
        got = find_licenses(documents(spark, rows)).collect()
        same_rows([(r.doc_id, r.passage, r.license, r.similarity) for r in got], [(i, 2, name, 1.0) for i, (name, _) in enumerate(full)])


def test_unclosed_tags_and_scripts_of_a_long_page_are_read_once(spark):
    # Made-up pages of a megabyte; reading on from every "<" would take hours.
    rows = [("http://a/", "word " + "<" * 1_000_000, True), ("http://a/", "plain words " * 9 + "<script " * 125_000, False), ("http://a/", "words <b>here</b> & there <script>$$$$$$", False)]
    got = spark.createDataFrame(rows, "url string, html string, want boolean").select("want", looks_bad("url", "html").alias("got")).collect()
    assert all(r.got == r.want for r in got)

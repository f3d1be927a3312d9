"""Small made-up documents with the oddities that real corpora hold."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string"
WORDS = [f"w{i}" for i in range(400)]


def sentence(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def odd_documents() -> list[tuple]:
    """Exact and near copies, shared passages, repeats within a text, nulls, empty and very short texts."""
    shared, base = sentence(1, 40), sentence(2, 120)
    near = base.split()
    near[60] = "changed"
    rows = [
        (1, base, "en", "web"), (2, base, "en", "web"), (3, " ".join(near), "en", "news"),
        (4, f"{sentence(3, 30)} {shared} {sentence(4, 20)}", "en", "web"),
        (5, f"{shared} {sentence(5, 60)}", "de", "web"),
        (6, f"{sentence(6, 10)}\n{shared}\t{sentence(7, 5)} {shared}", None, "news"),
        (7, "", "en", "web"), (8, None, "en", None), (9, " \t\r\n", "en", "web"), (10, "one", "en", "web"), (11, "One", None, None),
        (12, "a b", "en", "web"), (13, "A  b", "en", "web"), (14, "la " * 200, "en", "web"), (15, "la " * 201, "en", "web"),
        (16, "größer\u00a0straße Ärger \u2028 ñandú " * 9, "de", "books"), (17, "x\x00y\x0bz " * 20, "en", "books"),
        (18, shared.upper(), "en", "books"), (18, shared.upper(), "en", "books"), (19, base, "en", "books"), (19, shared, "en", "books"),
        (None, f"{shared} no id", "en", "web"), (None, None, None, None),
    ]
    return rows + [(100 + i, sentence(100 + i, 20 + 7 * i), "en", ("web", "news", "books")[i % 3]) for i in range(25)]


def documents(spark, rows=None):
    """The rows as a table with further columns whose names the operators also use."""
    docs = spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA)
    names = ("n_words", "hits", "items", "copies", "node", "component", "starts", "group", "x", "distance", "row", "part", "draw", "score", "label", "version", "kept")
    return docs.selectExpr("*", *(f"'other' AS {n}" for n in names))


def key(row) -> tuple:
    return tuple((v is not None, str(type(v)), v) for v in row)


def same_rows(got, want) -> None:
    assert sorted(map(tuple, got), key=key) == sorted(map(tuple, want), key=key)

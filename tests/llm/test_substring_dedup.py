import re

import pytest
from corpus import documents, odd_documents, same_rows

from rockframe.llm import substring_dedup

BLANK = r"[^\x20\x09-\x0D]+"


def without_repeats(rows, length):
    """Look up every window of every text in a dictionary of the smallest id that holds it."""
    first, out = {}, []
    order = lambda i: float("inf") if i is None else i
    texts = [(r[0], re.findall(BLANK, r[1] or "")) for r in rows]
    for i, words in texts:
        for k in range(len(words) - length + 1):
            window = tuple(words[k : k + length])
            first[window] = min(first.get(window, float("inf")), order(i))
    for i, words in texts:
        gone = {p for k in range(len(words) - length + 1) if first[tuple(words[k : k + length])] < order(i) for p in range(k, k + length)}
        out.append((i, " ".join(w for p, w in enumerate(words) if p not in gone), len(words), len(gone)))
    return out


@pytest.mark.parametrize("length", [2, 13])
def test_equals_a_lookup_of_every_window(spark, length):
    rows = odd_documents()
    got = substring_dedup.drop_repeated_passages(documents(spark).repartition(5), length).collect()
    same_rows(got, without_repeats(rows, length))


def test_small_groups_and_packets_give_the_same(spark, monkeypatch):
    """Common beginnings get longer prefixes, and passages meet from many packets."""
    monkeypatch.setattr(substring_dedup, "GROUP_SUFFIXES", 100)
    monkeypatch.setattr(substring_dedup, "PACKET_SUFFIXES", 50)
    rows = odd_documents()
    same_rows(substring_dedup.drop_repeated_passages(documents(spark).repartition(4)).collect(), without_repeats(rows, 13))


def test_positions_pack_and_unpack():
    import numpy as np

    at = np.array([0, 1, 254, 509, 510, 765, 100_000])
    assert (substring_dedup._unpack(substring_dedup._pack(at)) == at).all()


def test_empty_table(spark):
    assert substring_dedup.drop_repeated_passages(documents(spark, [])).collect() == []

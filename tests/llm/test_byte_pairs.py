import hashlib
import itertools
import os
import sys
import weakref

import numpy as np
import tiktoken
from corpus import documents, odd_documents, same_rows
from hypothesis import given, settings, strategies as st

from rockframe.llm import byte_pairs
from rockframe.llm.byte_pairs import Transducer, decode_tokens, decoded, encode_texts, merged, read_ranks
from rockframe.llm.queries import token_round_trip

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = read_ranks()
KNOWN = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})
TRANSDUCER = Transducer(RANKS)


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.text("abehinorst' ", max_size=60), st.text("a -=\n\t \x1c1ü", max_size=80)))
def test_tokens_equal_those_of_the_tokenizer_library(text):
    assert TRANSDUCER.encode(text).tolist() == KNOWN.encode_ordinary(text)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("abehinorst' \n.ü", max_size=60)))
def test_texts_encoded_together_do_not_touch(texts):
    assert TRANSDUCER.encode_all(texts).to_pylist() == [KNOWN.encode_ordinary(text) for text in texts]


def test_different_words_are_encoded_side_by_side():
    """The number of calls grows with the states, not with the words."""
    words, calls = ["".join(word) for word in itertools.product("ab", repeat=13)], []
    text, transducer = " ".join(words), Transducer(RANKS)
    before = sys.getprofile()
    sys.setprofile(lambda frame, event, arg: calls.append(frame.f_code.co_name) if event == "call" else None)
    try:
        ids = transducer.encode(text)
    finally:
        sys.setprofile(before)
    assert ids.tolist() == KNOWN.encode_ordinary(text) and len(calls) < len(words)


def test_an_unused_transducer_is_freed_at_once():
    transducer = Transducer({bytes([b]): b for b in range(256)})
    transducer.encode("some words")
    left = weakref.ref(transducer)
    del transducer
    assert left() is None


def test_tokens_equal_the_definition_for_a_small_vocabulary():
    """With few merges, ties and repeated pairs decide more often."""
    ranks = {bytes([b]): b for b in range(256)}
    for token in (b"aa", b"ab", b"aab", b"ba", b"bab", b"aaaa", b"abba"):
        ranks[token] = len(ranks)
    transducer = Transducer(ranks)
    for k in range(1, 1 << 12):
        word = format(k, "b").replace("0", "a").replace("1", "b")
        assert transducer.encode(word).tolist() == [ranks[t] for t in merged(ranks, word.encode())]


def test_long_texts_are_cut_without_effect(monkeypatch):
    texts = ["la  la \n la, " * 300, "a" * 5000, " " * 999 + "x", "wort für wort " * 200]
    monkeypatch.setattr(byte_pairs, "AT_ONCE", 50)
    monkeypatch.setattr(byte_pairs, "MOST_PIECES", 3)
    for text in texts:
        ids = TRANSDUCER.encode(text)
        assert ids.tolist() == KNOWN.encode_ordinary(text) and "".join(decoded(TRANSDUCER.tokens, ids)) == text


def test_characters_cut_between_parts_are_whole(monkeypatch):
    monkeypatch.setattr(byte_pairs, "AT_ONCE", 1)
    tokens = {k: bytes([k]) for k in range(256)}
    ids = np.frombuffer("a€𝄞é".encode(), np.uint8)
    assert "".join(decoded(tokens, ids)) == "a€𝄞é" and "".join(decoded(tokens, ids[:-1])) == "a€𝄞�"


def test_round_trip_of_odd_texts(spark):
    got = decode_tokens(encode_texts(documents(spark), RANKS), RANKS).collect()
    same_rows([(r.doc_id, r.tokens, r.text) for r in got], [(r[0], KNOWN.encode_ordinary(r[1] or ""), r[1] or "") for r in odd_documents()])
    assert encode_texts(documents(spark, []), RANKS).collect() == []


def test_report_holds_digests(spark, scratch):
    documents(spark).write.parquet(f"{scratch}/tokens/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = [(r[0], len(ids := KNOWN.encode_ordinary(r[1] or "")), digest(" ".join(map(str, ids))), digest(r[1] or "")) for r in odd_documents()]
    same_rows(token_round_trip(spark, f"{scratch}/tokens", os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)).collect(), want)

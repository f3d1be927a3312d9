"""Phrases whose words stand together far more often than apart.

Frequent phrases are found length by length. A phrase can only be frequent if it
is so without its last word and without its first. So the frequent phrases of one
length are compiled into a double-array trie, which every task gets. The task
moves all positions of its texts through the trie at once, word by word, and where
a phrase has ended and the next position begins one too, it counts the word that
follows. The sums over all tasks give the frequent phrases that are one word longer.

A trie holds at most ``BLOCK`` phrases. More are dealt out to several tries, one
job each, so what a task has to hold does not grow with the corpus.

Words travel as 64-bit fingerprints of language and word; two frequent words of one
language that share a fingerprint would be counted as one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from xxhash import xxh64_intdigest

from rockframe.llm.storage import remove, write_new
from rockframe.llm.words import windows

#: Phrases in one trie.
BLOCK = 500_000
#: Words coded together.
CHUNK_WORDS = 400_000
#: Chunks that a task reads or writes at a time.
GROUP_ROWS = 16
#: Beginnings of frequent phrases are marked in a table of this many places. A shared place costs work, no result.
PLACES = 1 << 22
#: Stands for the end of a piece of text. No word, since it ends pieces itself.
END = "."
#: Tabs part words as blanks do; these characters and line breaks end a piece.
_MARKS = bytes.maketrans(b"\t,;:!?\n\v\f\r", b" .........")
_FREQUENT = "id long, lang string, phrase string, f long, keys array<long>"


def _coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one language as numbers of words in a list of the words that occur."""
    for batch in batches:
        langs = batch.column("lang").fill_null("und").dictionary_encode()
        texts = batch.column("text").cast(pa.binary())
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows, words = np.flatnonzero(langs.indices.to_numpy() == code), []
            for row in rows:
                words += (texts[row].as_py() or b"").lower().translate(_MARKS).replace(b".", b" . ").split()
                words.append(b".")
                if len(words) >= CHUNK_WORDS or row == rows[-1]:
                    yield _chunk(lang, words)
                    words = []


def _chunk(lang: str, words: list[bytes]) -> pa.RecordBatch:
    coded = pa.array(words, pa.string()).dictionary_encode()
    ids, own = coded.indices.to_numpy(), coded.dictionary
    lists = {name: pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), pa.array(row)) for name, row in (("words", own), ("counts", np.bincount(ids)))}
    return pa.RecordBatch.from_pydict({"lang": [lang], "ids": [ids.tobytes()], **lists})


def _keys(lang: str, words: pa.Array) -> np.ndarray:
    """Fingerprints of words of one language, as Spark's ``xxhash64`` of language and word."""
    seed = xxh64_intdigest(lang.encode(), 42)
    return np.fromiter((xxh64_intdigest(w, seed) for w in words.cast(pa.binary()).to_pylist()), np.uint64, len(words)).view(np.int64)


class DoubleArray:
    """A trie in two arrays: from state s, symbol c leads to ``base[s] + c`` if that place says it belongs to s.

    ``paths`` holds one row of symbols (whole numbers from 1) for each phrase.
    ``phrase_at`` gives the row that ends in a state.
    """

    def __init__(self, paths: np.ndarray) -> None:
        order = np.lexsort(paths.T[::-1])
        paths, self.width = paths[order], int(paths.max(initial=0)) + 1
        self.base, self.owner, self.low = np.zeros(self.width, np.int64), np.full(self.width, -1, np.int64), 1
        states, fresh = np.zeros(len(paths), np.int64), np.arange(len(paths)) == 0
        for symbols in paths.T:
            fresh = fresh | np.concatenate([[True], symbols[1:] != symbols[:-1]])[: len(paths)]
            self._place(states[fresh], symbols[fresh])
            states = self.base[states] + symbols
        self.phrase_at = np.full(len(self.base), -1, np.int64)
        self.phrase_at[states] = order

    def _place(self, states: np.ndarray, symbols: np.ndarray) -> None:
        """Find room for the symbols that follow each state. ``states`` has equal ones together."""
        first = np.flatnonzero(np.concatenate([[True], states[1:] != states[:-1]])[: len(states)])
        sizes = np.diff(np.append(first, len(states)))
        for k in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            own, base = symbols[first[k]:first[k] + sizes[k]], self.low
            tried = max((1 << 16) // len(own), 1)
            while True:
                self._reach(base + tried + self.width)
                fits = np.flatnonzero((self.owner[np.arange(base, base + tried)[:, None] + own] < 0).all(axis=1))
                if len(fits):
                    break
                base += tried
            self.low = base = base + int(fits[0])
            self.base[states[first[k]]], self.owner[base + own] = base, states[first[k]]
        # A single symbol fits anywhere: fill the gaps.
        single = first[sizes == 1]
        self._reach(len(self.owner) + len(single))
        free = np.flatnonzero(self.owner[self.width:] < 0)[: len(single)] + self.width
        self.base[states[single]], self.owner[free] = free - symbols[single], states[single]
        self._reach(int(self.base.max()) + self.width)

    def _reach(self, size: int) -> None:
        if (more := size - len(self.base)) > 0:
            more = max(more, len(self.base) // 2)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.owner = np.append(self.owner, np.full(more, -1, np.int64))

    def phrases(self, symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions from which ``length`` symbols are a phrase and one more follows, and the phrase of each."""
        at = np.arange(max(len(symbols) - length, 0))
        states = np.zeros(len(at), np.int64)
        for step in range(length):
            after = self.base[states] + symbols[at + step]
            alive = self.owner[after] == states
            at, states = at[alive], after[alive]
        return at, self.phrase_at[states]


def _marks(phrases: DataFrame, length: int) -> np.ndarray:
    """Places of all ``phrases``, whichever trie they are in."""

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys").flatten().to_numpy().view(np.uint64)
            found = np.unique(windows(keys, length)[::length] % PLACES)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64))], ["place"])

    marks = np.zeros(PLACES, bool)
    marks[phrases.select("keys").mapInArrow(places, "place long").distinct().toArrow()["place"].to_numpy()] = True
    return marks


def _longer(coded: DataFrame, phrases: pa.Table, length: int, marks: np.ndarray, least: int) -> DataFrame:
    """Words that follow one of ``phrases`` and end a marked one ``least`` times or more: ``id, next, f``.

    Most pairs are rare, and all of them are shuffled. So they carry the phrase's place in
    the block, a small number that compresses well, and only frequent ones get its ``id``.
    """
    keys = phrases["keys"].combine_chunks().flatten().to_numpy()
    alphabet = np.unique(keys)
    trie = DoubleArray((np.searchsorted(alphabet, keys) + 1).reshape(-1, length))
    shared = coded.sparkSession.sparkContext.broadcast((trie, alphabet, phrases["id"].to_numpy(), marks))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, alphabet, _, marks = shared.value
        for batch in batches:
            for lang, ids, words in zip(*(batch.column(c) for c in ("lang", "ids", "words"))):
                ids, keys = np.frombuffer(ids.as_py(), np.int32), _keys(lang.as_py(), words.values)
                place = np.minimum(np.searchsorted(alphabet, keys), len(alphabet) - 1)
                at, phrase = trie.phrases(np.where(alphabet[place] == keys, place + 1, 0)[ids], length)
                able = marks[windows(keys.view(np.uint64)[ids], length)[at + 1] % PLACES]
                pairs, n = np.unique(phrase[able] * len(keys) + ids[at + length][able], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array((pairs // len(keys)).astype(np.int32)), pa.array(keys[pairs % len(keys)]), pa.array(n)], ["place", "next", "f"])

    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = shared.value[2][batch.column("place").to_numpy()]
            yield pa.RecordBatch.from_arrays([pa.array(ids), batch.column("next"), batch.column("f")], ["id", "next", "f"])

    pairs = coded.select("lang", "ids", "words").mapInArrow(count, "place int, next long, f long").groupBy("place", "next").agg(F.sum("f").alias("f"))
    return pairs.where(F.col("f") >= least).mapInArrow(name, "id long, next long, f long")


def frequent_phrases(coded: DataFrame, least: int, longest: int) -> list[str]:
    """Write the phrases of 1 to ``longest`` words that occur ``least`` times in a language, one table for each length."""
    spark = coded.sparkSession
    words = coded.select("lang", F.inline(F.arrays_zip("words", "counts"))).groupBy("lang", F.col("words").alias("phrase")).agg(F.sum("counts").alias("f"))
    words = words.where((F.col("f") >= least) & (F.col("phrase") != END)).withColumn("id", F.xxhash64("lang", "phrase"))
    paths = [write_new(words.select("id", "lang", "phrase", "f", F.array("id").alias("keys")))]
    words = spark.read.schema(_FREQUENT).parquet(paths[0])
    after = words.select(F.col("id").alias("next"), F.col("phrase").alias("word"))
    for length in range(1, longest):
        known, found = spark.read.schema(_FREQUENT).parquet(paths[-1]), []
        blocks, marks = -(-known.count() // BLOCK), _marks(known, length)
        for block in range(blocks):
            # The hash that deals them out is not the one that names them.
            own = known.where(F.pmod(F.hash("id"), F.lit(blocks)) == block).select("id", "keys").toArrow()
            found.append(write_new(_longer(coded, own, length, marks, least)))
        if not found:
            break
        pairs = spark.read.schema("id long, next long, f long").parquet(*found)
        phrases = pairs.join(known.drop("f"), "id").join(after, "next").select(
            "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "f", F.array_append("keys", F.col("next")).alias("keys"))
        paths.append(write_new(phrases.select(F.xxhash64("lang", "phrase").alias("id"), "*")))
        for path in found:
            remove(spark, path)
    return paths


def find_collocations(docs: DataFrame, least: int = 100, longest: int = 5, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language, of 2 to ``longest`` words, by how much their parts attract each other.

    ``docs`` needs ``text`` and ``lang``; a null language is ``und``, a null text
    empty. Words are parted by blanks and tabs, A-Z counts as a-z, and no phrase
    runs over punctuation, line breaks or the end of a text. Repeated rows count each time.

    A phrase that occurs ``a >= least`` times among ``n`` words, and falls into parts
    that occur ``l`` and ``r`` times, scores ``floor(1000 a n / (l r))``; the cut with
    the lowest score counts, the first of equals. Phrases that occur only inside one
    longer phrase are left out. Returns ``lang, rank, phrase, a, l, r, n, score``, all
    numbers long. Ties go to the more frequent phrase, then in order of bytes.
    """
    spark = docs.sparkSession
    texts = docs.select("text", "lang").mapInArrow(_coded, "lang string, ids binary, words array<string>, counts array<long>")
    path = write_new(texts, GROUP_ROWS)
    coded = spark.read.parquet(path)
    paths = frequent_phrases(coded, least, longest)
    counted = spark.read.schema(_FREQUENT).parquet(*paths).select("lang", "phrase", "f")
    sizes = coded.select("lang", F.inline(F.arrays_zip("words", "counts"))).where(F.col("words") != END).groupBy("lang").agg(F.sum("counts").alias("n"))

    words = F.split("phrase", " ")
    phrases = counted.withColumn("words", words).where(F.size("words") > 1)
    inside = (phrases.where(F.size("words") > 2)
              .select("lang", "f", F.explode(F.array(_part("words", 1, F.size("words") - 1), _part("words", 2, F.size("words") - 1))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part("words", 1, F.col("cut")).alias("first"), _part("words", F.col("cut") + 1, F.size("words")).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)), ["lang", part])
    whole = reduce(lambda x, y: x * y, (F.col(c).cast("decimal(19,0)") for c in ("a", "n")))
    parts = reduce(lambda x, y: x * y, (F.col(c).cast("decimal(19,0)") for c in ("l", "r")))
    scored = cuts.join(sizes, "lang").withColumns({"whole": whole * F.lit(1000).cast("decimal(4,0)"), "parts": parts}).withColumn("score", F.expr("whole div parts"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    kept = lowest.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("a")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase"))
    result = write_new(kept.withColumn("rank", rank).where(F.col("rank") <= best)
                       .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "at.l", "at.r", "n", "at.score"))
    for done in (path, *paths):
        remove(spark, done)
    return spark.read.parquet(result)


def _part(words: str, start, length) -> F.Column:
    return F.array_join(F.slice(words, start, length), " ")

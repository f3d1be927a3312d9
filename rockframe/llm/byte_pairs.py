"""Byte-pair encoding of whole texts by a finite-state transducer, and decoding.

The merge rules of a rank file are compiled into a transducer that reads a piece
of text byte by byte. It rests on two facts about byte-pair encoding: the last
token of every prefix is fixed by the prefix alone, and a row of tokens is the
encoding of its bytes if each two neighbours are the encoding of theirs. So a
state holds the beginnings of tokens that the last bytes may still complete, each
with the token before it, and every step puts out the last token so far. Walking
back over these gives the encoding. All beginnings lie within the longest token
of the rank file, so what comes before the point where their ways back meet is
final, and long pieces are put out in parts.

States and steps are worked out when a text first needs them, and kept for all
later texts of the same Python worker. Many texts are encoded together: each of
their distinct words once, and all of these side by side, byte by byte.
"""

from __future__ import annotations

import base64
import codecs
import os
import weakref
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Pieces that are encoded on their own: English endings, words, numbers, other characters, white space.
PIECES = (r"'(?:[stmd]|re|ve|ll)| ?+\p{L}++| ?+\p{N}++| ?+[^\p{White_Space}\p{L}\p{N}]++"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A blank at which a piece begins, whatever stands around: long texts are cut there.
_CUT = regex.compile(r"(?<=\P{White_Space}) (?=\p{L})")
#: A blank before other white space or the end, which may belong to the piece before it.
_ODD_BLANK = regex.compile(r" (?:\p{White_Space}|\Z)")
#: States a worker keeps before it starts anew, and distinct pieces it encodes side by side.
MOST_STATES, MOST_PIECES = 250_000, 100_000
#: Bytes of a piece up to which it is encoded beside others.
SHORT = 128
#: Characters or tokens of one text handled at a time (about), and bytes of many texts encoded together.
AT_ONCE, TOGETHER = 1 << 16, 1 << 22


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Tokens and their ids from a rank file; by default ``RANK_FILE`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def _runs(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Cut a row of items of these sizes into runs of about ``most`` in all."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def merged(ranks: dict[bytes, int], text: bytes, most: int = 1) -> list[bytes]:
    """Encode by definition: join the pair of the lowest rank, the first of equals, until none or ``most`` tokens are left."""
    parts = [text[k:k + 1] for k in range(len(text))]
    while len(parts) > most:
        rank, at = min((ranks.get(a + b, len(ranks)), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class Transducer:
    """Encodes pieces of text; :meth:`encode` gives the tokens of a text as 32-bit integers."""

    NONE = -1

    def __init__(self, ranks: dict[bytes, int], pieces: str = PIECES) -> None:
        self.ranks, self.pieces = ranks, regex.compile(pieces)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.length = np.zeros(max(self.tokens) + 1, np.int64)
        self.length[list(self.tokens)] = [len(token) for token in self.tokens.values()]
        # The tree of all tokens: a node and a byte lead to a node; some nodes are tokens.
        self.tree: dict[int, int] = {}
        self.token_at: dict[int, int] = {}
        self.depth = [0]
        for token, rank in ranks.items():
            node = 0
            for depth, byte in enumerate(token, 1):
                node = self.tree.setdefault(node << 8 | byte, len(self.depth))
                if node == len(self.depth):
                    self.depth.append(depth)
            self.token_at[node] = rank
        self.open = {step >> 8 for step in self.tree}
        self.edges: tuple[dict[int, list[tuple[bytes, int]] | None], ...] = {}, {}
        self.forget()

    def __reduce__(self) -> tuple:
        return Transducer, (self.ranks, self.pieces.pattern)

    def forget(self) -> None:
        """Drop all states."""
        self.steps = _Steps(self)
        self.numbers: dict[bytes, int] = {}
        self.opens: list[bytes] = []
        self.lasts: list[int] = []
        self.state([], self.NONE)

    def make_room(self) -> None:
        """Drop all states if there are too many. None may be in use."""
        if len(self.opens) > MOST_STATES:
            self.forget()

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]] | None:
        """Parts that stand at one end of ``token`` while it is merged, and the rank that takes each away.

        None if merging never makes the token.
        """
        if token not in self.edges[side]:
            part, until, edge = self.tokens[token], len(self.ranks), []
            while edge is not None:
                edge.append((part, until))
                if len(part) == 1:
                    break
                halves, until = merged(self.ranks, part, most=2), self.ranks[part]
                part, edge = halves[side], edge if len(halves) == 2 else None
            self.edges[side][token] = edge
        return self.edges[side][token]

    def _may_follow(self, last: int, token: int) -> bool:
        """Whether ``token`` is made, and nothing merges across its border to the token before it.

        Ranks are merged in order, so a pair across the border joins if its rank
        comes before those that take its parts away. Of equal ranks the left comes first.
        """
        right = self._edge(token, 0)
        if right is None or last == self.NONE:
            return right is not None
        ranks = self.ranks
        for a, a_until in self._edge(last, -1):
            for b, b_until in right:
                if a + b in ranks and (rank := ranks[a + b]) < a_until and rank <= b_until:
                    return False
        return True

    def state(self, begun: list[int], last: int) -> int:
        """Number of the state after the token ``last`` in which longer tokens have also ``begun``.

        Each beginning is a node of the tree in the upper 32 bits, and the token before it plus 1 in the lower.
        """
        open_ = array("q", [*begun, last + 1]).tobytes()  # the token to come begins at the root, node 0
        if open_ not in self.numbers:
            self.numbers[open_] = len(self.opens) << 8
            self.opens.append(open_)
            self.lasts.append(last)
        return self.numbers[open_]

    def beginnings(self, state: int) -> memoryview:
        """Beginnings of tokens that the next bytes may complete, the longest first."""
        return memoryview(self.opens[state >> 8]).cast("q")

    def step(self, state: int, byte: int) -> int:
        """The next state. Its last token is that of what has been read."""
        begun, ended = [], None
        for beginning in self.beginnings(state):
            node = self.tree.get(beginning >> 32 << 8 | byte)
            if node is not None:
                last = beginning & 0xFFFFFFFF
                if ended is None and (token := self.token_at.get(node)) is not None and self._may_follow(last - 1, token):
                    ended = token
                if node in self.open:
                    begun.append(node << 32 | last)
        return self.state(begun, ended)  # every byte is a token, so one has ended

    def transduce(self, piece: bytes) -> Iterator[list[int]]:
        """Tokens of one piece, in parts, each as soon as no later byte can change it."""
        self.make_room()
        state, passed, steps, lasts, tokens = 0, [], self.steps, self.lasts, self.tokens
        for at in range(0, len(piece), AT_ONCE):
            for byte in piece[at:at + AT_ONCE]:
                state = steps[state | byte]
                passed.append(state)
            final = len(passed)
            if at + AT_ONCE < len(piece):
                ways = {final - self.depth[beginning >> 32] for beginning in self.beginnings(state)}
                while len(ways) > 1:
                    ways.remove(far := max(ways))
                    ways.add(far - len(tokens[lasts[passed[far - 1] >> 8]]))
                final = ways.pop()
            way, end = [], final
            while end > 0:
                way.append(last := lasts[passed[end - 1] >> 8])
                end -= len(tokens[last])
            yield way[::-1]
            del passed[:final]

    def side_by_side(self, pieces: pa.StringArray) -> pa.ListArray:
        """Tokens of each of many short pieces."""
        self.make_room()
        data = np.frombuffer("".join(pieces.to_pylist()).encode(), np.uint8)
        sizes = pc.binary_length(pieces).to_numpy()
        ends = np.cumsum(sizes, dtype=np.int64)
        order = np.argsort(-sizes, kind="stable")  # the longest first, so that those not yet read to the end stand in front
        starts, states, passed = (ends - sizes)[order], np.zeros(len(pieces), np.int64), np.empty(len(data), np.int64)
        for at, left in enumerate(len(pieces) - np.cumsum(np.bincount(sizes))[:-1]):
            # Many pieces begin alike, so few steps differ.
            steps, which = np.unique(states[:left] | data[starts[:left] + at], return_inverse=True)
            states[:left] = np.fromiter(map(self.steps.__getitem__, steps.tolist()), np.int64, len(steps))[which]
            passed[starts[:left] + at] = states[:left]
        lasts = np.array(self.lasts, np.int32)[passed >> 8]
        final, way, starts = np.zeros(len(data) + 1, bool), ends, ends - sizes
        while len(way):
            on = way > starts
            way, starts = way[on], starts[on]
            final[way] = True
            way = way - self.length[lasts[way - 1]]
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(final)[ends]), pa.int32()), pa.array(lasts[final[1:]]))

    def joined(self, pieces: list[str], sizes: np.ndarray) -> pa.ListArray:
        """Tokens of texts of ``sizes`` bytes that consist of ``pieces``, one after the other."""
        coded = pa.array(pieces, pa.string()).dictionary_encode()
        distinct, found = coded.dictionary, [pa.array([], pa.list_(pa.int32()))]
        long = pc.greater(pc.binary_length(distinct), SHORT)
        short = distinct.filter(pc.invert(long))
        found += [self.side_by_side(short.slice(at, MOST_PIECES)) for at in range(0, len(short), MOST_PIECES)]
        for piece in distinct.filter(long):
            tokens = np.concatenate([np.array(part, np.int32) for part in self.transduce(piece.as_py().encode())])
            found.append(pa.ListArray.from_arrays(pa.array([0, len(tokens)], pa.int32()), pa.array(tokens)))
        place = np.argsort(np.argsort(long.to_numpy(zero_copy_only=False), kind="stable"))
        tokens = pa.concat_arrays(found).take(pa.array(place[coded.indices.to_numpy()])).flatten()
        ends = np.searchsorted(np.cumsum(self.length[tokens.to_numpy()]), np.cumsum(sizes), side="right")
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), tokens)

    def encode_parts(self, parts: list[str]) -> pa.ListArray:
        """Tokens of each of many texts, or parts of texts that begin with a piece."""
        # A blank before a word always begins a piece. What stands before the first one, and parts with odd blanks, are read as they are.
        heads, _, rests = zip(*((part, "", "") if _ODD_BLANK.search(part) else part.partition(" ") for part in parts))
        words = pc.split_pattern(pa.array([rest or None for rest in rests], pa.string()), " ")
        coded = words.flatten().dictionary_encode()
        spaced = self.pieces.findall("".join([" " + word for word in coded.dictionary.to_pylist()]))
        items = pa.concat_arrays([
            self.joined([piece for head in heads for piece in self.pieces.findall(head)], pc.binary_length(pa.array(heads)).to_numpy()),
            self.joined(spaced, pc.binary_length(coded.dictionary).to_numpy() + 1)])
        ends, number = words.offsets.to_numpy(), np.arange(len(parts) + 1)
        found = items.take(pa.array(np.insert(coded.indices.to_numpy() + len(parts), ends[:-1], number[:-1])))
        return pa.ListArray.from_arrays(found.offsets.take(pa.array(ends + number)), found.flatten())

    def encode_all(self, texts: list[str]) -> pa.ListArray:
        """Tokens of each whole text."""
        parts, ends = [], [0]
        for text in texts:
            start = 0
            while start < len(text):
                cut = _CUT.search(text, start + AT_ONCE)
                end = cut.start() if cut else len(text)
                parts.append(text[start:end])
                start = end
            ends.append(len(parts))
        found = [self.encode_parts(parts[run]) for run in _runs(np.array([len(part) for part in parts], np.int64), TOGETHER)]
        tokens = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *found])
        return pa.ListArray.from_arrays(tokens.offsets.take(pa.array(ends)), tokens.values)

    def encode(self, text: str) -> np.ndarray:
        """Tokens of a whole text."""
        return self.encode_all([text]).values.to_numpy()


class _Steps(dict):
    """Leads from a state's number and a byte, added up, to the next state's number. The numbers are multiples of 256."""

    def __init__(self, transducer: Transducer) -> None:
        self.transducer = weakref.proxy(transducer)  # a cycle would keep a transducer's memory after its last use

    def __missing__(self, step: int) -> int:
        found = self[step] = self.transducer.step(step & ~0xFF, step & 0xFF)
        return found


def decoded(tokens: dict[int, bytes], ids: np.ndarray) -> Iterator[str]:
    """Text of ``ids`` in parts. A character whose bytes lie in several tokens comes with the last of them."""
    reader = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(ids), AT_ONCE):
        yield reader.decode(b"".join(map(tokens.__getitem__, ids[at:at + AT_ONCE].tolist())))
    yield reader.decode(b"", final=True)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``tokens`` (ids of the whole text) for every row of ``docs``.

    A null or empty text has no tokens. Every row stays, also repeated ones and
    those without an id; further columns are left out.
    """
    # A worker builds the transducer from the ranks once and uses it for all its tasks.
    transducer = docs.sparkSession.sparkContext.broadcast(Transducer(ranks))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for run in _runs(pc.binary_length(texts).to_numpy(), TOGETHER):
                tokens = transducer.value.encode_all(texts[run].to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[run], tokens], ["doc_id", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, tokens array<int>")


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``text``, the text of each row's ``tokens``; "" for no tokens and for null.

    Bytes that are no UTF-8 become U+FFFD, as when tokens are cut off inside a character.
    """
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("tokens"))
            texts = ["".join(decoded(shared.value, np.asarray(row.values)) if row.is_valid else ()) for row in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    encoded = encoded.drop("text")
    return encoded.mapInArrow(apply, encoded.withColumn("text", F.lit("")).schema)

"""Classes of near-duplicate documents by an exact Jaccard join with PartEnum signatures.

Two sets of similar size and high Jaccard similarity differ in few shingles.
The shingle domain is partitioned into groups of parts. If two sets differ in at
most k shingles and there are over k / 2 groups, some group differs in one
shingle at most, so the sets agree there on all parts but one. Every such choice
of a group's parts gives a signature, made for one band of set sizes. As hashing
deals the k shingles out at random, large sets get by with fewer groups. Sets
that share a signature are then compared exactly.

A signature may hold a single shingle, and in a large collection most texts share
some run of frequent words with others. Sets of one signature are therefore
candidates only if their profiles allow it: the shingles of a set are counted in a
few bins, and two sets differ in at least as many shingles as their counts do.

A passage that many documents quote fills whole parts of each and would join them
all. Signatures made of common shingles only are therefore left out wherever a
set's other signatures suffice to find every similar set. The shingles in which
two sets differ may be just their rare ones, so only the rare shingles beyond the
largest possible difference count for this.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import floor, inf, log, log1p

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_64_intdigest

from rockframe.llm.graphs import components
from rockframe.llm.storage import cut
from rockframe.llm.words import fingerprints, lower_blank_words, mix, text_chunks, windows

#: Second-level parts in a group of the partition; a signature covers all but one.
GROUP_PARTS = 2
#: Parts beyond those needed. Similar sets then agree on this many choices at least.
SPARE_PARTS = 2
#: Chance that two sets which are just similar enough share no signature; that of equal fingerprints is greater.
MISSED = 1e-12
#: Large sets get parts for a chance that is smaller by this factor, so that some signatures can be left out.
SPARE_CHANCE = 1e-3
#: Shingles are counted in this many buckets. Those of a bucket are common if it holds this many times the mean.
SHINGLE_BUCKETS, COMMON = 1 << 17, 1.5
#: Bins of a set's profile. Counts stop at 255, which brings two profiles no further apart.
PROFILE_BINS = 64
#: Groups up to this many sets compare the profiles of all pairs at once, so many pairs at a time.
SMALL_GROUP, PROFILE_PAIRS = 16, 1 << 16
#: Signatures that a task gathers before it deals them out, and those that meet in one group.
PACKET_SIGNATURES, GROUP_SIGNATURES = 3_000_000, 1_000_000
#: A size band reaches over this many factors of 1 / similarity.
BAND_STEPS = 3
#: Sets and shingles in a block; sets that share signatures are compared block by block.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 2_000_000
#: Columns of the membership matrix held at a time.
MATRIX_SHINGLES = 4096


def near_duplicate_classes(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Class of every document under links of Jaccard similarity ``percent`` / 100 or more.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored.
    Words are separated by ASCII white space, A-Z lower-cased. A document's set
    holds its distinct runs of ``shingle_words`` words, or its whole word
    sequence if that is shorter. Returns a row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest id reachable by links, its own
    included) and ``n_links``. Without words or text a document has no links.
    Documents with equal sets are compared once and linked in full.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = cut(docs.mapInArrow(_identify(percent, shingle_words), "doc_id long, n_shingles long, node long, n_signatures long, profile binary, buckets array<int>, counts array<int>"))
    sets, common = found.where("buckets is null"), docs.sparkSession.sparkContext.broadcast(_common_buckets(found))
    nodes = cut(sets.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.max("n_shingles").alias("n_shingles"), F.min("profile").alias("profile")))
    parts = (sets.agg(F.sum("n_signatures")).first()[0] or 0) // GROUP_SIGNATURES + 1
    met = (docs.mapInArrow(_deal(percent, shingle_words, parts, common), "part long, signatures binary, nodes binary")
           .groupBy("part").applyInArrow(_meet, "met long, node long").distinct())
    near = components(met.join(nodes.select("node", "n_shingles", "profile"), "node").groupBy(F.pmod("met", F.lit(parts)))
                      .applyInArrow(_alike(percent), "a long, b long"))

    links = cut(_compare(docs, nodes, near, percent, shingle_words))
    classes = (nodes.select("node", "doc_id", "copies")
               .join(links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n")), "node", "left")
               .join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
               .where("copies > 1 or n is not null"))
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = classes.join(smallest, "component").select("node", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (sets.select("doc_id", "n_shingles", "node").join(classes, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def _shingle_sets(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Sorted distinct shingle fingerprints of each document."""
    for rows, words, offsets in text_chunks(batches, lower_blank_words):
        words = fingerprints(words)
        spans, sets = windows(words, length), []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            sets.append(np.unique(spans[a : b - length + 1]) if b - a >= length else windows(words[a:b], b - a) if b > a else spans[:0])
        yield rows, sets


def _identify(percent: int, length: int):
    """Describe each document's set; a last row per task counts the shingles of all sets by bucket."""
    names, counted = ["doc_id", "n_shingles", "node", "n_signatures", "profile", "buckets", "counts"], pa.list_(pa.int32())

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SHINGLE_BUCKETS, np.int64)
        for rows, sets in _shingle_sets(batches, length):
            total += np.bincount(_bucket(np.concatenate(sets)), minlength=SHINGLE_BUCKETS)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(x, pa.int64()) for x in (
                    [len(s) for s in sets], [_node(s) for s in sets], [sum(parts for _, parts in _bands(len(s), percent)) for s in sets])),
                 pa.array([_profile(s) for s in sets], pa.binary()), *[pa.nulls(len(sets), counted)] * 2], names)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([*[pa.nulls(1, pa.int64())] * 4, pa.nulls(1, pa.binary()), pa.array([held], counted), pa.array([total[held]], counted)], names)

    return identify


def _profile(shingles: np.ndarray) -> bytes:
    bins = (mix(shingles) % np.uint64(PROFILE_BINS)).astype(np.int64)
    return np.minimum(np.bincount(bins, minlength=PROFILE_BINS), 255).astype(np.uint8).tobytes()


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(SHINGLE_BUCKETS)).astype(np.int64)


def _common_buckets(found: DataFrame) -> np.ndarray:
    """Whether the shingles of each bucket count as common. This decides how fast sets are compared, not which are linked."""
    total = np.zeros(SHINGLE_BUCKETS, np.int64)
    counts = (found.where("buckets is not null").select(F.explode(F.arrays_zip("buckets", "counts")).alias("of"))
              .groupBy("of.buckets").agg(F.sum("of.counts").alias("n")).toArrow())
    total[counts["buckets"].to_numpy()] = counts["n"].to_numpy()
    return total > COMMON * total.mean() + 8


def _deal(percent: int, length: int, parts: int, common: Broadcast):
    """Send each signature to its part with its node, of equal sets in a packet only one."""

    def packed(held: dict[int, np.ndarray]) -> pa.RecordBatch:
        signatures = np.concatenate([*held.values()])
        nodes = np.repeat(np.array([*held], np.int64), [len(s) for s in held.values()])
        part = (signatures % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        edges = np.flatnonzero(np.diff(part[order], prepend=-1))
        sent = (signatures // np.uint64(parts)).view(np.uint8).reshape(-1, 8)[:, :7]
        slices = np.split(order, edges[1:])
        return pa.RecordBatch.from_arrays(
            [pa.array(part[order[edges]]), *(pa.array([x[own].tobytes() for own in slices], pa.binary()) for x in (sent, nodes))],
            ["part", "signatures", "nodes"])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for _, sets in _shingle_sets(batches, length):
            for s in sets:
                if (node := _node(s)) not in held and len(signed := signatures_of(s, percent, common.value)):
                    held[node] = signed
                    size += len(signed)
                if size >= PACKET_SIGNATURES:
                    yield packed(held)
                    held, size = {}, 0
        if held:
            yield packed(held)

    return deal


def _meet(packets: pa.Table) -> pa.Table:
    """Nodes that share a signature with others, by an identity of the group that they form.

    Similar sets share many signatures; the same group comes under one identity each time.
    """
    signatures, nodes = (b"".join(packets[c].to_pylist()) for c in ("signatures", "nodes"))
    whole = np.zeros((len(nodes) // 8, 8), np.uint8)
    whole[:, :7] = np.frombuffer(signatures, np.uint8).reshape(-1, 7)
    signatures, nodes = whole.view(np.uint64).ravel(), np.frombuffer(nodes, np.int64)
    order = np.argsort(signatures)
    same = signatures[order[1:]] == signatures[order[:-1]]
    order = order[np.append(same, False) | np.insert(same, 0, False)]  # most signatures are of one node
    order = order[np.lexsort((nodes[order], signatures[order]))]
    signatures, nodes = signatures[order], nodes[order]
    new = np.ones(len(nodes), bool)
    new[1:] = (signatures[1:] != signatures[:-1]) | (nodes[1:] != nodes[:-1])
    signatures, nodes = signatures[new], nodes[new]
    first = np.flatnonzero(np.diff(signatures, prepend=~signatures[:1]))
    sizes = np.diff(first, append=len(nodes))
    group = np.add.reduceat(mix(nodes.view(np.uint64)), first) if len(first) else signatures
    several = np.repeat(sizes > 1, sizes)
    return pa.table({"met": np.repeat(group, sizes)[several].view(np.int64), "node": nodes[several]})


def _alike(percent: int):
    """Links that join all nodes of a group whose profiles allow them to be similar."""

    def may_link(profiles: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        apart = np.concatenate([np.abs(profiles[a[k : k + PROFILE_PAIRS]] - profiles[b[k : k + PROFILE_PAIRS]]).sum(1) for k in range(0, len(a), PROFILE_PAIRS)] or [a])
        return apart <= (size[a] + size[b]) * (100 - percent) / (100 + percent) + 1e-9

    def alike(table: pa.Table) -> pa.Table:
        table = table.sort_by("met")
        met, nodes, size = (table[c].to_numpy() for c in ("met", "node", "n_shingles"))
        profiles = np.frombuffer(b"".join(table["profile"].to_pylist()), np.uint8).reshape(-1, PROFILE_BINS).astype(np.int16)
        first = np.flatnonzero(np.concatenate([[True], met[1:] != met[:-1]]))
        sizes = np.diff(first, append=len(met))
        end = np.repeat(np.where(sizes <= SMALL_GROUP, first + sizes, 0), sizes)
        links = []
        for step in range(1, SMALL_GROUP):
            a = np.flatnonzero(np.arange(len(met)) + step < end)
            a = a[may_link(profiles, size, a, a + step)]
            links.append((a, a + step))
        for k in np.flatnonzero(sizes > SMALL_GROUP):
            left, reached = np.arange(first[k], first[k] + sizes[k]), []
            while len(left):  # follow the links from one node to the next
                if not reached:
                    reached, left = [left[0]], left[1:]
                one = reached.pop()
                found = may_link(profiles, size, np.full(len(left), one), left)
                links.append((np.full(found.sum(), one), left[found]))
                reached.extend(left[found])
                left = left[~found]
        a, b = (nodes[np.concatenate(x).astype(np.int64)] for x in zip(*links))
        pairs = np.unique(np.column_stack([a, b]), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return alike


def _node(shingles: np.ndarray) -> int | None:
    """Identity of a set: a 64-bit digest; None without shingles."""
    return xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def _bands(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """Size bands in which a set may have a partner, with their numbers of parts."""
    ratio = 100 / percent
    if not size or _most_different(size + floor(size * ratio + 1e-9), percent) < 1:
        return  # only an equal set is similar enough
    band = lambda n: floor(log(n) / log(ratio) / BAND_STEPS + 1e-9) if percent < 100 else 0
    for b in range(band(size), band(size * ratio) + 1):
        yield b, _parts(_most_different(2 * ratio ** (BAND_STEPS * (b + 1)), percent))


@lru_cache
def _parts(different: int) -> int:
    """Parts of which some are all but surely equal in two sets that differ in so many shingles."""
    most = different + 1 + SPARE_PARTS
    least = 1 if different else most
    while least < most:
        parts = (least + most) // 2
        if _suffice(parts, different, MISSED * SPARE_CHANCE):
            most = parts
        else:
            least = parts + 1
    return most + -most % GROUP_PARTS


def _suffice(parts: int, different: int, missed: float = MISSED, shared: float = inf) -> bool:
    """Whether so many differing shingles all but surely leave a part untouched that holds one of the ``shared`` ones.

    Hashing deals out both kinds independently. By default every part holds a shared one.
    """
    if shared == inf and parts > different:
        return True
    untouched, held = (1 - 1 / parts) ** different, 1 - (1 - 1 / parts) ** shared
    return parts > 1 and shared > 0 and parts * log1p(-untouched * held) <= log(missed)


def signatures_of(shingles: np.ndarray, percent: int, common: np.ndarray | None = None) -> np.ndarray:
    """Signatures of a sorted set, for its own size band and the next if similar sets reach into it.

    Those without a shingle outside the ``common`` buckets are left out if the
    others suffice, and so are those without any shingle. Equal signatures are
    of one kind, so a similar set that leaves out less still has the one it shares.
    """
    out = [np.empty(0, np.uint64)]
    different = _most_different(len(shingles) * (1 + 100 / percent), percent)
    own = floor(len(shingles) * (100 - percent) / 100 + 1e-9)  # shingles that a similar set may lack
    rare = np.ones(len(shingles), np.uint64) if common is None else (~common[_bucket(shingles)]).astype(np.uint64)
    for b, parts in _bands(len(shingles), percent):
        # equal ranges of the fingerprints' upper half; the set is sorted, so each part is a slice
        cuts = np.searchsorted(shingles, (np.arange(parts + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(parts) << np.uint64(32))
        cuts[-1] = len(shingles)
        signed = mix(_choices(mix(shingles), cuts) + mix(np.arange(parts, dtype=np.uint64) + np.uint64(b << 32)))
        for held in (rare, np.ones_like(rare)):
            chosen = _choices(held, cuts) > 0
            if chosen.sum() > different or _suffice(parts, different, shared=int(held.sum()) - own):
                signed = signed[chosen]
                break
        out.append(signed)
    return np.concatenate(out)


def _choices(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """For each part, the sum over its group's values without its own."""
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    held = (totals[cuts[1:]] - totals[cuts[:-1]]).reshape(-1, GROUP_PARTS)
    return (held.sum(1, keepdims=True) - held).ravel()


def _most_different(sizes: float, percent: int) -> int:
    """Shingles in one set only, at most, of two similar sets with ``sizes`` shingles together."""
    return floor(sizes * (100 - percent) / (100 + percent) + 1e-9)


def _compare(docs: DataFrame, nodes: DataFrame, near: DataFrame, percent: int, length: int) -> DataFrame:
    """Links between sets of the same candidate group, as trees that join all linked sets.

    Returns ``a, b, n``: b stands for all sets linked with a in some pair of
    blocks, directly or by way of others; n counts the documents linked with a.
    """
    blocks = near.join(nodes.select("node", "n_shingles"), "node").groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = (nodes.select("node", "doc_id", "copies").join(near, "node").join(blocks, "component")
               .withColumn("block", F.pmod(F.hash("node"), "blocks")))

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in _shingle_sets(batches, length):
            right = pa.array([_node(s) == n for s, n in zip(sets, rows.column("node").to_pylist())])
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ("component", "node", "copies", "block", "blocks")), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["component", "node", "copies", "block", "blocks", "shingles"]).filter(right)

    sets = (docs.join(members, docs.doc_id.eqNullSafe(members.doc_id)).select("text", "component", "node", "copies", "block", "blocks")
            .mapInArrow(gather, "component long, node long, copies long, block int, blocks int, shingles binary")
            .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select("component", "node", "copies", "block", "shingles", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    return sets.groupBy("component", "i", "j").applyInArrow(_linked(percent), "a long, b long, n long")


def _linked(percent: int):
    def linked(table: pa.Table) -> pa.Table:
        node, first = np.unique(table["node"].to_numpy(), return_index=True)
        copies, block = table["copies"].to_numpy()[first], table["block"].to_numpy()[first]
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].take(pa.array(first)).to_pylist()]
        one, left, right = table["i"][0] == table["j"][0], np.flatnonzero(block == table["i"][0].as_py()), np.flatnonzero(block == table["j"][0].as_py())
        size = np.array([len(s) for s in sets])
        common = _common(sets, size, left, right)
        similar = 100 * common >= percent * (size[left][:, None] + size[right] - common)
        if one:
            np.fill_diagonal(similar, False)
        label, none = np.arange(len(node)), len(node)
        while True:  # the smallest label spreads along links
            before = label.copy()
            if len(left) and len(right):
                label[right] = np.minimum(label[right], np.where(similar, label[left][:, None], none).min(0))
                label[left] = np.minimum(label[left], np.where(similar, label[right], none).min(1))
            if (label == before).all():
                break
        n = np.zeros(len(node), np.int64)
        n[left] += similar @ copies[right]
        if not one:
            n[right] += copies[left] @ similar
        found = np.flatnonzero(n)
        return pa.table({"a": node[found], "b": node[label[found]], "n": n[found]})

    return linked


def _common(sets: list[np.ndarray], size: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Intersection sizes of every left set with every right set, by products of membership matrices."""
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = held > 1  # a shingle of one set is in no intersection
    column = np.where(several, np.cumsum(several) - 1, -1)[column]
    row = np.repeat(np.arange(len(sets)), size)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, int(several.sum()), MATRIX_SHINGLES):
        a, b = np.searchsorted(column, [start, start + MATRIX_SHINGLES])
        has = np.zeros((len(sets), min(MATRIX_SHINGLES, int(several.sum()) - start)), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        common += (has[left] @ has[right].T).astype(np.int64)
    return common

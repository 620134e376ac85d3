"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Each text is reduced to 64 bits. Texts whose fingerprints differ in few bits are
linked, and linked texts form groups. Equal fingerprints are merged first, so copies
cost nothing more. The different ones are split by their distance from vantage points:
by the triangle inequality, two fingerprints on different sides of a split can only be
linked if both lie near its boundary, so only those near it are looked up on the other
side as well. The top of the tree deals fingerprints to tasks; each task continues its
branch and compares what is left in a leaf exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.components import connected
from folio.llm.texts import parts, stored

LEAF = 512


def simhash(text: bytes, width: int = 3) -> int:
    """The fingerprint of a text: a bit is 1 if it is set in over half the hashes of its
    ``width``-word shingles, repeats included. Fewer words are one shingle; none give 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    count = max(1, len(words) - width + 1)
    last = ends[min(width, len(words)) - 1:]
    hashes = np.array([digest(joined[a:b - 1], 42) for a, b in zip(starts[:count], last, strict=True)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row; A-Z are
    lower-cased, and null texts have no words."""
    inputs = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            bits = np.array([simhash((t or "").encode(), width) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return inputs.mapInArrow(run, f"doc_id {dict(inputs.dtypes)['doc_id']}, bits long")


def split(bits: np.ndarray, own: np.ndarray, reach: int, point: np.uint64) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Cut fingerprints by their distance from ``point``: the threshold, those at or below
    it, those above, and which of the lower ones the upper side has to know as well."""
    distance = np.bitwise_count(bits ^ point).astype(np.int64)
    counts = np.cumsum(np.bincount(distance[own], minlength=65))
    n = max(int(counts[-1]), 1)
    # The side sizes weigh against the share that has to be copied.
    copied = counts - np.concatenate([np.zeros(reach, np.int64), counts[:-reach]]) if reach else np.zeros(65, np.int64)
    cost = np.maximum(counts, n - counts + copied) + copied
    threshold = int(cost[:64].argmin())
    low = distance <= threshold
    return threshold, low, ~low, low & (distance > threshold - reach)


def grow(sample: np.ndarray, reach: int, leaf: float, rng: np.random.Generator) -> list[tuple[int, int, int, int]]:
    """A vantage-point tree as (point, threshold, lower child, upper child); a negative
    child is a leaf. It only routes fingerprints, so a sample is enough to grow it."""
    nodes: list[tuple[int, int, int, int]] = []
    leaves = 0

    def branch(some: np.ndarray) -> int:
        nonlocal leaves
        if len(some) > leaf:
            point = rng.choice(some)
            threshold, low, high, _ = split(some, np.ones(len(some), bool), reach, point)
            if low.any() and high.any():
                at = len(nodes)
                nodes.append((0, 0, 0, 0))
                nodes[at] = (int(point), threshold, branch(some[low]), branch(some[high]))
                return at
        leaves += 1
        return -leaves

    branch(sample)
    return nodes


def route(bits: np.ndarray, nodes: list[tuple[int, int, int, int]], reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index, leaf and ownership of every visit: a fingerprint owns one leaf and is looked
    up in those behind a boundary near it."""
    found = []
    todo = [(0 if nodes else -1, np.arange(len(bits)), np.ones(len(bits), bool))]
    while todo:
        node, index, own = todo.pop()
        if not len(index):
            continue
        if node < 0:
            found.append((index, np.full(len(index), -node), own))
            continue
        point, threshold, below, above = nodes[node]
        distance = np.bitwise_count(bits[index] ^ np.uint64(point)).astype(np.int64)
        low = distance <= threshold
        near = low & (distance > threshold - reach)
        todo.append((below, index[low], own[low]))
        todo.append((above, np.concatenate([index[~low], index[near]]), np.concatenate([own[~low], np.zeros(near.sum(), bool)])))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def links(bits: np.ndarray, reach: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all fingerprints of one shard that are linked, a forest in place
    of all pairs. ``bits`` are different from each other."""
    parent = np.arange(len(bits))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    left, right = [], []

    def compare(index: np.ndarray) -> None:
        values = bits[index]
        for at in range(len(values)):
            near = at + 1 + np.flatnonzero(np.bitwise_count(values[at + 1:] ^ values[at]) <= reach)
            for other in near.tolist():
                a, b = root(index[at]), root(index[other])
                if a != b:
                    parent[max(a, b)] = min(a, b)
                    left.append(index[at])
                    right.append(index[other])

    todo = [(np.arange(len(bits)), 0)]
    while todo:
        index, stuck = todo.pop()
        if len(index) <= LEAF or stuck == 8:
            compare(index)
            continue
        _, low, high, near = split(bits[index], np.ones(len(index), bool), reach, bits[rng.choice(index)])
        upper = high | near
        # A dense ball of fingerprints can't be split; after some vain tries it is compared as a whole.
        vain = max(low.sum(), upper.sum()) > 0.9 * len(index)
        if vain:
            todo.append((index, stuck + 1))
        else:
            todo += [(index[low], 0), (index[upper], 0)]
    return np.array(left, np.int64), np.array(right, np.int64)


def linked_fingerprints(different: DataFrame, reach: int = 3, shard: int = 20_000, sample: int = 50_000, seed: int = 5) -> DataFrame:
    """Links ``a, b`` between different fingerprints (``bits``) with at most ``reach``
    differing bits: enough of them to connect each group, none between groups.

    The routing tree is grown from about ``sample`` fingerprints, chosen by hash; every
    fingerprint is routed and compared. ``shard`` is the number a task should hold.
    """
    n = different.count()
    unit = F.pmod(F.xxhash64("bits", F.lit(seed)), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = different.where(unit < F.lit(min(1.0, sample / max(n, 1)))).collect()
    some = np.sort(np.array([r["bits"] for r in chosen], np.int64)).view(np.uint64)
    leaf = max(16.0, len(some) * shard / max(n, 1))
    nodes = grow(some, reach, leaf, np.random.default_rng(seed))

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy(zero_copy_only=False)
            index, leaves, _ = route(bits.view(np.uint64), nodes, reach)
            yield pa.record_batch({"leaf": pa.array(leaves), "bits": pa.array(bits[index])})

    def compared(keys: tuple, table: pa.Table) -> pa.Table:
        bits = np.sort(table.column("bits").to_numpy()).view(np.uint64)
        a, b = links(bits, reach, np.random.default_rng(seed))
        return pa.table({"a": bits[a].view(np.int64), "b": bits[b].view(np.int64)})

    return (different.mapInArrow(routed, "leaf long, bits long").groupBy("leaf").applyInArrow(compared, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 3, reach: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) and ``component_id`` for every row: the
    smallest ``doc_id`` that links of at most ``reach`` differing bits lead to.

    Texts without words, also null ones, have fingerprint 0 and are linked like others.
    Repeated rows get equal answers; other columns are ignored.
    """
    rows = stored(fingerprints(docs, width), "fingerprints")
    different = stored(rows.groupBy("bits").agg(F.min("doc_id").alias("first")), "different")
    groups = connected(linked_fingerprints(different.select("bits"), reach))
    # The smallest doc_id of each group of fingerprints.
    named = different.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    first = named.groupBy("root").agg(F.min("first").alias("component_id"))
    answer = stored(named.select("bits", "root").join(first, "root").select("bits", "component_id"), "groups")
    return rows.join(answer, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, width: int = 3, reach: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest
    ``doc_id``; of rows that repeat this id, one stays."""
    groups = near_duplicates(docs, width, reach)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])

"""Near duplicates by SimHash fingerprints, searched in BK-trees.

Fingerprints within ``radius`` bits of each other agree on at least one of
``radius + 1`` parts. So each distinct fingerprint goes to one shard for each of
its parts, and a shard's BK-tree, whose children are keyed by their distance to
the parent, finds all links inside it by following only edges within the radius.
A shard passes on a tree of links, not all pairs, and linked components are then
joined across shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm.common import batch_of, bound_batches
from cutover.sources.tables import materialize, read_table

SEED = 42
#: Fingerprints of one shard whose tree is searched in one task; larger shards are split.
SHARD = 20_000
#: Pairs of a fingerprint and a node compared at once.
COMPARED_AT_ONCE = 2_000_000


def fingerprint(text: str | None, words: int = 4) -> int:
    """The SimHash of a text's shingles, each of ``words`` words, as unsigned 64 bits."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[k:] for k in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], ">u8")
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        total += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of each text of ``docs``."""
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "bits"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, bits long")


class Forest:
    """A BK-tree for each group of distinct fingerprints, built level by level.

    ``groups`` gives each fingerprint's group and must be sorted. The first of a
    group is its root; below a node, the first fingerprint at each distance
    becomes the child that holds all others at that distance.
    """

    def __init__(self, bits: np.ndarray, groups: np.ndarray):
        self.bits = bits
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.zeros(0, int)
        self.roots = np.repeat(starts, np.diff(np.r_[starts, len(groups)]))
        parent, node = self.roots.copy(), np.arange(len(bits))
        waiting = node[node != parent]
        keys = []
        while len(waiting):
            key = parent[waiting] * 65 + np.bitwise_count(bits[waiting] ^ bits[parent[waiting]])
            found, first, place = np.unique(key, return_index=True, return_inverse=True)
            child = waiting[first]
            keys.append((found, child))
            parent[waiting] = child[place]
            waiting = waiting[parent[waiting] != waiting]
        found = np.concatenate([k for k, _ in keys]) if keys else np.zeros(0, int)
        order = np.argsort(found)
        self.keys, self.children = found[order], np.concatenate([c for _, c in keys])[order] if keys else found

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of a group within ``radius`` bits, in bounded portions."""
        waiting = [(np.arange(len(self.bits)), self.roots)]
        while waiting:
            query, node = waiting.pop()
            if len(query) > COMPARED_AT_ONCE:
                half = len(query) // 2
                waiting += [(query[half:], node[half:]), (query[:half], node[:half])]
                continue
            distance = np.bitwise_count(self.bits[query] ^ self.bits[node]).astype(np.int64)
            near = (distance <= radius) & (query > node)
            if near.any():
                yield query[near], node[near]
            first = np.searchsorted(self.keys, node * 65 + np.maximum(distance - radius, 1))
            last = np.searchsorted(self.keys, node * 65 + np.minimum(distance + radius, 64), "right")
            many = np.maximum(last - first, 0)
            if total := int(many.sum()):
                at = np.repeat(first - np.r_[0, np.cumsum(many)[:-1]], many) + np.arange(total)
                waiting.append((np.repeat(query, many), self.children[at]))


def join_links(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that links lead to."""
    least = np.arange(n)
    for a, b in links:
        while True:
            x, y = least[a], least[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
            while (least[least] != least).any():
                least = least[least]
    return least


def shard_links(shards: DataFrame, radius: int) -> DataFrame:
    """Links inside each shard: for each fingerprint's node, the first of its component there.

    ``shards`` has shard, node and bits, dealt and sorted by shard.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        held: list[np.ndarray] = []

        def search(rows: np.ndarray) -> pa.RecordBatch:
            forest = Forest(rows[:, 2].view(np.uint64), rows[:, 0])
            least = join_links(len(rows), forest.links(radius))
            linked = np.flatnonzero(least != np.arange(len(rows)))
            return batch_of((rows[linked, 1], rows[least[linked], 1]), schema)

        for batch in batches:
            rows = np.column_stack([c.to_numpy() for c in batch.columns])
            cut = int(np.searchsorted(rows[:, 0], rows[-1, 0])) if len(rows) else 0
            if cut:  # the last shard may go on in the next batch
                yield search(np.ascontiguousarray(np.concatenate([*held, rows[:cut]])))
                held = []
            held.append(rows[cut:])
        if held:
            yield search(np.ascontiguousarray(np.concatenate(held)))

    return shards.select("shard", "node", "bits").mapInArrow(run, "a long, b long")


def deal_shards(nodes: DataFrame, radius: int) -> DataFrame:
    """``nodes`` (node, bits) in the shards where their links are found.

    A shard is one value of one part of the bits. A shard with more than
    ``SHARD`` fingerprints is split into blocks, and every pair of blocks
    becomes a shard, so no task meets more than twice as many.
    """
    parts = radius + 1
    cuts = [64 * k // parts for k in range(parts + 1)]
    values = [
        F.shiftrightunsigned(F.shiftleft("bits", 64 - high), 64 - high + low) * parts + k
        for k, (low, high) in enumerate(zip(cuts, cuts[1:]))
    ]
    dealt = nodes.select("node", "bits", F.explode(F.array(*values)).alias("part"))
    large = dealt.groupBy("part").count().where(F.col("count") > SHARD)
    large = large.select("part", F.ceil(F.col("count") / SHARD).alias("blocks"))
    dealt = dealt.join(large, "part", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = dealt.withColumn("own", own).withColumn("other", other)
    key = F.when(F.col("blocks") == 1, F.col("part")).otherwise(
        F.xxhash64("part", F.least("own", "other"), F.greatest("own", "other"))
    )
    return pairs.select(key.alias("shard"), "node", "bits").repartition("shard").sortWithinPartitions("shard", "node")


def join_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that links (a, b) lead to, for linked nodes.

    Each round points every node at the smallest neighbour of its own and then
    at that of its smaller ones; rounds are stored, and few are needed even for
    long chains.
    """
    edges = materialize(_ordered(links), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges_large = _ordered(larger)
        least = edges_large.groupBy("a").agg(F.min("b").alias("least"))
        smaller = edges_large.join(least, "a")
        moved = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.toDF("a", "b"))
        after = materialize(_ordered(moved), "links")
        # Done once every node points at one smaller node that points nowhere.
        many = after.groupBy("a").count().where("count > 1").limit(1).count()
        if not many and after.join(after.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count() == 0:
            return after.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = after


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, radius: int = 4, words: int = 4) -> DataFrame:
    """Groups the texts of ``docs`` (doc_id, text) whose fingerprints link.

    Fingerprints link at ``radius`` or fewer differing bits, and groups hold all
    that links lead to. A text with fewer than ``words`` words is one shingle; an
    empty or null one has fingerprint zero, which links like any other. Returns
    doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id of
    the group. Rows that repeat a doc_id are returned each; a row without one only
    joins the group of an equal fingerprint.
    """
    found = materialize(fingerprints(docs, words), "fingerprints")
    nodes = materialize(found.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    links = shard_links(deal_shards(nodes.where("node IS NOT NULL"), radius), radius)
    components = join_components(links)
    named = nodes.join(components, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return found.join(named, "bits").select("doc_id", digits, "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))

"""Exact Jaccard join of documents by their word shingles, with signature trees.

**Candidates.**  Each set has a number of keys, and each key is a hash of several
min-hashes of the set.  Two sets share one min-hash with a chance equal to their
similarity.  There are enough keys that a pair at the threshold misses all of them
once in :data:`MISSES` times, and more similar ones less often still, while sets that share only a
line or a passage hardly ever have a key in common.  Sets that share a key, directly
or through others, form a cluster.

**Trees.**  Each cluster's sets are the leaves of a binary tree, ordered by size and
then by a min-hash, so that alike sets are neighbours.
A node holds the OR of its sets' bitmaps, where each shingle sets one bit, and
their range of sizes.  Two nodes are compared by the largest overlap that any
two of their sets could have; if that is too small, or if all their sets are
already connected, the pair is left.  Where two nodes hold few sets, the overlaps of
all their pairs are one matrix product.

Equal sets are one leaf.  Large clusters are dealt into blocks of about
:data:`BLOCK` sets: each block is joined by itself, then representatives of what is connected in
the blocks, and then, where a cluster is still in several parts, all pairs of blocks.

Null text and text without words have an empty set and no links.  Rows without an id
count as id -1; rows that share an id are one document, with the links of all its texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from starloom.llm.shingles import WORDS, mix
from starloom.operators.components import components
from starloom.operators.materialize import materialize

BLOCK = 512
LEAF = 64  # sets whose overlaps are computed together
MISSES = 1e9
HASHES_AT_ONCE = 1 << 17  # they stay in the processor's cache
LARGEST_BITMAP = 1 << 16
COLUMNS = 1 << 14  # shingles of one matrix product
LINKS = "a long, b long"


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    return np.unique(WORDS.shingles(text, width))


@lru_cache
def bands(percent: int) -> tuple[int, int]:
    """How many keys a set has, and how many min-hashes make a key.

    At the threshold, about a third of the keys are shared, which keeps them few and
    dissimilar sets apart.
    """
    similarity = min(percent, 99) / 100
    rows = max(1, round(math.log(0.35) / math.log(similarity)))
    return math.ceil(-math.log(MISSES) / math.log1p(-(similarity**rows))), rows


@lru_cache
def multipliers(count: int) -> np.ndarray:
    """Odd factors, each of which puts mixed hashes into another order."""
    return (mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def band_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share at least one if their similarity reaches ``percent``."""
    if not len(shingles):
        return np.empty(0, np.int64)
    count, rows = bands(percent)
    factors, mixed = multipliers(count * rows)[:, None], (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    least = np.full(count * rows, np.iinfo(np.uint32).max, np.uint32)
    step = max(1, HASHES_AT_ONCE // len(factors))
    for at in range(0, len(mixed), step):
        least = np.minimum(least, (factors * mixed[None, at : at + step]).min(axis=1))
    keys = np.arange(count, dtype=np.uint64)
    for column in least.reshape(count, rows).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


SET = StructType(
    [StructField("n_shingles", LongType()), StructField("content", StringType()), StructField("keys", ArrayType(LongType()))]
)


def described_sets(text: Column, width: int, percent: int) -> Column:
    """Size, content hash and keys of the shingle sets of a text column."""

    def describe(texts: pa.Array) -> pa.Array:
        sizes, contents, keys = [], [], []
        for text in texts:
            shingles = shingle_set(text.as_py(), width)
            sizes.append(len(shingles))
            contents.append(xxhash.xxh3_128_hexdigest(shingles.tobytes()))
            keys.append(band_keys(shingles, percent))
        edges = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
        values = pa.array(np.concatenate([np.empty(0, np.int64), *keys]))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(contents, pa.string()), pa.ListArray.from_arrays(edges, values)], names=SET.names
        )

    return F.arrow_udf(describe, SET)(text.cast("binary"))


class SignatureTree:
    """The sets of one block or of two, as a tree over their order by size."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        bits = min(LARGEST_BITMAP, max(256, 1 << int(2 * self.sizes.max() - 1).bit_length()))
        self.bitmaps = np.zeros((len(sets), bits // 8), np.uint8)
        for row, shingles in enumerate(sets):
            flags = np.zeros(bits, bool)
            flags[(shingles % np.uint64(bits)).astype(np.int64)] = True
            self.bitmaps[row] = np.packbits(flags)
        self.hidden = self.sizes - np.bitwise_count(self.bitmaps).sum(axis=1, dtype=np.int64)
        self.labels = np.arange(len(sets))
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, int, int, int]] = {}
        self.links: list[tuple[int, int]] = []

    def node(self, first: int, last: int) -> tuple[np.ndarray, int, int, int]:
        """OR of the bitmaps, smallest and largest size, and most shingles hidden behind a shared bit."""
        if (first, last) not in self.nodes:
            sizes = self.sizes[first:last]
            united = np.bitwise_or.reduce(self.bitmaps[first:last], axis=0)
            self.nodes[first, last] = united, int(sizes.min()), int(sizes.max()), int(self.hidden[first:last].max())
        return self.nodes[first, last]

    def may_link(self, left: tuple[int, int], right: tuple[int, int]) -> bool:
        """Whether some set under one node could be similar enough to one under the other."""
        a, a_low, a_high, a_hidden = self.node(*left)
        b, b_low, b_high, b_hidden = self.node(*right)
        if 100 * a_high < self.percent * b_low or 100 * b_high < self.percent * a_low:
            return False
        shared = int(np.bitwise_count(a & b).sum(dtype=np.int64)) + min(a_hidden, b_hidden)
        return (100 + self.percent) * shared >= self.percent * (a_low + b_low)

    def rows(self, node: tuple[int, int], columns: np.ndarray) -> np.ndarray:
        """The sets under a node as rows of zeros and ones over some shingles."""
        sets = self.sets[node[0] : node[1]]
        found = np.concatenate(sets)
        at = np.minimum(np.searchsorted(columns, found), len(columns) - 1)
        hit = columns[at] == found
        matrix = np.zeros((len(sets), len(columns)), np.float32)
        matrix[np.repeat(np.arange(len(sets)), self.sizes[node[0] : node[1]])[hit], at[hit]] = 1
        return matrix

    def connect(self, left: tuple[int, int], right: tuple[int, int]) -> None:
        """Compare all sets under two nodes and note enough links to connect those that are similar."""
        a, b = (np.unique(np.concatenate(self.sets[first:last])) for first, last in (left, right))
        columns = np.intersect1d(a, b, assume_unique=True)
        shared = np.zeros((left[1] - left[0], right[1] - right[0]))
        for at in range(0, len(columns), COLUMNS):
            part = columns[at : at + COLUMNS]
            shared += self.rows(left, part) @ self.rows(right, part).T
        united = self.sizes[left[0] : left[1], None] + self.sizes[None, right[0] : right[1]] - shared
        similar = 100 * shared >= self.percent * united
        for row in np.flatnonzero(similar.any(axis=1)):
            one, others = left[0] + int(row), right[0] + np.flatnonzero(similar[row])
            labels, firsts = np.unique(self.labels[others], return_index=True)
            new = labels != self.labels[one]
            if new.any():
                self.links += [(one, int(other)) for other in others[firsts[new]]]
                self.labels[np.isin(self.labels, labels[new])] = self.labels[one]

    def join(self, left: tuple[int, int], right: tuple[int, int]) -> None:
        """Link the sets under two nodes until all that are similar enough are connected."""
        todo = [(left, right)]
        while todo:
            left, right = todo.pop()
            own = left == right
            label = self.labels[left[0]]
            if (self.labels[left[0] : left[1]] == label).all() and (self.labels[right[0] : right[1]] == label).all():
                continue
            if not own and not self.may_link(left, right):
                continue
            if max(left[1] - left[0], right[1] - right[0]) <= LEAF:
                self.connect(left, right)
                continue
            halves = [[(x, (x + y) // 2), ((x + y) // 2, y)] if y - x > LEAF else [(x, y)] for x, y in (left, right)]
            if own:
                first, second = halves[0]
                todo += [(first, second), (second, second), (first, first)]
            else:
                todo += [(x, y) for x in halves[0] for y in halves[1]]


def link_cell(ids: list[int], sides: list[int], labels: list[int], texts: list[bytes], width: int, percent: int) -> list[tuple[int, int]]:
    """Links between the documents of one cell: all of them, or those of side 0 with those of side 1.

    Documents with equal ``labels`` are known to be connected.
    """
    sets = [shingle_set(text, width) for text in texts]
    # Sets of one size range could be similar; among them, alike sets tend to have the same least hash.
    step = math.log(100 / min(percent, 99))
    order = sorted(range(len(ids)), key=lambda i: (sides[i], int(math.log(len(sets[i])) / step), sets[i][0], ids[i]))
    tree = SignatureTree([sets[i] for i in order], percent)
    tree.labels = np.unique([labels[i] for i in order], return_inverse=True)[1]
    border = sum(side == 0 for side in sides)
    if border == len(ids):
        tree.join((0, border), (0, border))
    else:
        tree.join((0, border), (border, len(ids)))
    return [(ids[order[a]], ids[order[b]]) for a, b in tree.links]


def linked(cells: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links within each cell; ``cells`` has ``cluster, first, second, side, label, node``."""

    def cell_links(cell: list[tuple]) -> list[tuple[int, int]]:
        if len(cell) < 2:
            return []
        return link_cell(*(list(values) for values in zip(*cell)), width, percent)

    def join_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, cell, links = None, [], []
        for batch in batches:
            for cluster, first, second, *member in zip(*(column.to_pylist() for column in batch.columns)):
                if current != (cluster, first, second):
                    links += cell_links(cell)
                    current, cell = (cluster, first, second), []
                cell.append(member)
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links], link_schema)
            links = []
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in cell_links(cell)], link_schema)

    link_schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    keys = ["cluster", "first", "second"]
    rows = cells.join(texts, "node").select(*keys, "node", "side", "label", "text")
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(join_cells, LINKS)


def clusters_of(keyed: DataFrame) -> DataFrame:
    """``(node, cluster)`` for the sets of ``keyed`` (``node, key``) that share keys with others."""
    shared = keyed.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    links = keyed.join(shared.select("key", "least"), "key").select(F.col("node").alias("a"), F.col("least").alias("b"))
    return components(links.where("a <> b").distinct()).withColumnRenamed("component", "cluster")


def similarity_components(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked when the shingles they share are at least
    ``percent`` of those that either has.  ``component_id`` is the smallest id that can be reached by links.
    """
    ids = docs.select("doc_id", F.coalesce("doc_id", F.lit(-1)).alias("id"), "text")
    described = materialize(
        ids.withColumn("set", described_sets(F.col("text"), width, percent)).select(
            "doc_id", "id", F.xxhash64("text").alias("text_hash"), "set.*"
        ),
        "shingle_sets",
    )
    filled = described.where("n_shingles > 0")
    sets = filled.groupBy("content").agg(F.min(F.struct("id", "text_hash")).alias("first"), F.first("keys").alias("keys"))
    sets = sets.select("content", F.col("first.id").alias("node"), "first.text_hash", "keys")
    cluster = materialize(clusters_of(sets.select("node", F.explode("keys").alias("key"))), "clusters")
    wanted = sets.select("node", "text_hash").join(cluster.select("node"), "node", "left_semi")
    texts = materialize(
        ids.select(F.col("id").alias("node"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
        .join(wanted, ["node", "text_hash"], "left_semi")
        .dropDuplicates(["node", "text_hash"]),
        "cluster_texts",
    )
    sized = cluster.join(cluster.groupBy("cluster").agg(F.count("*").alias("n")), "cluster")
    blocks = F.ceil(F.col("n") / BLOCK)
    members = materialize(
        sized.select("node", "cluster", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).alias("block")), "clusters"
    )
    own = members.select(
        "cluster", F.col("block").alias("first"), F.col("block").alias("second"), F.lit(0).alias("side"), F.col("node").alias("label"), "node"
    )
    links = materialize(linked(own, texts, width, percent), "links")
    large = members.where("blocks > 1")
    if not large.isEmpty():
        links = links.union(_links_between_blocks(large, links, texts, width, percent))
    same = filled.join(sets.select("content", "node"), "content").select(F.col("id").alias("a"), F.col("node").alias("b"))
    # Copies join their set's smallest id; only sets with links need the rounds.
    found = components(links)
    top = same.join(found, F.col("b") == F.col("node"), "left").select(F.col("a").alias("id"), F.coalesce("component", "b").alias("component"))
    top = top.groupBy("id").agg(F.min("component").alias("component"))
    return described.join(top, "id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """The documents without those that a document with a smaller id stands for.

    Rows that share an id are one document and stay or go together.  Other columns stay as they are, whatever their names.
    """
    found = similarity_components(docs, width, percent)
    gone = found.where("component_id < coalesce(doc_id, -1)").select(F.coalesce("doc_id", F.lit(-1)).alias("id")).distinct()
    return docs.join(gone, F.coalesce(docs["doc_id"], F.lit(-1)) == gone["id"], "left_anti")


def _links_between_blocks(large: DataFrame, links: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect what lies in different blocks of the large clusters."""

    def labelled(found: DataFrame) -> DataFrame:
        parts = components(found).withColumnRenamed("component", "label")
        return large.join(parts, "node", "left").withColumn("label", F.coalesce("label", "node"))

    # One set of each connected part stands for it.
    heads = labelled(links).groupBy("cluster", F.col("label").alias("node")).agg(F.count("*").alias("n"))
    sizes = heads.groupBy("cluster").agg(F.count("*").alias("heads"))
    share = F.pmod(F.xxhash64("node"), F.ceil(F.col("heads") / BLOCK))
    tops = heads.join(sizes, "cluster").withColumn("first", share).select(
        "cluster", "first", F.col("first").alias("second"), F.lit(0).alias("side"), F.col("node").alias("label"), "node"
    )
    upper = materialize(linked(tops, texts, width, percent), "links")
    parts = materialize(labelled(links.union(upper)), "clusters")
    # Clusters that are still in several parts are compared block by block, each pair of blocks once.
    open_clusters = parts.groupBy("cluster").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x < y")
    rest = parts.join(open_clusters.select("cluster"), "cluster", "left_semi").withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    )
    pairs = rest.where("other <> block").select(
        "cluster",
        F.least("block", "other").alias("first"),
        F.greatest("block", "other").alias("second"),
        (F.col("block") > F.col("other")).cast("int").alias("side"),
        "label",
        "node",
    )
    return upper.union(materialize(linked(pairs, texts, width, percent), "links"))

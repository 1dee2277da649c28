"""Near-duplicate texts: an n-gram Jaccard join through a MinHash LSH forest.

Each tree of the forest sorts texts by a sequence of MinHash values, so texts that share a
prefix stand together. Prefixes are shortened from the longest until texts at the threshold
meet in some tree with the target recall; a longer prefix leaves fewer chance neighbours.
Texts that share a prefix are compared exactly, as sets of word n-grams, where they stand:
only each text's number of links and one edge into its group leave a task, so thousands of
near copies of a text never become millions of pairs. A prefix shared by more texts than a
block holds is dealt out as pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailymart.llm.words import mixed, shingles, word_hashes
from dailymart.sources.storage import shared_dir

TREES = 12
BLOCK = 1000


def prefix_length(threshold: float, recall: float, trees: int = TREES, longest: int = 16) -> int:
    """The longest prefix that finds a pair at the threshold with the target recall.

    Prefixes of k values agree in a tree with probability threshold^k.
    """
    for k in range(longest, 1, -1):
        if 1 - (1 - threshold ** k) ** trees >= recall:
            return k
    return 1


def _prefixes(width: int, length: int, trees: int) -> Callable[[pa.Array], pa.Array]:
    """For each text, one hash of its MinHash prefix in each tree; NULL without words."""

    def prefixes(texts: pa.Array) -> pa.Array:
        rng = np.random.default_rng(5)
        factors = rng.integers(0, 2**32, trees * length, dtype=np.uint32) | np.uint32(1)
        offsets = rng.integers(0, 2**32, trees * length, dtype=np.uint32)
        out = np.zeros((len(texts), trees), dtype=np.uint64)
        empty = np.ones(len(texts), dtype=bool)
        for first, last, hashes, bounds in word_hashes(texts):
            grams, ends = shingles(hashes, bounds, width)
            rows = np.flatnonzero(np.diff(ends))
            if not len(rows):
                continue
            empty[first + rows] = False
            short = (grams >> np.uint64(32)).astype(np.uint32)
            for tree in range(trees):
                key = np.full(len(rows), tree + 1, dtype=np.uint64)
                for j in range(tree * length, (tree + 1) * length):
                    least = np.minimum.reduceat((short ^ offsets[j]) * factors[j], ends[rows])
                    key = mixed(key * np.uint64(0x2545F4914F6CDD1D) + least)
                out[first + rows, tree] = key
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, out.size + 1, trees, dtype=np.int32)),
                                         pa.array(out.view(np.int64).ravel()), mask=pa.array(empty))
        return lists

    return prefixes


def _gram_sets(width: int) -> Callable[[pa.Array], pa.Array]:
    """For each text, its distinct word n-grams as sorted 32-bit hashes.

    Between two texts of 20,000 words a chance match of hashes is expected once in ten pairs,
    and changes their similarity by under 0.0001.
    """

    def gram_sets(texts: pa.Array) -> pa.Array:
        values, sizes = [np.zeros(0, np.int32)], np.zeros(len(texts) + 1, dtype=np.int64)
        for first, last, hashes, bounds in word_hashes(texts):
            grams, ends = shingles(hashes, bounds, width)
            row = np.repeat(np.arange(last - first, dtype=np.uint64), np.diff(ends))
            both = np.unique((row << np.uint64(32)) | (grams >> np.uint64(32)))
            values.append((both & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32))
            sizes[first + 1:last + 1] = np.bincount((both >> np.uint64(32)).astype(np.int64), minlength=last - first)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), pa.array(np.concatenate(values)))

    return gram_sets


def _adjacency(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets have a Jaccard similarity of at least the threshold with which."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        shared = np.array([[sizes[0], common], [common, sizes[1]]])
    else:
        member = np.repeat(np.arange(len(sets)), sizes)
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        repeated = count > 1
        renumbered = np.cumsum(repeated) - 1
        used = repeated[column]
        member, column = member[used], renumbered[column[used]]
        order = np.argsort(column, kind="stable")
        member, column = member[order], column[order]
        shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
        for low in range(0, int(repeated.sum()), 2048):
            a, b = np.searchsorted(column, [low, low + 2048])
            part = np.zeros((len(sets), 2048), dtype=np.float32)
            part[member[a:b], column[a:b] - low] = 1
            shared += part @ part.T
    union = sizes[:, None] + sizes[None, :] - shared
    linked = shared >= threshold * union - 1e-3
    np.fill_diagonal(linked, False)
    return linked


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each member's connected group."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            front = np.array([i])
            root[i] = i
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
                root[front] = i
    return root


def _compare(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the texts of each bucket; rows come sorted by bucket.

    A pair that already met in an earlier tree is counted there only.
    """

    def bucket(rows: pa.Table) -> tuple[list, list, list]:
        nodes = rows.column("node").to_pylist()
        flat = rows.column("grams").combine_chunks()
        ends = flat.offsets.to_numpy()
        values = flat.values.to_numpy()
        sets = [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        linked = _adjacency(sets, threshold)
        tree = rows.column("tree")[0].as_py()
        prefixes = np.array(rows.column("prefixes").to_pylist(), dtype=np.int64)
        for earlier in range(tree):
            linked &= prefixes[:, None, earlier] != prefixes[None, :, earlier]
        side = rows.column("block").to_numpy()
        if rows.column("across")[0].as_py():
            linked &= side[:, None] != side[None, :]
        links = linked.sum(axis=1)
        root = _roots(linked)
        found = np.flatnonzero(links)
        return [nodes[i] for i in found], [nodes[root[i]] for i in found], links[found].tolist()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def done(table: pa.Table) -> pa.RecordBatch:
            key = table.column("bucket").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(key)) + 1), len(key)]
            out: tuple[list, list, list] = ([], [], [])
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if b - a > 1:
                    for column, more in zip(out, bucket(table.slice(a, b - a)), strict=True):
                        column.extend(more)
            return pa.record_batch([pa.array(out[0], pa.binary()), pa.array(out[1], pa.binary()),
                                    pa.array(out[2], pa.int64())], names=["node", "root", "links"])

        for batch in batches:
            key = batch.column("bucket").to_numpy()
            if not len(key):
                continue
            last = int(np.searchsorted(key, key[-1]))  # the last bucket may go on in the next batch
            if last or (waiting and waiting[-1].column("bucket")[-1].as_py() != key[-1]):
                waiting.append(batch.slice(0, last))
                yield done(pa.Table.from_batches(waiting))
                waiting = [batch.slice(last)]
            else:
                waiting.append(batch)
        if waiting:
            yield done(pa.Table.from_batches(waiting))

    return compare


def components(edges: DataFrame) -> DataFrame:
    """Connected components of (node, root) edges: each node with the least node of its component.

    Alternates between joining every neighbour above a node, then every one below it, to its
    least neighbour, until only stars are left; paths shrink by a constant factor each time.
    """
    edges = edges.where("node != root").select(F.greatest("node", "root").alias("u"),
                                               F.least("node", "root").alias("v")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.union(edges.select("v", "u"))
        # A checkpoint before the join lets Spark split the neighbours of a node that has very many.
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).checkpoint()
        up = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = up.groupBy("u").agg(F.min("v").alias("m"))
        edges = (up.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least).distinct().checkpoint())


def text_key(text: Column) -> Column:
    """128 bits that stand for a text; NULL counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def near_duplicate_texts(texts: DataFrame, text: str = "text", threshold: float = 0.8, width: int = 5,
                         recall: float = 0.995, block: int = BLOCK) -> DataFrame:
    """Texts with near duplicates: (node, root, links).

    `node` is the text's key (`text_key`), `root` that of its class and `links` the number of
    other texts whose n-gram sets have at least the threshold's Jaccard similarity with its
    own. Equal texts are one node. Texts without words have no near duplicates.
    """
    shared_dir(texts.sparkSession)
    prefixes = F.arrow_udf(_prefixes(width, prefix_length(threshold, recall), TREES), "array<bigint>")
    gram_sets = F.arrow_udf(_gram_sets(width), "array<int>")
    keyed = texts.select(text_key(F.col(text)).alias("node"), F.col(text).alias("text"))

    forest = (keyed.select("node", prefixes("text").alias("prefixes")).where("prefixes IS NOT NULL")
              .groupBy("node").agg(F.min("prefixes").alias("prefixes")).checkpoint())
    leaves = forest.select("node", F.posexplode("prefixes").alias("tree", "prefix"))
    shared = leaves.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1")
    places = (leaves.join(shared, "prefix").groupBy("node")
              .agg(F.collect_list(F.struct("tree", "prefix", "n")).alias("places")))
    # Copies of a text have equal sets; one goes on, picked before the shuffle.
    sets = keyed.select("node", gram_sets("text").alias("grams")).groupBy("node").agg(F.first("grams").alias("grams"))
    members = (sets.join(places, "node").join(forest, "node")
               .select("node", "grams", "prefixes", F.explode("places").alias("p"))
               .withColumn("blocks", F.ceil(F.col("p.n") / block).cast("int"))
               .withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select(F.xxhash64("p.prefix", F.least("block", "other"), F.greatest("block", "other")).alias("bucket"),
                       "node", "grams", "prefixes", F.col("p.tree").alias("tree"), "block",
                       (F.col("block") != F.col("other")).alias("across")))
    found = (members.repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_compare(threshold), "node binary, root binary, links bigint").checkpoint())
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    return (links.join(components(found.select("node", "root")), "node", "left")
            .select("node", F.coalesce("root", "node").alias("root"), "links").checkpoint())


def classify(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Add `text_key`, `class_key` and `n_links` to each document.

    Documents of equal `class_key` hold equal texts or are joined by a chain of near
    duplicates; `n_links` counts the other texts that are near duplicates of the document's
    own. NULL and empty texts form one class without links. Existing columns of these names
    are replaced.
    """
    found = near_duplicate_texts(docs, text, **options).withColumnRenamed("node", "text_key")
    own = [c for c in docs.columns if c not in ("text_key", "class_key", "n_links")]
    return (docs.select(*own, text_key(F.col(text)).alias("text_key")).join(found, "text_key", "left")
            .select(*own, "text_key", F.coalesce("root", "text_key").alias("class_key"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("n_links")))

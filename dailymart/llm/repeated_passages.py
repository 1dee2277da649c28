"""Removing passages that repeat anywhere in a corpus, by suffix arrays of shards.

A passage is repeated when a string of `length` bytes starts at two places, in one text or in
two. To compare only what can be equal, every start is given an anchor: the string of
ANCHOR_BYTES bytes with the least hash within its passage. Equal passages have equal anchors, so
each anchor's passages can be compared on their own, wherever their texts are stored.

Neighbouring starts with the same anchor form a run. Runs with equal bytes are found by
counting their hashes, and go on once. The bytes of differing runs with the same anchor are
brought together in shards, whose suffixes are sorted; passages stand next to their equals there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailymart.llm.suffix_arrays import suffix_array
from dailymart.llm.words import Fingerprints, text_bytes
from dailymart.sources.storage import shared_dir

ANCHOR_BYTES = 64
#: Texts are hashed in parts of this many bytes.
PART_BYTES = 1 << 18
#: Shards are sorted in parts of about this many bytes, at 100 bytes of memory for each.
SHARD_BYTES = 1 << 17
#: Runs of one anchor that a shard takes at most.
RUNS_PER_SHARD = 3000

SPANS = "array<struct<first:int,starts:int>>"
RUNS = "struct<anchor:array<bigint>,content:array<bigint>,first:array<int>,starts:array<int>>"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def _list_of(rows: np.ndarray, n: int, columns: dict[str, pa.Array]) -> pa.ListArray:
    """Structs dealt to their texts; `rows` is sorted."""
    ends = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(list(columns.values()), names=list(columns)))


def _parts(ends: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first byte, byte after the last, starts' lower bounds, upper bounds by text) of parts of about PART_BYTES."""
    low, high = ends[:-1], np.maximum(ends[1:] - length + 1, ends[:-1])
    at = int(ends[0])
    while at < ends[-1]:
        until = min(at + PART_BYTES, int(ends[-1]))
        yield at, min(until + length, int(ends[-1])), np.clip(low, at, until), np.clip(high, at, until)
        at = until


def _runs(length: int) -> Callable[[pa.Array], pa.Array]:
    """Each text's runs of starts with one anchor; `first` is the byte at which a run begins."""
    width = length - ANCHOR_BYTES + 1
    places = np.uint64((1 << 24) - 1)

    def runs(texts: pa.Array) -> pa.Array:
        data, ends = text_bytes(texts)
        found: list[tuple[np.ndarray, ...]] = [tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))]
        for begin, stop, low, high in _parts(ends, length):
            if stop - begin < length:
                continue
            prints = Fingerprints(data[begin:stop])
            at = np.arange(stop - begin - ANCHOR_BYTES + 1)
            hashes = prints(at, at + ANCHOR_BYTES)
            owner = (_sliding_least((hashes & ~places) | at.astype(np.uint64), width) & places).astype(np.int64)
            used = np.zeros(len(owner) + 1, dtype=np.int64)
            inside = high > low
            np.add.at(used, low[inside] - begin, 1)
            np.add.at(used, high[inside] - begin, -1)
            starts = np.flatnonzero(np.cumsum(used[:-1]))
            if not len(starts):
                continue
            own = owner[starts]
            cut = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            first, count = starts[cut], np.diff(np.r_[cut, len(starts)])
            found.append((np.searchsorted(ends, first + begin, side="right") - 1, hashes[own[cut]],
                          prints(first, first + count - 1 + length), first + begin, count))
        row, anchor, content, first, count = map(np.concatenate, zip(*found, strict=True))
        bounds = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32))
        columns = {"anchor": anchor.view(np.int64), "content": content.view(np.int64),
                   "first": (first - ends[row]).astype(np.int32), "starts": count.astype(np.int32)}
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, pa.array(c)) for c in columns.values()],
                                          names=list(columns))

    return runs


def repeated_starts(pieces: list[np.ndarray], starts: np.ndarray, length: int) -> np.ndarray:
    """Which starts of the pieces' passages also start elsewhere among them, by a suffix array.

    The first `starts[i]` bytes of piece i are starts. The flags of all pieces follow one another.
    """
    sizes = np.array([len(p) + 1 for p in pieces])
    begin = np.cumsum(sizes) - sizes
    text = np.ones(sizes.sum() + 1, dtype=np.int16)  # 1 ends a piece
    text[-1] = 0
    data = np.concatenate([x for p in pieces for x in (p, np.zeros(1, np.uint8))])
    inside = np.ones(len(data), dtype=bool)
    inside[begin + sizes - 1] = False
    text[:-1][inside] = data[inside].astype(np.int16) + 2
    own = np.repeat(begin - np.cumsum(starts) + starts, starts) + np.arange(starts.sum())
    is_own = np.zeros(len(text), dtype=bool)
    is_own[own] = True
    order = suffix_array(text, length)
    order = order[is_own[order]]
    prints = Fingerprints(data)(order, order + length)
    # Whether neighbours have a common prefix of `length` bytes, put back in the order of the text.
    same = prints[1:] == prints[:-1]
    common = np.zeros(len(text), dtype=bool)
    common[order[1:][same]] = True
    common[order[:-1][same]] = True
    return common[own]


def _flag_runs(flags: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Spans of the flagged starts of each run."""
    row = np.repeat(np.arange(len(starts)), starts)
    edge = np.r_[True, row[1:] != row[:-1]] if len(row) else np.zeros(0, bool)
    before, after = np.r_[False, flags[:-1]] & ~edge, np.r_[flags[1:], False] & ~np.r_[edge[1:], True]
    low, high = np.flatnonzero(flags & ~before), np.flatnonzero(flags & ~after)
    base = np.cumsum(starts) - starts
    return _list_of(row[low], len(starts), {"first": pa.array((low - base[row[low]]).astype(np.int32)),
                                            "starts": pa.array((high - low + 1).astype(np.int32))})


def _sort_shard(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Flag repeated starts of runs that come sorted by anchor; an anchor's runs are sorted together."""

    def flagged(table: pa.Table) -> pa.RecordBatch:
        starts = table.column("starts").to_numpy().astype(np.int64)
        pieces = [np.frombuffer(p.as_buffer(), dtype=np.uint8) for p in table.column("piece")]
        spans = _flag_runs(repeated_starts(pieces, starts, length), starts)
        out = pa.record_batch([table.column("anchor").combine_chunks(), table.column("content").combine_chunks(), spans],
                              names=["anchor", "content", "spans"])
        return out.filter(pa.array(np.diff(spans.offsets.to_numpy()) > 0))

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            while batch.num_rows:
                anchor = batch.column("anchor").to_numpy()
                total = size + np.cumsum(batch.column("starts").to_numpy() + length)
                full = int(np.searchsorted(total, SHARD_BYTES))
                if full >= len(anchor):
                    waiting.append(batch)
                    size = int(total[-1])
                    break
                # The part ends where the anchor does that fills it.
                end = int(np.searchsorted(anchor, anchor[full], side="right"))
                waiting.append(batch.slice(0, end))
                if end == len(anchor):
                    size = int(total[-1])
                    break
                yield flagged(pa.Table.from_batches(waiting))
                waiting, size, batch = [], 0, batch.slice(end)
        if waiting:
            yield flagged(pa.Table.from_batches(waiting))

    return shard


def _passage_prints(length: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """A hash of the passage at each start of a run."""

    def prints(pieces: pa.Array, starts: pa.Array) -> pa.Array:
        hashes, counts = [np.zeros(0, np.uint64)], starts.to_numpy()
        for piece, count in zip(pieces, counts.tolist(), strict=True):
            at = np.arange(count)
            hashes.append(Fingerprints(np.frombuffer(piece.as_buffer(), dtype=np.uint8))(at, at + length))
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)),
                                        pa.array(np.concatenate(hashes).view(np.int64)))

    return prints


def _cut(length: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Remove the passages that start in the given spans."""

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, ends = text_bytes(texts)
        kept, removed, runs = [], [], []
        for i, own in enumerate(spans):
            text = data[ends[i]:ends[i + 1]]
            if not own.is_valid or not len(own):
                kept.append(text.tobytes())
                removed.append(0)
                runs.append(0)
                continue
            first, starts = own.values.field("first").to_numpy(), own.values.field("starts").to_numpy()
            edges = np.zeros(len(text) + 1, dtype=np.int64)
            np.add.at(edges, first, 1)
            np.add.at(edges, first + starts - 1 + length, -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept.append(text[~gone].tobytes())
            removed.append(int(gone.sum()))
            runs.append(int((gone & ~np.r_[False, gone[:-1]]).sum()))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                          names=["kept", "n_removed", "n_spans"])

    return cut


def whole_characters(kept: Column) -> Column:
    """The bytes that are left of a text as a string, without characters of which a part was cut off."""
    return F.replace(F.make_valid_utf8(kept.cast("string")), F.lit("\ufffd"), F.lit(""))


def _text_key(text: Column) -> list[Column]:
    """96 bits that stand for a text, as two numbers."""
    return [F.xxhash64(text).alias("_k1"), F.crc32(text.cast("binary")).alias("_k2")]


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 400, runs_per_shard: int = RUNS_PER_SHARD) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts anywhere else.

    Texts are compared as UTF-8 bytes, as they come in; strings never cross texts. Equal texts of at
    least `length` bytes repeat one another and so lose all bytes. NULL counts as empty. `length` must be over
    ANCHOR_BYTES.

    Adds `kept` (the bytes left, in order; a character may have been cut), `n_removed` and `n_spans` (the maximal
    runs of removed bytes). Existing columns of these names are replaced.
    """
    shared_dir(docs.sparkSession)
    own = [c for c in docs.columns if c not in ("kept", "n_removed", "n_spans")]
    body = F.coalesce(F.col(text), F.lit(""))
    key = ["_k1", "_k2"]
    texts = docs.select(body.alias("text")).where(F.octet_length("text") >= length)

    runs = (texts.select(*_text_key(F.col("text")), F.arrow_udf(_runs(length), RUNS)("text").alias("runs"))
            .groupBy(*key).agg(F.first("runs").alias("runs"), F.count("*").alias("copies")).checkpoint())
    places = runs.select(*key, "copies", F.inline(F.arrays_zip("runs.anchor", "runs.content", "runs.first", "runs.starts")))
    # Most anchors stand in one place only, and nothing that has them can repeat.
    # A checkpoint before a join lets Spark split the rows of a very common key.
    shared = places.groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor").checkpoint()
    places = places.join(shared, "anchor", "left_semi").checkpoint()
    # Each run once, with the place of one of its copies; which one may differ between attempts, hence the checkpoint.
    contents = places.groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"), *[F.first(c).alias(c) for c in (*key, "first", "starts")]).checkpoint()
    unlike = contents.groupBy("anchor").agg(F.count("*").alias("unlike")).where("unlike > 1").checkpoint()
    wanted = (contents.join(unlike, "anchor").groupBy(*key)
              .agg(F.collect_list(F.struct("anchor", "content", "first", "starts", "unlike")).alias("wanted")))
    pieces = (texts.select(*_text_key(F.col("text")), "text").dropDuplicates(key).join(wanted, key)
              .select(F.col("text").cast("binary").alias("bytes"), F.explode("wanted").alias("w"))
              .select("w.*", F.substring("bytes", F.col("w.first") + 1, F.col("w.starts") + (length - 1)).alias("piece")))

    spans = f"anchor bigint, content bigint, spans {SPANS}"
    sorted_shards = (pieces.where(F.col("unlike") <= runs_per_shard).select("anchor", "content", "starts", "piece")
                     .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sort_shard(length), spans))
    # Runs of an anchor that would overfill a shard: their passages are counted one by one.
    passages = (pieces.where(F.col("unlike") > runs_per_shard)
                .select("anchor", "content", F.posexplode(F.arrow_udf(_passage_prints(length), "array<bigint>")("piece", "starts"))
                        .alias("at", "print")))
    twice = passages.groupBy("anchor", "print").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    counted = (passages.join(twice, ["anchor", "print"]).groupBy("anchor", "content")
               .agg(F.collect_list(F.struct(F.col("at").alias("first"), F.lit(1).alias("starts"))).alias("spans")))
    whole = contents.where("copies > 1").select(
        "anchor", "content", F.array(F.struct(F.lit(0).alias("first"), "starts")).alias("spans"))

    found = (places.join(whole.union(sorted_shards).union(counted), ["anchor", "content"])
             .select(*key, F.transform("spans", lambda s: F.struct((s["first"] + F.col("first")).alias("first"), s["starts"])).alias("spans"))
             .groupBy(*key).agg(F.flatten(F.collect_list("spans")).alias("spans")).checkpoint())
    return (docs.select(*own, *_text_key(body)).join(found, key, "left")
            .select(*own, F.arrow_udf(_cut(length), "struct<kept:binary,n_removed:bigint,n_spans:bigint>")(F.col(text), "spans").alias("_cut"))
            .select(*own, "_cut.*"))

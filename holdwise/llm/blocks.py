"""Documents packed into blocks, and counts of their hashed keys over the whole table.

A statistic such as how often a word occurs in all documents is needed at
every place where the word stands.  Joining each place would move many times
the text.  Instead each block asks once for each of its distinct keys: the
sorted keys of a block are cut into slices, a slice's keys from all blocks
meet in one task, and the counts go back in the order of the keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm.store import saved, setting
from holdwise.llm.utf8 import parts

BLOCK_BYTES = 4 << 20
#: A slice holds about as many keys as this number of blocks, however many blocks there are.
BLOCKS_PER_SLICE = 4


def _pack(most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    held: dict[str, list[pa.RecordBatch]] = {}

    def block(use: str) -> pa.RecordBatch:
        nonlocal number
        number += 1
        rows = pa.Table.from_batches(held.pop(use)).combine_chunks()
        whole = pa.array([0, len(rows)], pa.int32())
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([use]), pa.ListArray.from_arrays(whole, rows["id"].chunk(0)),
                                           pa.ListArray.from_arrays(whole, rows["text"].chunk(0))], ["block", "use", "ids", "texts"])

    for batch in batches:
        for use in batch["use"].unique().to_pylist():
            for part in parts(batch.filter(pc.equal(batch["use"], use)), "text", most):
                held.setdefault(use, []).append(part)
                if sum(x["text"].nbytes for x in held[use]) >= most:
                    yield block(use)
    for use in list(held):
        yield block(use)


def packed(docs: DataFrame, most: int = BLOCK_BYTES, id_type: str = "long") -> DataFrame:
    """``docs (id, text, use)`` in blocks of one ``use`` and about ``most`` bytes: ``block, use, ids, texts``."""
    with setting(docs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", "500"):
        return saved(docs.select("id", "text", "use").mapInArrow(partial(_pack, most), f"block long, use string, ids array<{id_type}>, texts array<string>"), "blocks")


@contextmanager
def block_by_block(spark: SparkSession):
    """Jobs started inside hold one block at a time: a block is one row, and more in a batch or a hash table would only take memory."""
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"), setting(spark, "spark.sql.execution.useObjectHashAggregateExec", "false"):
        yield


def slice_count(blocks: DataFrame) -> int:
    """Number of slices for the keys of ``blocks``: it grows with the table, so that each slice fits in one task."""
    return max(3 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks.count() // BLOCKS_PER_SLICE)


def to_bytes(values: np.ndarray) -> bytes:
    """64-bit values compressed, all lowest bytes first, so that equal high bytes lie together."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T).data)


def from_bytes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _slices(keys: np.ndarray, n: int) -> np.ndarray:
    """Where each of ``n`` equal ranges of 64-bit values begins in sorted ``keys``, with the end."""
    edges = (np.arange(1, n, dtype=object) * (1 << 64) // n).astype(np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def _ask(keys_of, slices: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                for kind, keys in enumerate(keys_of(batch["texts"][row].values)):
                    keys, counts = np.unique(keys, return_counts=True)
                    at = _slices(keys, slices)
                    used = np.flatnonzero(np.diff(at))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(batch["block"][row].as_py(), len(used))), pa.array([batch["use"][row].as_py()] * len(used), pa.string()),
                         pa.array(np.full(len(used), kind, np.int32)), pa.array(used.astype(np.int32)),
                         pa.array([to_bytes(keys[at[i] : at[i + 1]]) for i in used], pa.binary()),
                         pa.array([to_bytes(counts[at[i] : at[i + 1]]) for i in used], pa.binary())],
                        ["block", "use", "kind", "slice", "keys", "counts"])

    return ask


def _answer(uses: list[str]):
    def answer(asked: pa.Table) -> pa.Table:
        """Per block the counts of its keys in each use, and in one row the number of keys that occur in each."""
        keys = [from_bytes(x.as_py()) for x in asked["keys"]]
        ends = np.cumsum([len(x) for x in keys])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([from_bytes(x.as_py()) for x in asked["counts"]])
        use = np.repeat(asked["use"].to_numpy(), np.diff(ends, prepend=0))
        totals = np.stack([np.bincount(place, np.where(use == u, counts, 0), place.max() + 1) for u in uses])
        given = totals[:, place].astype(np.uint64)
        distinct = [(totals > 0).sum(axis=1).tolist(), int((totals.sum(axis=0) > 0).sum())]
        none = [None] * (len(asked) - 1)
        return pa.table({"block": asked["block"], "kind": asked["kind"], "slice": asked["slice"],
                         "counts": pa.array([to_bytes(np.ascontiguousarray(given[:, e - len(k) : e])) for k, e in zip(keys, ends)], pa.binary()),
                         "distinct": pa.array([[*distinct[0], distinct[1]], *none], pa.list_(pa.int64())),
                         "total": pa.array([totals.sum(axis=1).astype(np.int64).tolist(), *none], pa.list_(pa.int64()))})

    return answer


def counted(blocks: DataFrame, keys_of, uses: list[str]) -> DataFrame:
    """Count hashed keys over all blocks.

    ``keys_of`` maps an Arrow array of texts to arrays of keys, one for each
    kind.  Returns ``block, kind, slice, counts, distinct, total``; ``answers``
    puts the counts of a block together.
    """
    slices = slice_count(blocks)
    asked = blocks.mapInArrow(_ask(keys_of, slices), "block long, use string, kind int, slice int, keys binary, counts binary")
    return saved(asked.groupBy("kind", "slice").applyInArrow(
        _answer(uses), "block long, kind int, slice int, counts binary, distinct array<long>, total array<long>"), "counts")


def with_answers(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """``blocks`` with the column ``answers``, for ``answers``; null for a block without keys."""
    mine = counts.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("kind", "slice", "counts"))).alias("answers"))
    return blocks.join(mine, "block", "left")


def answers(given: pa.Scalar, kind: int, uses: int) -> np.ndarray:
    """Counts (uses x keys) of a block's distinct keys of one kind, in ascending order of the keys."""
    found = [from_bytes(x["counts"]).reshape(uses, -1) for x in given.as_py() or () if x["kind"] == kind]
    return np.concatenate(found, axis=1) if found else np.empty((uses, 0), np.uint64)


def _ask_owners(keys_of, slices: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch["answers"] if "answers" in batch.schema.names else [None] * len(batch)
            for row in range(len(batch)):
                for kind, keys, ids in keys_of(batch["ids"][row].values.to_numpy(), batch["texts"][row].values, given[row]):
                    keys, first, last = owners(keys, ids)
                    at = _slices(keys, slices)
                    used = np.flatnonzero(np.diff(at))
                    cut = lambda x: pa.array([to_bytes(x[at[i] : at[i + 1]]) for i in used], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(batch["block"][row].as_py(), len(used))), pa.array(np.full(len(used), kind, np.int32)),
                         pa.array(used.astype(np.int32)), cut(keys), cut(first), cut(last - first)], ["block", "kind", "slice", "keys", "first", "more"])

    return ask


def owners(keys: np.ndarray, first: np.ndarray, last: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with the smallest and the largest id that has each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    if not len(start):
        return keys, first[:0], first[:0]
    return keys[start], np.minimum.reduceat(first[order], start), np.maximum.reduceat((first if last is None else last)[order], start)


def _answer_owners(asked: pa.Table) -> pa.Table:
    keys = [from_bytes(x.as_py()) for x in asked["keys"]]
    ends = np.cumsum([len(x) for x in keys])
    keys = np.concatenate(keys)
    first = np.concatenate([from_bytes(x.as_py()) for x in asked["first"]]).view(np.int64)
    last = first + np.concatenate([from_bytes(x.as_py()) for x in asked["more"]]).view(np.int64)
    known, first, last = owners(keys, first, last)
    place = np.searchsorted(known, keys)
    given = np.stack([first[place], last[place] - first[place]])
    starts = np.concatenate([[0], ends[:-1]])
    return pa.table({"block": asked["block"], "kind": asked["kind"], "slice": asked["slice"],
                     "counts": pa.array([to_bytes(np.ascontiguousarray(given[:, a:b])) for a, b in zip(starts, ends)], pa.binary())})


def owned(blocks: DataFrame, keys_of) -> DataFrame:
    """For hashed keys, the smallest id that has each in the whole table, and how far the largest is above it.

    ``keys_of(ids, texts, answers)`` yields kinds with their keys and the id of
    each.  ``answers`` reads the result, two numbers for each key of a block.
    """
    slices = slice_count(blocks)
    asked = blocks.mapInArrow(_ask_owners(keys_of, slices), "block long, kind int, slice int, keys binary, first binary, more binary")
    return saved(asked.groupBy("kind", "slice").applyInArrow(_answer_owners, "block long, kind int, slice int, counts binary"), "owners")

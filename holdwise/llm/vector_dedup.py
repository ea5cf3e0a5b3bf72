"""Near-duplicate vectors by iterative quantisation.

Rotations are learned that turn centred vectors into balanced binary codes
with little quantisation error.  The codes are cut into substrings, each the
key of one Hamming table; vectors that share a table's key are compared by
the cosine of the original vectors.  Substrings get longer with the number of
vectors, so that buckets keep their size, and their number follows from the
share of pairs at the threshold that must meet in a bucket.

Seen from the mean, two vectors stand at a wider angle the closer they are to
it.  Those within some radius are therefore compared with each other in a
table of their own, and the radius bounds the angle of all other pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm.components import components
from holdwise.llm.store import saved
from holdwise.sources.tables import table_path

SAMPLE_VECTORS = 20_000
BLOCK_ROWS = 1000
#: Cost of a vector's entry in a table, in comparisons.
ENTRY = 64


def learn_rotations(vectors: np.ndarray, n: int, steps: int = 30, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The mean of ``vectors`` and ``n`` projections (dimensions x codes bits), each from another random start."""
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    axes = np.linalg.svd(centred, full_matrices=False)[2].T if len(vectors) >= vectors.shape[1] else np.eye(vectors.shape[1])
    data, rng, found = centred @ axes, np.random.default_rng(seed), []
    for _ in range(n):
        turn = np.linalg.qr(rng.normal(size=(data.shape[1],) * 2))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(np.where(data @ turn >= 0, 1.0, -1.0).T @ data)
            turn = (left @ right).T
        found.append(axes @ turn)
    return mean, np.concatenate(found, axis=1)


def table_shape(n: int, threshold: float, recall: float, norms: np.ndarray) -> tuple[int, int, float]:
    """Bits of a substring, number of tables and radius for ``n`` unit vectors, a sample of which is ``norms`` away from the mean.

    Two vectors differ in a bit with probability ``angle / pi``, the angle being
    that at the mean.  If they are ``apart`` from each other and the farther one
    is more than ``radius`` from the mean, its sine is at most ``apart / radius``.
    Pairs within the radius are all compared.  Of the radii that leave such a
    bound, the one with the least work is taken.
    """
    bits = max(4, round(math.log2(max(n, 2))) - 4)
    apart = math.sqrt(2 - 2 * threshold)
    norms = np.sort(norms)
    best = n, 0, math.inf
    for share in np.linspace(0, 1, 101)[:-1]:
        radius = norms[int(share * len(norms))] * (1 - 1e-9)
        if radius > apart:
            meet = (1 - math.asin(apart / radius) / math.pi) ** bits
            tables = math.ceil(math.log(1 - recall) / math.log(1 - meet))
            best = min(best, (tables * (ENTRY + n / 2**bits) + share**2 * n, tables, radius))
    return bits, *best[1:]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _table_keys(mean: np.ndarray, projection: np.ndarray, bits: int, tables: int, radius: float):
    """Add the key of each table to the vectors; the last table has only those within ``radius`` of the mean."""
    values = 1 << np.arange(bits, dtype=np.int64)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch["vector"])
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            centred = vectors - mean
            code = (centred @ projection)[:, : bits * tables] >= 0
            key = np.zeros((len(batch), tables + 1), np.int64)
            key[:, :tables] = (code.reshape(len(batch), tables, bits) * values).sum(axis=2)
            none = np.zeros(key.shape, bool)
            none[:, tables] = np.linalg.norm(centred, axis=1) > radius
            keys = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * (tables + 1), pa.int32()), pa.array(key.ravel(), mask=none.ravel()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["copies"], batch["vector"], keys], ["id", "copies", "vector", "keys"])

    return keys


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of one cell at a time, from batches sorted by cell."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]).combine_chunks() if held is not None else rows
        cell = np.stack([rows[c].to_numpy() for c in ("table", "key", "low", "high")])
        ends = np.flatnonzero((cell[:, 1:] != cell[:, :-1]).any(axis=0)) + 1
        start = 0
        for end in ends:
            if end - start > 1:
                yield rows.slice(start, end - start)
            start = end
        held = rows.slice(start)
    if held is not None and len(held) > 1:
        yield held


def _link(threshold: float):
    """Compare the vectors of each cell; per vector, its links found here and the smallest id it is linked to."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            cell = cell.combine_chunks()
            vectors = _matrix(cell["vector"].chunk(0))
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            low, high, block = (cell[c][0].as_py() if c != "block" else cell[c].to_numpy() for c in ("low", "high", "block"))
            near = np.triu(vectors @ vectors.T >= threshold, 1)
            if low != high:
                near &= block[:, None] != block
            a, b = np.nonzero(near)
            if not len(a):
                continue
            # A pair that meets in several tables counts in the first.
            keys = _matrix(cell["keys"].chunk(0))
            own = (keys[a] == keys[b]).argmax(axis=1) == cell["table"][0].as_py()
            a, b = a[own], b[own]
            ids, copies = cell["id"].to_numpy(), cell["copies"].to_numpy()
            links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            nearest = ids.copy()
            np.minimum.at(nearest, a, ids[b])
            np.minimum.at(nearest, b, ids[a])
            # Chains inside the cell: follow the smallest neighbour's own smallest neighbour.
            while True:
                before = nearest.copy()
                np.minimum.at(nearest, a, before[b])
                np.minimum.at(nearest, b, before[a])
                if (before == nearest).all():
                    break
            linked = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked].astype(np.int64)), pa.array(nearest[linked])], ["id", "links", "nearest"])

    return link


def _links_of(usable: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Per distinct vector of ``usable (id, vector)``, all of one length: ``vector``, ``links`` and ``component``.

    Rotations are learned from ``SAMPLE_VECTORS`` vectors at most, chosen by a
    hash of their id; all are indexed.  Equal vectors are compared once.
    """
    distinct = saved(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")

    n = distinct.count()
    sample = np.array([r.vector for r in distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("vector").collect()])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    bits, tables, radius = table_shape(n, threshold, recall, np.linalg.norm(sample - sample.mean(axis=0), axis=1))
    mean, projection = learn_rotations(sample, max(1, math.ceil(bits * tables / sample.shape[1])))
    coded = saved(distinct.select("id", "copies", "vector").mapInArrow(
        _table_keys(mean, projection, bits, tables, radius), "id long, copies long, vector array<double>, keys array<long>"), "codes")

    # Buckets of more than BLOCK_ROWS vectors are compared block by block, each pair of blocks in a cell of its own.
    entries = coded.select("*", F.posexplode("keys").alias("table", "key"))
    blocks = (coded.select(F.posexplode("keys").alias("table", "key")).groupBy("table", "key").count().where("count > 1")
              .select("table", "key", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks")))
    placed = (entries.join(blocks, ["table", "key"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    cells = placed.select("table", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                          "block", "id", "copies", "vector", "keys")
    place = ["table", "key", "low", "high"]
    found = saved(cells.repartition(*place).sortWithinPartitions(*place).mapInArrow(_link(threshold), "id long, links long, nearest long"), "vector-links")

    return (distinct.select("vector", "id", "copies").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
            .join(components(found.where("id != nearest").select(F.col("id").alias("a"), F.col("nearest").alias("b"))), "id", "left")
            .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")))


def _in_range(vector: Column) -> Column:
    """``vector``, multiplied by a power of two if its numbers are so small or large that their squares are not doubles."""
    largest = F.array_max(F.transform(vector, F.abs))
    power = F.greatest(F.least(-F.floor(F.log2(largest)), F.lit(1023)), F.lit(-1023))
    return F.when(largest.between(1e-100, 1e100), vector).otherwise(F.transform(vector, lambda x: x * F.pow(F.lit(2.0), power)))


def link_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.999,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per row of ``vectors``: ``id``, ``n_links`` and ``component_id``.

    Rows link when the cosine of their vectors, in double precision, is at
    least ``threshold``; of pairs just at it, ``recall`` are found, of closer
    ones more.  Only vectors of one length are compared, each length by a search
    of its own.  Vectors that are null, zero, or hold null or non-finite numbers
    link with nothing, nor do rows without an id.
    """
    rows = saved(vectors.select(F.col(id_col).alias("id"), _in_range(F.col(vector_col).cast("array<double>")).alias("vector")), "vectors")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("id").isNotNull() & finite)
    lengths = [r.length for r in usable.select(F.size("vector").alias("length")).distinct().orderBy("length").collect()]
    if not lengths:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    linked = reduce(DataFrame.union, [_links_of(usable.where(F.size("vector") == n), threshold, recall) for n in lengths])
    own = F.col("id").isNotNull()
    return rows.join(linked, "vector", "left").select(
        "id", F.when(own, F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(own, F.coalesce("component", "id")).alias("component_id"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector of ``embeddings``: its near-duplicates, their component, and whether it stays."""
    linked = link_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    return linked.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))

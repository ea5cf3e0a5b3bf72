"""Dropping lines that many documents share.

Lines are compared by a key: the line without white space (space, U+0009 to
U+000D) at both ends, A-Z in lower case.  The hashes of keys found in enough
documents are indexed by a sharded minimal perfect hash, which numbers a
shard's hashes without gaps or storing them; arrays in that order hold a
second hash as fingerprint, the number of documents, and the document that
keeps the line.  Documents probe those arrays, each part of the table asking
once for each of its distinct lines, so that a line found everywhere costs
one question a part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm.store import documents, saved
from holdwise.llm.utf8 import BASE, LOWER, SPACE, Stretches, mixed, parts, utf8

CHECK_BASE = 0xD6E8FEB86659FD93
#: Lines of so many bytes get a standard digest: sums modulo 2**64 are equal for some pairs of regular texts of 1,024 bytes and more.
DIGEST_BYTES = 512
SHARD_LINES = 10_000
INDEX = "shard long, sizes array<long>, bits binary, fingerprints binary, counts binary, keepers binary"


def _line_keys(least: int):
    """Map documents to their lines of at least ``least`` code points: place, two hashes, first of its kind."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                data, bounds = utf8(part["text"])
                breaks = np.append(np.flatnonzero(data == 10), len(data))
                # An empty line that ends a document is left out: no key is that short.
                start = np.union1d(bounds[:-1], breaks[:-1] + 1)
                row = np.minimum(np.searchsorted(bounds, start, "right"), len(bounds) - 1) - 1
                next_break = np.searchsorted(breaks, start)
                number = next_break - np.searchsorted(breaks, bounds[row])
                end = np.minimum(np.append(breaks, len(data))[next_break], bounds[row + 1])
                solid = np.append(np.flatnonzero(~SPACE[data]), len(data))
                first = np.minimum(solid[np.searchsorted(solid, start)], end)
                last = np.clip(solid[np.searchsorted(solid, end) - 1] + 1, first, end)
                points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                long = points[last] - points[first] >= least
                first, last, row, number = first[long], last[long], row[long], number[long]
                low = LOWER[data]
                key, check = Stretches(low).hash(first, last), Stretches(low, CHECK_BASE).hash(first, last)
                for i in np.flatnonzero(last - first >= DIGEST_BYTES):
                    key[i], check[i] = np.frombuffer(hashlib.blake2b(low[first[i] : last[i]], digest_size=16).digest(), np.uint64)
                fresh = np.zeros(len(key), bool)
                fresh[np.unique(np.stack([row.astype(np.uint64), key]), axis=1, return_index=True)[1]] = True
                yield pa.RecordBatch.from_arrays(
                    [part["row"].take(pa.array(row)), part["id"].take(pa.array(row)), pa.array(number, pa.int32()),
                     pa.array(key.view(np.int64)), pa.array(check.view(np.int64)), pa.array(fresh)],
                    ["row", "id", "line", "key", "fingerprint", "fresh"])

    return keys


def perfect_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Bit tables that number distinct ``keys`` without gaps: sizes of the levels, and their bits end to end.

    Keys that meet no other in a level's table are placed there; the rest try the next level.
    """
    sizes, tables = [], []
    while len(keys):
        place = _place(keys, len(sizes), size := 2 * len(keys) + 1)
        alone = np.bincount(place, minlength=size) == 1
        sizes.append(size)
        tables.append(alone)
        keys = keys[~alone[place]]
    return sizes, np.concatenate(tables) if tables else np.empty(0, bool)


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(keys + np.uint64((BASE * (level + 1)) % (1 << 64))) % np.uint64(size)).astype(np.int64)


def numbered(keys: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The numbers of ``keys``; any number, or -1, for keys that the tables were not made from."""
    number, before, offset = np.full(len(keys), -1), np.cumsum(bits), 0
    for level, size in enumerate(sizes):
        open_ = np.flatnonzero(number < 0)
        place = _place(keys[open_], level, size) + offset
        found = bits[place]
        number[open_[found]] = before[place[found]] - 1
        offset += size
    return number


def _index_shard(lines: pd.DataFrame) -> pd.DataFrame:
    keys = lines["key"].to_numpy().view(np.uint64)
    sizes, bits = perfect_hash(keys)
    order = np.argsort(numbered(keys, sizes, bits))
    column = lambda name: lines[name].to_numpy()[order].astype(np.int64).tobytes()
    return pd.DataFrame({"shard": lines["shard"].iloc[:1], "sizes": [sizes], "bits": [np.packbits(bits).tobytes()],
                         "fingerprints": [column("fingerprint")], "counts": [column("documents")], "keepers": [column("keeper")]})


def _probe(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """The asked lines that the shard holds, with the document that keeps each."""
    if not len(index) or not len(asked):
        return asked.iloc[:0][["part", "key", "fingerprint"]].assign(keeper=pd.Series(dtype="int64"))
    shard = index.iloc[0]
    bits = np.unpackbits(np.frombuffer(shard["bits"], np.uint8)).astype(bool)
    number = numbered(asked["key"].to_numpy().view(np.uint64), list(shard["sizes"]), bits)
    stored = lambda name: np.frombuffer(shard[name], np.int64)[number]
    held = (number >= 0) & (stored("fingerprints") == asked["fingerprint"].to_numpy())
    return asked[["part", "key", "fingerprint"]].assign(keeper=stored("keepers"))[held]


def _without_lines(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    rows = []
    for text, numbers in zip(texts, dropped):
        if numbers is None:
            rows.append((text, text.count("\n") + 1, 0))
        else:
            lines, gone = text.split("\n"), set(numbers)
            rows.append(("\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least_length: int = 20, least_documents: int = 3) -> DataFrame:
    """Drop lines found in at least ``least_documents`` documents from all but the one with the largest id.

    Only keys of at least ``least_length`` code points count.  Returns per row
    of ``docs``: ``id``, the remaining ``text``, ``n_lines`` before dropping and
    ``n_dropped``.  A null text is one empty line.  A null id is smaller than
    any other; rows that share an id each count as a document and all keep the line.
    """
    smallest = -(1 << 63)
    content = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                F.coalesce(F.col(text_col), F.lit("")).alias("text")), "content")
    lines = saved(content.select("row", F.coalesce("id", F.lit(smallest)).alias("id"), "text").mapInArrow(
        _line_keys(least_length), "row long, id long, line int, key long, fingerprint long, fresh boolean"), "lines")
    shards = lines.count() // SHARD_LINES + 1
    shard = F.pmod(F.shiftright("key", 20), F.lit(shards))
    shared = (lines.where("fresh").groupBy("key", "fingerprint").agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
              .where(F.col("documents") >= least_documents)
              # Two lines with one key and different fingerprints would need 2**32 lines to be likely: keep the more common.
              .groupBy("key").agg(F.max_by(F.struct("fingerprint", "documents", "keeper"), F.struct("documents", "fingerprint")).alias("line"))
              .select("key", "line.*").withColumn("shard", shard))
    index = saved(shared.groupBy("shard").applyInPandas(_index_shard, INDEX), "line-index")
    part = F.shiftright("row", 33)
    asked = lines.select(part.alias("part"), "key", "fingerprint").distinct().withColumn("shard", shard)
    held = asked.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(_probe, "part long, key long, fingerprint long, keeper long")
    dropped = (lines.withColumn("part", part).join(held, ["part", "key", "fingerprint"]).where("id != keeper")
               .groupBy("row").agg(F.collect_list("line").alias("dropped")))
    cut = F.pandas_udf(_without_lines, "text string, n_lines long, n_dropped long")
    left = content.join(dropped, "row", "left").withColumn("kept", cut("text", "dropped"))
    return left.select("id", "kept.*")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: lines, lines dropped as shared, and the digest of the remaining text."""
    left = drop_shared_lines(documents(spark, data_dir))
    return left.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

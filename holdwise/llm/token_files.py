"""Token ids of a corpus in files that are compressed by Re-Pair grammars and can be read from any place.

A file row is a shard: up to ``SHARD_BYTES`` of text in ascending id order.
Its ids are shortened by replacing frequent neighbours by new symbols, again
and again.  The row holds those rules, the number of ids each symbol stands
for, the shortened sequence, and where each document ends in both, so that one
document is decoded without the ones before it.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdwise.llm.store import documents, scratch_path, setting
from holdwise.llm.utf8 import parts

SHARD_BYTES = 4 << 20
#: Chunks whose ids are kept in a worker; only speed depends on it.
REMEMBERED = 400_000
FORMAT = ("part int, shard int, first long, ids array<long>, ends array<long>, symbol_ends array<long>, "
          "base int, rules binary, lengths binary, symbols binary")

#: Byte-level pre-tokenisers always split between a character and white space after it.
CHUNK = re.compile(r"\s*\S+|\s+")
#: Characters that some libraries count as white space and others do not.
DOUBTFUL = re.compile("[\x1c-\x1f\x85᠎​﻿]")


class Encoder:
    """A byte-level tokenizer that encodes each distinct chunk of text once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.size = self.library.get_vocab_size()
        self.known: dict[str, np.ndarray] = {}

    def chunks(self, text: str) -> list[str]:
        if DOUBTFUL.search(text) or any(s in text for s in self.special):
            return [text]
        return CHUNK.findall(text)

    def ids(self, chunks: list[str]) -> list[np.ndarray]:
        """Ids of distinct chunks."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [c for c in chunks if c not in self.known]
        for chunk, found in zip(new, self.library.encode_batch_fast(new, add_special_tokens=False)):
            self.known[chunk] = np.array(found.ids, np.uint32)
        return [self.known[c] for c in chunks]


@lru_cache(maxsize=4)
def encoder(definition: str) -> Encoder:
    return Encoder(definition)


def repair(symbols: np.ndarray, of: np.ndarray, weight: np.ndarray, base: int, least: int = 16, gain: float = 0.01) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent neighbours by new symbols, from ``base`` on.

    ``of`` numbers the sequence of each symbol and ``weight`` tells how often a
    sequence occurs.  Each round replaces all pairs that occur ``least`` times
    and share no symbol with a more frequent one, as long as a round shortens
    the whole by the share ``gain``.  In a run of equal symbols, every second
    pair counts.  Returns rules (two symbols each), and the
    symbols left with their sequences.
    """
    rules, saved = [], float("inf")
    while saved >= gain * weight[of].sum():
        inside = of[1:] == of[:-1]
        equal = np.flatnonzero(inside & (symbols[1:] == symbols[:-1]))
        if len(equal):
            run = np.flatnonzero(np.diff(equal, prepend=-2) > 1)
            inside[equal[(np.arange(len(equal)) - np.repeat(run, np.diff(run, append=len(equal)))) % 2 == 1]] = False
        inside = np.flatnonzero(inside)
        if not len(inside):
            break
        pairs, place = np.unique(symbols[inside].astype(np.uint64) << np.uint64(32) | symbols[inside + 1], return_inverse=True)
        counts = np.bincount(place, weight[of[inside]])
        taken, chosen = set(), np.full(len(pairs), -1)
        frequent = np.flatnonzero(counts >= least)
        for p in frequent[np.argsort(-counts[frequent], kind="stable")]:
            a, b = int(pairs[p] >> np.uint64(32)), int(pairs[p] & np.uint64(0xFFFFFFFF))
            if a not in taken and b not in taken:
                taken |= {a, b}
                chosen[p] = base + len(rules)
                rules.append((a, b))
        if not taken:
            break
        new = chosen[place]
        at = inside[new >= 0]
        symbols = symbols.copy()
        symbols[at] = new[new >= 0]
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        saved = weight[of[at]].sum()
        symbols, of = symbols[stay], of[stay]
    return np.array(rules, np.uint32).reshape(-1, 2), symbols, of


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of stretches one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _write(definition: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use, part_number, shard, first = encoder(definition), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for part in parts(batch, "text", SHARD_BYTES):
                number: dict[str, int] = {}
                places, sizes = [], []
                for text in part["text"]:
                    own = [number.setdefault(c, len(number)) for c in use.chunks(text.as_py())]
                    places.append(np.array([*own, -1]))
                    sizes.append(len(own) + 1)
                sequences = [*use.ids(list(number)), np.array([end_id], np.uint32)]
                place = np.concatenate(places) % len(sequences)
                plain = np.array([len(x) for x in sequences])
                base = max(use.size, end_id + 1)
                # Each distinct chunk is shortened once; then neighbours are joined across the chunks of a document.
                within, symbols, of = repair(np.concatenate(sequences), np.repeat(np.arange(len(sequences)), plain),
                                             np.bincount(place, minlength=len(sequences)), base)
                short = np.bincount(of, minlength=len(sequences))
                starts = np.cumsum(short) - short
                across, symbols, of = repair(symbols[_gather(starts[place], short[place])], np.repeat(np.repeat(np.arange(len(sizes)), sizes), short[place]),
                                             np.ones(len(sizes)), base + len(within))
                rules = np.concatenate([within, across])
                ends, symbol_ends = np.cumsum(plain[place])[np.cumsum(sizes) - 1], np.cumsum(np.bincount(of, minlength=len(sizes)))
                lengths = np.ones(len(rules) + base, np.uint32)
                for i, (a, b) in enumerate(rules):
                    lengths[base + i] = lengths[a] + lengths[b]
                whole = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part_number], pa.int32()), pa.array([shard], pa.int32()), pa.array([first]), whole(part["id"]), whole(pa.array(ends)),
                     whole(pa.array(symbol_ends)), pa.array([base], pa.int32()), pa.array([rules.tobytes()]), pa.array([lengths[base:].tobytes()]),
                     pa.array([symbols.astype(np.uint32).tobytes()])],
                    [c.split()[0] for c in FORMAT.split(", ")])
                shard, first = shard + 1, first + int(ends[-1])

    return write


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts (null: empty), end each with ``end_id`` and write them to ``path`` in ascending id order, null first."""
    ordered = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    with setting(docs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", "2000"):
        ordered.mapInArrow(_write(definition, end_id), FORMAT).write.option("compression", "zstd").parquet(path)


def expand(symbols: np.ndarray, base: int, rules: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids that a sequence of symbols stands for."""
    lengths = np.concatenate([np.ones(base, np.int64), lengths])
    starts = np.cumsum(lengths) - lengths
    text = np.empty(int(lengths.sum()), np.uint32)
    text[:base] = np.arange(base)
    for i, (a, b) in enumerate(rules.tolist(), base):
        at, half = starts[i], lengths[a]
        text[at : at + half] = text[starts[a] : starts[a] + half]
        text[at + half : at + lengths[i]] = text[starts[b] : starts[b] + lengths[b]]
    return text[_gather(starts[symbols], lengths[symbols])]


def document_ids(shard: dict, number: int) -> np.ndarray:
    """Ids of one document of a file row, decoding only that document."""
    ends = shard["symbol_ends"]
    symbols = np.frombuffer(shard["symbols"], np.uint32)[ends[number - 1] if number else 0 : ends[number]]
    return expand(symbols, shard["base"], np.frombuffer(shard["rules"], np.uint32).reshape(-1, 2), np.frombuffer(shard["lengths"], np.uint32))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = expand(np.frombuffer(row["symbols"], np.uint32), row["base"], np.frombuffer(row["rules"], np.uint32).reshape(-1, 2),
                         np.frombuffer(row["lengths"], np.uint32)).astype("<u4")
            ends = np.array(row["ends"])
            starts = np.concatenate([[0], ends[:-1]])
            n = len(ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * n, pa.int32()), pa.array(row["ids"], pa.int64()), pa.array(starts + row["first"]), pa.array(ends - starts),
                 pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())], ["part", "id", "start", "n_tokens", "ids_crc32"])


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files at ``path``: ``id``, ``start`` (ids before it in all files), ``n_tokens``, ``ids_crc32``."""
    files = spark.read.schema(FORMAT).parquet(path)
    sizes = files.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    found = files.mapInArrow(_checksums, "part int, id long, start long, n_tokens long, ids_crc32 long")
    return found.join(before, "part").select("id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``documents`` as token files and describe each document as read back from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = scratch_path(spark, "token-files")
    write_token_files(documents(spark, data_dir), path, definition)
    return read_checksums(spark, path).withColumnRenamed("id", "doc_id")

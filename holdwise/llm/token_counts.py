"""Token counts of whole texts: the library encodes batches of equal size and only the lengths come back.

Long texts would make a few batches take much longer than the rest, so they are
cut first.  With a SentencePiece model whose pieces hold spaces only at their
beginning, a single space between two other characters is a safe place: no piece
spans it, and the space that the library puts before each text stands for the one
that the cut took away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm.pieces import SPACE, read_model
from holdwise.llm.store import documents

#: Characters after which a text is cut at the next safe place.
PART_CHARACTERS = 400
#: Characters that go to the library at once.
BATCH_CHARACTERS = 1 << 20
SAFE_CUT = re.compile(rf"(?<=[^\s{SPACE}]) (?=[^\s{SPACE}])")


class TokenCounter:
    """Counts the ids that a SentencePiece model gives for texts, without ids for begin and end."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.library.id_to_piece(i) for i in range(self.library.get_piece_size()))
        # The library must also leave characters and spaces as they are and put one space before a text.
        self.cuts = (self.library.normalize("a  ﬁ  é ") == "▁a▁▁ﬁ▁▁é▁"
                     and not any(SPACE in piece.lstrip(SPACE) for piece in pieces))

    def parts(self, text: str) -> Iterator[str]:
        """``text`` cut into parts whose counts add up to its own."""
        start = 0
        while self.cuts and (cut := SAFE_CUT.search(text, start + PART_CHARACTERS)):
            yield text[start : cut.start()]
            start = cut.end()
        yield text[start:]

    def count(self, texts: Iterator[str | None], n_texts: int) -> np.ndarray:
        """Tokens of each text; 0 for null."""
        counts = np.zeros(n_texts, np.int64)
        batch, owners, size = [], [], 0
        for owner, text in enumerate(texts):
            for part in self.parts(text or ""):
                batch.append(part)
                owners.append(owner)
                size += len(part)
                if size >= BATCH_CHARACTERS:
                    self._add(counts, batch, owners)
                    batch, owners, size = [], [], 0
        self._add(counts, batch, owners)
        return counts

    def _add(self, counts: np.ndarray, batch: list[str], owners: list[int]) -> None:
        np.add.at(counts, owners, [len(ids) for ids in self.library.encode(batch, num_threads=1)])


@lru_cache(maxsize=4)
def counter(model: bytes) -> TokenCounter:
    """One counter for each model and Python worker."""
    return TokenCounter(model)


def token_count(model: bytes, text: Column | str) -> Column:
    """Number of tokens of a whole text; 0 for null or empty."""

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(counter(model).count((text.as_py() for text in texts), len(texts)))

    return F.arrow_udf(count, "long")(text)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, whether it has more than ``limit`` tokens.

    A null text counts as empty and has 0 of both.  Repeated rows and ids each
    give a row of their own; an empty table gives an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), token_count(model, text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all ``documents``, and which of them do not fit a window of 4,096 tokens."""
    return count_tokens(documents(spark, data_dir), read_model()).withColumnRenamed("id", "doc_id")

"""SentencePiece encoding and decoding with a Viterbi search over a stream of characters.

For the byte-pair models of SentencePiece, the pieces of a text's beginning up
to any boundary are fixed, so each boundary keeps one back-pointer: the piece
that ends there.  A piece can follow another only if merging would leave just
that boundary between them.  Only boundaries within the longest piece's reach
can still be continued; once all their paths run through one boundary, the ids
before it are final and leave the window.  That is always so between two
characters that no piece holds side by side, so most windows are single words.
Their back-pointers depend on the word's beginning alone and are kept for other
words that begin the same way.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm.store import documents

SPACE = "▁"
#: A piece never goes on with a space after another character, so texts fall apart there.
CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: Ids of chunks and words, beginnings of words and pairs of pieces that were met before are kept, up to this many each; only speed depends on it.
REMEMBERED = 250_000


class PieceCoder:
    """Encodes and decodes with a SentencePiece byte-pair model with byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalize = library.normalize
        ids = range(library.get_piece_size())
        plain = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.ids = {library.id_to_piece(i): i for i in plain}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.endings = {piece[i:] for piece in self.ids for i in range(len(piece))}
        self.neighbours = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.bytes = {int(library.id_to_piece(i)[1:-1], 16): i for i in ids if library.is_byte(i)}
        self.content = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.content[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.content[i] = bytes([value])
        self.content[library.unk_id()] = " ⁇ ".encode()
        self.unknown = library.unk_id()
        self.chunks: dict[str, bytes] = {}
        self.earlier_chunks: dict[str, bytes] = {}
        self.word_ids: dict[str, bytes] = {}
        self.last_pieces: dict[str, str] = {}
        self.follows: dict[tuple[str, str], bool] = {}
        self.grown: dict[str, tuple] = {}

    def growth(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]], bool]:
        """How the symbols at the left and right end of ``piece`` grow as it is merged, and whether one is left.

        Each symbol comes with the score of the merge that made it.  The
        best-scored neighbours merge first, the leftmost of equals.
        """
        if piece not in self.grown:
            symbols = list(piece)
            left, right = [(symbols[0], float("inf"))], [(symbols[-1], float("inf"))]
            while len(symbols) > 1:
                scores = [self.scores.get(a + b, -float("inf")) for a, b in zip(symbols, symbols[1:])]
                best = max(scores)
                if best == -float("inf"):
                    break
                at = scores.index(best)
                symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
                if at == 0:
                    left.append((symbols[0], best))
                if at == len(symbols) - 1:
                    right.append((symbols[-1], best))
            self.grown[piece] = left, right, len(symbols) == 1
        return self.grown[piece]

    def can_follow(self, before: str, piece: str) -> bool:
        """Whether the boundary between two pieces stays when they are merged together.

        Symbols merge in the order of their scores, so a merge across the
        boundary happens if it beats the next merge on either side.
        """
        if not before:
            return self.growth(piece)[2]
        pair = before, piece
        known = self.follows.get(pair)
        if known is None:
            if len(self.follows) >= REMEMBERED:
                self.follows.clear()
            known = self.follows[pair] = self.growth(piece)[2] and self._stays(self.growth(before)[1], self.growth(piece)[0])
        return known

    def _stays(self, before: list[tuple[str, float]], after: list[tuple[str, float]]) -> bool:
        never, i, j = -float("inf"), 0, 0
        while True:
            next_before = before[i + 1][1] if i + 1 < len(before) else never
            next_after = after[j + 1][1] if j + 1 < len(after) else never
            across = self.scores.get(before[i][0] + after[j][0], never)
            if across > next_before and across >= next_after and across > never:
                return False
            if next_before == next_after == never:
                return True
            if next_before >= next_after:
                i += 1
            else:
                j += 1

    def segments(self, text: Iterator[str] | str) -> Iterator[str]:
        """The pieces of a stream of characters, each as soon as it is final."""
        scores, endings, can_follow = self.scores, self.endings, self.can_follow
        window, start = "", 0  # characters from ``start``, the last final boundary but for one piece
        ends: dict[int, int] = {0: 0}  # boundary: length of the piece that ends there
        for at, character in enumerate(text, 1):
            window += character
            candidates, size = [1], len(window)
            for length in range(2, size + 1):
                piece = window[size - length :]
                if piece in scores:
                    candidates.append(length)
                elif piece not in endings:
                    break
            for length in reversed(candidates):
                begin = at - length
                if begin in ends and can_follow(window[begin - ends[begin] - start : begin - start], window[begin - start :]):
                    ends[at] = length
                    break
            if len(window) >= 6 * self.longest:
                final = self._meeting(ends, at)
                keep = final - ends[final]  # the piece before the boundary decides what can follow it
                yield from self._path(window, start, ends, keep)
                window, start = window[keep - start :], keep
                ends = {b: n for b, n in ends.items() if b >= final} | {keep: 0}
        yield from self._path(window, start, ends, start + len(window))

    def _meeting(self, ends: dict[int, int], at: int) -> int:
        """The last boundary on the paths of all boundaries that a piece can still begin at."""
        live = {b for b in range(at - self.longest + 1, at + 1) if b in ends}
        while len(live) > 1:
            live.add((last := max(live)) - ends[last])
            live.remove(last)
        return live.pop()

    @staticmethod
    def _path(window: str, start: int, ends: dict[int, int], to: int) -> list[str]:
        found = []
        while to > start:
            found.append(window[to - ends[to] - start : to - start])
            to -= ends[to]
        return found[::-1]

    def words(self, chunk: str) -> list[str]:
        """``chunk`` cut between characters that no piece holds side by side."""
        if self.neighbours.issuperset(map(add, chunk, chunk[1:])):
            return [chunk]
        cuts = [at for at, pair in enumerate(map(add, chunk, chunk[1:]), 1) if pair not in self.neighbours]
        return [chunk[a:b] for a, b in zip([0, *cuts], [*cuts, len(chunk)])]

    def last_piece(self, beginning: str) -> str:
        """The back-pointer at the end of a word's beginning: the piece that ends there."""
        known = self.last_pieces.get(beginning)
        if known is None:
            candidates = [beginning[-1]]
            for start in range(len(beginning) - 2, -1, -1):
                piece = beginning[start:]
                if piece in self.scores:
                    candidates.append(piece)
                elif piece not in self.endings:
                    break
            for known in reversed(candidates):
                before = beginning[: -len(known)]
                if self.can_follow(before and self.last_piece(before), known):
                    break
            if len(self.last_pieces) >= REMEMBERED:
                self.last_pieces.clear()
            self.last_pieces[beginning] = known
        return known

    def word_pieces(self, word: str) -> list[str]:
        """The pieces of a word; one that outgrows the window is read as a stream."""
        if len(word) > 4 * self.longest:
            return list(self.segments(word))
        found = []
        while word:
            found.append(self.last_piece(word))
            word = word[: -len(found[-1])]
        return found[::-1]

    def encode(self, text: str) -> array:
        ids = array("i")
        for chunk in CHUNK.findall(self.normalize(text)):
            ids.frombytes(self.chunks.get(chunk) or self._chunk_ids(chunk))
        return ids

    def _chunk_ids(self, chunk: str) -> bytes:
        """Ids of a chunk that was not met lately; of two generations of chunks the older one is forgotten."""
        known = self.earlier_chunks.get(chunk)
        if known is None:
            known = b"".join([self.word_ids.get(word) or self._word_ids(word) for word in self.words(chunk)])
        if len(chunk) <= 4 * self.longest:
            if len(self.chunks) >= REMEMBERED // 2:
                self.earlier_chunks, self.chunks = self.chunks, {}
            self.chunks[chunk] = known
        return known

    def _word_ids(self, word: str) -> bytes:
        known = array("i", [i for piece in self.word_pieces(word) for i in self._piece_ids(piece)]).tobytes()
        if len(word) <= 4 * self.longest:
            if len(self.word_ids) >= REMEMBERED:
                self.word_ids.clear()
            self.word_ids[word] = known
        return known

    def _piece_ids(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes.get(b, self.unknown) for b in piece.encode()]

    def decode(self, ids) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        return b"".join(map(self.content.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=4)
def coder(model: bytes) -> PieceCoder:
    """One coder for each model and Python worker."""
    return PieceCoder(model)


def encoded(model: bytes, text: Column | str) -> Column:
    """Per whole text: its piece ids, none for a null or empty one, and whether decoding them gives the text back.

    One function does both: of two that follow each other, Spark would run the first twice.
    """

    def encode(texts: pa.Array) -> pa.Array:
        use, ids, ends, restored = coder(model), array("i"), array("i", [0]), []
        for value in texts:
            text = value.as_py() or ""
            found = use.encode(text)
            ids.extend(found)
            ends.append(len(ids))
            restored.append(use.decode(found) == text)
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
        return pa.StructArray.from_arrays([lists, pa.array(restored, pa.bool_())], ["token_ids", "restored"])

    return F.arrow_udf(encode, "token_ids array<int>, restored boolean")(text)


def decoded(model: bytes, ids: Column | str) -> Column:
    """Texts of piece ids; null for null."""
    def decode(rows: pa.Array) -> pa.Array:
        use = coder(model)
        return pa.array([None if row.values is None else use.decode(row.values.to_numpy().tolist()) for row in rows], pa.string())

    return F.arrow_udf(decode, "string")(ids)


def read_model(folder: str | None = None) -> bytes:
    """The piece model in ``folder``, by default the one that TOKENIZER_DIR names; it goes to the executors with the tasks."""
    import os

    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id``, ``token_ids``, ``n_tokens`` and ``restored``, whether decoding gives the text back.

    It does not for texts that hold the model's own mark for a space, U+2581.
    """
    coded = docs.select(F.col(id_col).alias("id"), encoded(model, text_col).alias("coded"))
    return coded.select("id", "coded.token_ids", F.size("coded.token_ids").alias("n_tokens"), "coded.restored")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all ``documents``, checked by decoding."""
    return encode_documents(documents(spark, data_dir), read_model()).withColumnRenamed("id", "doc_id")

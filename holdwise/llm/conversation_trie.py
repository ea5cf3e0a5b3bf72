"""A trie over the turns of conversations: which beginnings are shared, by how many, and what sharing them saves.

Distinct conversations are sorted by their turns and cut into ranges.  Each task
builds a z-fast trie over its range: a node covers a run of turns without
branches and is found by the digest of its beginning at the depth in the run that
the highest power of two divides.  A binary search over such depths finds where a
conversation leaves the trie in as many look-ups as its length has bits.

Only beginnings of the first and last conversation of a range can also stand in
another.  These few nodes are merged afterwards; all others are final.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.llm.store import saved

ROOT = bytes(16)
#: Turns of distinct conversations that one task holds in its trie.
TURNS_PER_TASK = 200_000
#: Width of the ranges of ids that are joined to one text before they are hashed.
IDS_PER_TEXT = 4096

NODES = ("node binary, depth long, parent binary, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, characters long, outer boolean, above array<binary>")
NODE_TYPES = pa.schema([("node", pa.binary()), ("depth", pa.int64()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
                        ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
                        ("characters", pa.int64()), ("outer", pa.bool_()), ("above", pa.list_(pa.binary()))])


@dataclass(eq=False)
class Node:
    """A run of turns without branches: depths after ``start`` up to ``end``, with a digest and a length for each."""

    start: int
    keys: list[bytes]
    sizes: list[int]
    parent: Node | None = None
    children: dict[bytes, Node] = field(default_factory=dict)
    members: int = 0
    smallest: int | None = None

    @property
    def end(self) -> int:
        return self.start + len(self.keys)

    @property
    def handle(self) -> bytes:
        return self.keys[fattest(self.start, self.end) - self.start - 1]


def fattest(low: int, high: int) -> int:
    """The number in (low, high] that the highest power of two divides."""
    return high & -1 << ((low ^ high).bit_length() - 1)


class ZFastTrie:
    """A compacted trie whose nodes are found by the digests of their handles."""

    def __init__(self):
        self.root = Node(-1, [ROOT], [0])
        self.handles: dict[bytes, Node] = {}

    def exit(self, keys: list[bytes], below: Node | None = None) -> tuple[Node, int]:
        """The node in which a sequence leaves the trie, and the depth up to which it agrees.

        ``keys`` holds the digests of its beginnings, from depth 0; it is
        known to pass through ``below``.
        """
        node = below or self.root
        low, high = node.end, len(keys) - 1
        while low < high:
            depth = fattest(low, high)
            found = self.handles.get(keys[depth])
            if found is None:
                high = depth - 1
            elif found.end < len(keys) and keys[found.end] == found.keys[-1]:
                node, low = found, found.end
            else:
                return found, self._agreed(found, keys, depth)
        child = node.children.get(keys[node.end + 1]) if node.end + 1 < len(keys) else None
        return (node, node.end) if child is None else (child, self._agreed(child, keys, child.start + 1))

    @staticmethod
    def _agreed(node: Node, keys: list[bytes], low: int) -> int:
        """The last depth, ``low`` at least, at which ``keys`` and the node agree."""
        high = min(node.end, len(keys) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            if node.keys[middle - node.start - 1] == keys[middle]:
                low = middle
            else:
                high = middle - 1
        return low

    def add(self, batch: list[tuple[list[bytes], list[int], int, int | None]]) -> None:
        """Insert sequences: digests and lengths from depth 0, number of members, smallest member.

        All exits are searched for first.  From the shallowest exit on, the
        first sequence of each is inserted there, and later ones go on from
        where it branched off.
        """
        found = [(self.exit(sequence[0]), sequence) for sequence in batch]
        branches: dict[tuple[Node, int], Node] = {}
        for place, (keys, sizes, members, smallest) in sorted(found, key=lambda f: f[0][1]):
            node, depth = place if place not in branches else self.exit(keys, branches[place])
            end = self._cut(node, depth)
            branches.setdefault(place, end)
            if depth < len(keys) - 1:
                end = self._hang(end, Node(depth, keys[depth + 1 :], sizes[depth + 1 :]))
            end.members, end.smallest = members, smallest

    def _cut(self, node: Node, depth: int) -> Node:
        """The node that ends at ``depth``, cut off the upper part of ``node`` if need be."""
        if depth == node.end:
            return node
        del self.handles[node.handle]
        at = depth - node.start
        upper = Node(node.start, node.keys[:at], node.sizes[:at])
        self._hang(node.parent, upper)
        node.start, node.keys, node.sizes = depth, node.keys[at:], node.sizes[at:]
        self._hang(upper, node)
        return upper

    def _hang(self, parent: Node, node: Node) -> Node:
        node.parent = parent
        parent.children[node.keys[0]] = node
        self.handles[node.handle] = node
        return node

    def expand(self, first: list[bytes], last: list[bytes]) -> Iterator[tuple]:
        """A row for each depth that the trie reaches, in the order of :data:`NODES`.

        Beginnings of the sequences ``first`` and ``last`` are marked as
        outer; those of ``first`` list the beginnings above them.
        """
        order = [self.root]
        for node in order:
            order += node.children.values()
        totals: dict[Node, tuple] = {}
        for node in reversed(order):
            below = [totals[child] for child in node.children.values()]
            members = node.members + sum(b[0] for b in below)
            smallest = min((i for i in (node.smallest, *(b[1] for b in below)) if i is not None), default=None)
            saves = sum(b[3] for b in below)
            totals[node] = members, smallest, sum(b[2] for b in below) or 1, saves + (members - 1) * sum(node.sizes), saves
        outer, above = {*first, *last}, {key: first[:depth] for depth, key in enumerate(first)}
        for node in order:
            members, smallest, leaves, _, saves = totals[node]
            parent, parent_smallest = (node.parent.keys[-1], totals[node.parent][1]) if node.parent else (None, None)
            bottom = len(node.keys) - 1
            saved_here = list(accumulate(((members - 1) * size for size in reversed(node.sizes)), initial=saves))[:0:-1]
            for at, key in enumerate(node.keys):
                yield (key, node.start + 1 + at, parent, smallest, parent_smallest, members, len(node.children) if at == bottom else 1,
                       leaves, saved_here[at], node.sizes[at], key in outer, above.get(key))
                parent, parent_smallest = key, smallest


def _trie_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie of one sorted range of sequences, expanded to one row for each beginning."""
    trie, first, last = ZFastTrie(), None, None
    for batch in batches:
        sequences = []
        for path, sizes, members, smallest in zip(*(column.to_pylist() for column in batch.columns)):
            keys = list(accumulate(path, lambda key, turn: hashlib.md5(key + turn).digest(), initial=ROOT))
            sequences.append((keys, [0, *sizes], members, smallest))
        if sequences:
            trie.add(sequences)
            first, last = first or sequences[0][0], sequences[-1][0]
    rows = trie.expand(first, last) if first else iter(())
    while some := list(islice(rows, 10_000)):
        yield pa.record_batch([pa.array(column, f.type) for column, f in zip(zip(*some), NODE_TYPES)], schema=NODE_TYPES)


def sequences_of(turns: DataFrame, ids: DataFrame | None, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Per conversation: ``id``, ``path`` (a digest for each turn), ``sizes`` (its code points) and ``last``, the digest of all turns."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(F.col(turn_col).alias("turn"), digest.alias("digest"), F.char_length(text).alias("size"))
    found = turns.select(F.col(id_col).alias("id"), turn.alias("t")).groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    if ids is not None:
        others = ids.select(F.col(ids.columns[0]).alias("id"), F.array().cast(found.schema["turns"].dataType).alias("turns"))
        found = found.unionByName(others).groupBy("id").agg(F.max("turns").alias("turns"))
    chained = F.aggregate("turns.digest", F.lit(ROOT), lambda key, turn: F.unhex(F.md5(F.concat(key, turn))))
    return found.select("id", F.col("turns.digest").alias("path"), F.col("turns.size").alias("sizes"), chained.alias("last"))


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text", turns_per_task: int = TURNS_PER_TASK) -> DataFrame:
    """One row for each distinct beginning of a conversation, from the empty one at depth 0.

    ``turns`` holds one row for each turn.  Turns stand in the order of
    ``turn_col``, null first, and equal ones in that of their digests; a null
    role or text counts as empty, and each repeated row as a turn of its own.
    ``ids`` adds conversations that may have no turns; a conversation without
    an id is one too.  Without conversations there are no nodes.

    Columns: ``node`` and ``parent`` (digests), ``conv_id`` (the smallest
    member), ``depth``, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves``, ``saved_tokens`` (code points that need not
    be read again if each node below is read once) and ``ends_sha256``, the
    digest of the ids of the conversations that end here.
    """
    spark = turns.sparkSession
    conversations = saved(sequences_of(turns, ids, id_col, turn_col, role_col, text_col), "trie-conversations")
    distinct = saved(conversations.groupBy("last").agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"), F.count("*").alias("members"),
                                                       F.min("id").cast("long").alias("smallest")).drop("last"), "trie-sequences")
    n_turns = distinct.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_turns // turns_per_task))
    nodes = saved(distinct.repartitionByRange(ranges, "path").sortWithinPartitions("path").mapInArrow(_trie_nodes, NODES), "trie-nodes")
    outer = saved(_merged(nodes.where("outer")), "trie-outer-nodes")
    known = outer.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_parent_conv_id"))
    everything = nodes.where("not outer").select(*outer.columns, "parent_conv_id").unionByName(outer.withColumn("parent_conv_id", F.lit(None).cast("long")))
    ends = _id_digests(conversations)
    return (everything.join(known, "parent", "left").join(ends, "node", "left")
            .select("node", "parent", "conv_id", "depth", F.coalesce("merged_parent_conv_id", "parent_conv_id").alias("parent_conv_id"), "n_convs",
                    "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def _merged(outer: DataFrame) -> DataFrame:
    """Nodes that several ranges share, each once: counts added up, less what was counted in more than one range."""
    merged = saved(outer.groupBy("node").agg(
        F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
        F.first("characters").alias("characters"), F.first("above", ignorenulls=True).alias("above"), (F.count("*") - 1).alias("repeats"),
        F.count(F.when(F.col("n_children") == 0, 1)).alias("childless")), "trie-merged-nodes")
    repeated = merged.where("repeats > 0")
    shared = repeated.withColumn("node", F.explode(F.concat("above", F.array("node")))).groupBy("node").agg(
        F.sum(F.col("repeats") * F.col("characters")).alias("more_saved"), F.sum("childless").alias("no_leaves"))
    children = repeated.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.sum("repeats").alias("same_children"))
    none = F.lit(0)
    return merged.join(shared, "node", "left").join(children, "node", "left").select(
        "node", "depth", "parent", "conv_id", "n_convs", (F.col("n_children") - F.coalesce("same_children", none)).alias("n_children"),
        (F.col("n_leaves") - F.coalesce("no_leaves", none)).alias("n_leaves"), (F.col("saved_tokens") + F.coalesce("more_saved", none)).alias("saved_tokens"))


def _id_digests(conversations: DataFrame) -> DataFrame:
    """Per ``node`` at which conversations end: SHA-256 of their ids in ascending order, joined by commas.

    Ids are first joined within ranges of their values, so that the task that
    hashes a very common conversation reads few rows and holds one at a time.
    """
    texts = (conversations.where("id is not null").groupBy(F.col("last").alias("node"), F.floor(F.col("id") / IDS_PER_TEXT).alias("part"))
             .agg(F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for next_node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if next_node == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = next_node, hashlib.sha256(ids.encode())
            yield pa.record_batch({"node": pa.array([d[0] for d in done], pa.binary()), "ends_sha256": pa.array([d[1] for d in done], pa.string())})
        if node is not None:
            yield pa.record_batch({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    return texts.repartition("node").sortWithinPartitions("node", "part").mapInArrow(digests, "node binary, ends_sha256 string")

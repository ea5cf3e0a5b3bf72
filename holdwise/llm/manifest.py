"""A Merkle tree over a table: one digest for all rows, and a proof for each that it belongs to it.

Each row is a leaf.  The leaves of a source stand in the order of their ids; every
three neighbours become one node until one is left, and the sources' last nodes
are joined the same way into the root.

A tree is built in tiers of a few levels.  A tier cuts each tree into blocks of
equal span, so one huge source is spread over many tasks, while small sources share
one.  Nodes are stored by their content: a record leads from a digest to the digests
of its children.  A request for a leaf starts at the root, and the digits of the
leaf's rank in base three pick a child in each record; the children not picked,
from the leaf up, are its proof.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.llm.store import saved

ARITY = 3
#: Levels that one tier builds; a block has up to 3 to that power of leaves.
LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

PROOF = "array<struct<place: int, siblings: array<string>>>"
RECORDS = "slab long, part long, tree long, size long, digest string, children array<string>"
RECORD_TYPES = pa.schema({"slab": pa.int64(), "part": pa.int64(), "tree": pa.int64(), "size": pa.int64(), "digest": pa.string(),
                          "children": pa.list_(pa.string())})
ANSWERS = f"tree long, rank long, digest string, subroot string, proof {PROOF}"
ANSWER_TYPES = pa.schema({"tree": pa.int64(), "rank": pa.int64(), "digest": pa.string(), "subroot": pa.string(),
                          "proof": pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.list_(pa.string()))]))})


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each field as ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def node_digest(children: Sequence[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def folded(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that ``leaf`` leads to when it is joined with the siblings of ``proof``, level by level."""
    def join(digest: Column, level: Column) -> Column:
        before = F.slice(level["siblings"], F.lit(1), level["place"])
        after = F.slice(level["siblings"], level["place"] + 1, F.lit(ARITY))
        return F.sha2(F.concat(F.array_join(before, ""), digest, F.array_join(after, "")), 256)

    return F.aggregate(F.col(proof) if isinstance(proof, str) else proof, F.col(leaf) if isinstance(leaf, str) else leaf, join)


def proof_digest(proof: Column | str = "proof") -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda level: level["siblings"])), ""), 256)


@dataclass
class Tree:
    """Trees over one table of leaves: the leaves, the records of each tier from the leaves up, and every tree's root."""

    leaves: DataFrame
    tiers: list[DataFrame]
    levels: int

    @property
    def roots(self) -> DataFrame:
        """``tree``, ``digest``: the root of each tree."""
        tops = [t.where((F.col("size") <= ARITY**self.levels) & F.col("children").isNull()).select("tree", "digest") for t in self.tiers]
        found = tops[0]
        for more in tops[1:]:
            found = found.unionByName(more)
        return found


def numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` stored in the order of some columns, with their ``position`` from 0; no task holds more than its range."""
    stored = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), name)
    stored = stored.withColumn("_range", F.shiftright("_at", 33))
    # One row for each partition of the sort.
    sizes = stored.groupBy("_range").agg(F.count("*").alias("_rows"))
    before = sizes.select("_range", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_before"))
    return stored.join(before, "_range").withColumn("position", F.col("_before") + F.col("_at").bitwiseAND(2**33 - 1)).drop("_range", "_at", "_before")


def placed(nodes: DataFrame, span: int) -> DataFrame:
    """Add the block of each node: a span of its tree, or for small trees a slab that neighbouring ones share."""
    large = F.col("size") > span
    return nodes.withColumns({
        "slab": F.when(large, F.col("tree")).otherwise(-1 - F.floor(F.col("tree") / span)).cast("long"),
        "part": F.when(large, F.floor(F.col("rank") / span)).otherwise(0).cast("long"),
    })


def grow(nodes: DataFrame, largest: int, levels: int) -> Tree:
    """Build the trees of ``nodes``: ``tree`` (position of its first leaf), ``size``, ``rank`` in it, and ``digest``."""
    tiers, span = [], ARITY**levels
    level = placed(nodes, span)
    while True:
        blocks = level.select("slab", "part", "tree", "size", "rank", "digest").groupBy("slab", "part")
        tiers.append(saved(blocks.applyInArrow(lambda block: _records(levels, block), RECORDS), "merkle-records"))
        if largest <= span:
            return Tree(nodes, tiers, levels)
        level = placed(_next_level(tiers[-1], span), span)
        largest = -(-largest // span)


def _records(levels: int, block: pa.Table) -> pa.Table:
    """Records of a block's nodes; the one without children names the top of its part of a tree."""
    found = []
    slab, part = block["slab"][0].as_py(), block["part"][0].as_py()
    rows = sorted(zip(*(block[c].to_pylist() for c in ("tree", "size", "rank", "digest"))))
    for (tree, size), members in groupby(rows, key=lambda r: r[:2]):
        digests, width = [m[3] for m in members], size
        for _ in range(levels):
            if width == 1:
                break
            runs = [digests[i : i + ARITY] for i in range(0, len(digests), ARITY)]
            digests, width = [node_digest(run) for run in runs], -(-width // ARITY)
            found += [(slab, part, tree, size, digest, run) for digest, run in zip(digests, runs)]
        found.append((slab, part, tree, size, digests[0], None))
    return _table(found, RECORD_TYPES)


def descend(tree: Tree, paths: DataFrame, requests: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Proofs of ``requests``, some or all leaves of ``tree``, with their ``extra`` text columns.

    ``paths`` holds for each tree (``tree``, ``subroot``, ``proof``) what leads on from its root.
    """
    below, levels = None, tree.levels
    span = ARITY**levels
    for number in reversed(range(len(tree.tiers))):
        tier = tree.tiers[number]
        tops = tier.where(F.col("children").isNull())
        above = tops.where(F.col("size") <= span).select("slab", "part", "tree").join(paths, "tree")
        if below is not None:
            above = above.unionByName(below.select(F.col("tree").alias("slab"), F.col("rank").alias("part"), "tree", "subroot", "proof"))
        known = tier.unionByName(above, allowMissingColumns=True).groupBy("slab", "part")
        last = number == 0
        wanted = placed(requests if last else _next_level(tree.tiers[number - 1], span), span).select(
            "slab", "part", "tree", "rank", "digest", *(extra if last else ()))
        schema = ANSWERS + "".join(f", {c} string" for c in (extra if last else ()))
        below = known.cogroup(wanted.groupBy("slab", "part")).applyInArrow(lambda known, wanted: _answers(levels, known, wanted), schema)
        if not last:
            below = saved(below, "merkle-paths")
    return below


def _next_level(tier: DataFrame, span: int) -> DataFrame:
    """Leaves of the tier above: the tops of the parts of trees that one block does not hold."""
    tops = tier.where((F.col("size") > span) & F.col("children").isNull())
    return tops.select("tree", F.ceil(F.col("size") / span).alias("size"), F.col("part").alias("rank"), "digest")


def _answers(levels: int, known: pa.Table, wanted: pa.Table) -> pa.Table:
    """Proofs of the leaves ``wanted`` in one block, from its records and the paths that lead on from their tops."""
    records, tops, paths = {}, {}, {}
    for row in known.to_pylist():
        if row["proof"] is not None:
            paths[row["tree"]] = row["subroot"], row["proof"]
        elif row["children"] is None:
            tops[row["tree"]] = row["digest"], _height(row["size"], levels)
        else:
            records[row["digest"]] = row["children"]
    answers = []
    for tree, rank, digest, *more in zip(*(column.to_pylist() for column in wanted.columns[2:])):
        subroot, above = paths[tree]
        path = list(_unpicked(records, *tops[tree], rank % ARITY**levels))
        answers.append((tree, rank, digest, subroot, path[::-1] + above, *more))
    types = ANSWER_TYPES
    for name in wanted.column_names[5:]:
        types = types.append(pa.field(name, pa.string()))
    return _table(answers, types)


def _height(size: int, most: int) -> int:
    """Levels that a tier of ``most`` levels builds over a tree of ``size`` nodes."""
    levels = 0
    while size > 1 and levels < most:
        size, levels = -(-size // ARITY), levels + 1
    return levels


def _unpicked(records: dict[str, list[str]], node: str, height: int, rank: int) -> Iterator[dict]:
    """From ``node`` down to the leaf of ``rank``: the picked child's place and the other children of each record."""
    for level in reversed(range(height)):
        place, children = rank // ARITY**level % ARITY, records[node]
        yield {"place": place, "siblings": children[:place] + children[place + 1 :]}
        node = children[place]


def _table(rows: list[tuple], types: pa.Schema) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.table([pa.array(column, field.type) for column, field in zip(columns, types)], schema=types)


@dataclass
class Manifest:
    """A dataset's digest and what proofs are read from: the trees of its sources and the tree over their roots."""

    root: str | None
    sources: Tree
    top: Tree | None
    extra: Sequence[str]

    def proofs(self, wanted: Column | None = None) -> DataFrame:
        """Per document, or per one that meets ``wanted``: ``id``, ``leaf``, ``subroot``, ``root`` and ``proof``, with the columns carried along."""
        requests = self.sources.leaves if wanted is None else self.sources.leaves.where(wanted)
        columns = ["id", F.col("digest").alias("leaf"), "subroot", F.lit(self.root).alias("root"), "proof", *self.extra]
        if self.top is None:
            return requests.select("id", "digest", F.lit("").alias("subroot"), F.array().cast(PROOF).alias("proof"), *self.extra).select(columns)
        start = self.top.roots.select("tree", F.lit(None).cast("string").alias("subroot"), F.array().cast(PROOF).alias("proof"))
        to_sources = descend(self.top, start, self.top.leaves.select("tree", "size", "rank", "digest", F.col("source").cast("string")), ["source"])
        paths = to_sources.select(F.col("source").cast("long").alias("tree"), F.col("digest").alias("subroot"), "proof")
        found = descend(self.sources, saved(paths, "merkle-paths"), requests.withColumn("id", F.col("id").cast("string")), ["id", *self.extra])
        return found.withColumn("id", F.col("id").cast(self.sources.leaves.schema["id"].dataType)).select(columns)


def write_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", source_col: str = "source",
                   extra: dict[str, Column] | None = None, levels: int = LEVELS) -> Manifest:
    """The manifest of ``docs``, whose leaves are digests of ``fields``.

    Sources stand in the order of their bytes, null first; a null id comes
    before all others, and rows that share an id stand in the order of their
    digests.  An empty table has no root.  ``extra`` text columns come back
    with the proofs.
    """
    extra = extra or {}
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), row_digest([F.col(f) for f in fields]).alias("digest"),
                       *[c.alias(n) for n, c in extra.items()])
    rows = numbered(rows, ["source", "id", "digest"], "merkle-leaves")
    sizes = saved(rows.groupBy("source").agg(F.min("position").alias("tree"), F.count("*").alias("size")), "merkle-sources")
    largest, n_sources = sizes.agg(F.max("size"), F.count("*")).first()
    if not n_sources:
        return Manifest(None, Tree(rows, [], levels), None, list(extra))
    sources = sizes.withColumnRenamed("source", "of")
    leaves = rows.join(sources, rows.source.eqNullSafe(sources.of)).withColumn("rank", F.col("position") - F.col("tree")).drop("source", "of", "position")
    trees = grow(leaves, largest, levels)
    ends = numbered(trees.roots.withColumnRenamed("tree", "source"), ["source"], "merkle-subroots")
    top = grow(ends.select(F.lit(0).cast("long").alias("tree"), F.lit(n_sources).alias("size"), F.col("position").alias("rank"), "digest", "source"), n_sources, levels)
    return Manifest(top.roots.first().digest, trees, top, list(extra))


def audit_copy(docs: DataFrame, copied_text: str, id_col: str = "doc_id", levels: int = LEVELS) -> DataFrame:
    """Check a copy of each text against the manifest of ``docs``.

    Column ``copied_text`` holds the texts to check.  Per document: ``id``,
    its ``leaf``, ``subroot`` and ``root``, ``proof_sha256`` over its proof,
    ``folded_root``, to which the copy leads, and ``verified``, whether that
    is the root.
    """
    copy = row_digest([F.col(copied_text if f == "text" else f) for f in FIELDS])
    proofs = write_manifest(docs, id_col=id_col, extra={"copied": copy}, levels=levels).proofs()
    checked = proofs.select("id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), folded("copied").alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))

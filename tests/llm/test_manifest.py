"""Merkle roots and proofs against a plain computation over small made-up rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from holdwise.llm.manifest import audit_copy, write_manifest

FIELDS = "doc_id long, source string, lang string, n_chars int, text string, copied string, id int"


def digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(row) -> str:
    return digest(["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root of ``nodes`` and, per node, the siblings before and after it on each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for path, i in zip(paths, at):
            path.append((runs[i // 3][: i % 3], runs[i // 3][i % 3 + 1 :]))
        nodes, at = [digest(run) for run in runs], [i // 3 for i in at]
    return nodes[0], paths


def expected_audit(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        members = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, row_digest(r[:5])))
        trees.append((members, *climb([row_digest(r[:5]) for r in members])))
    root, tops = climb([subroot for _, subroot, _ in trees])
    found = []
    for (members, subroot, paths), top in zip(trees, tops):
        for row, path in zip(members, paths):
            leaf, folded = row_digest(row[:5]), row_digest((*row[:4], row[5]))
            for before, after in path + top:
                folded = digest([*before, folded, *after])
            siblings = [s for before, after in path + top for s in before + after]
            found.append((row[0], leaf, subroot, root, digest(siblings), folded, folded == root))
    return sorted(found, key=str)


def made_up_rows() -> list[tuple]:
    """Invented rows: one large source, small ones, a null source and id, odd texts, repeated rows, some changed copies."""
    rng = random.Random(8)
    rows = [(i, "large" if i % 3 else f"s{i % 19}", "en", i, f"text {i}\n", f"text {i}\n" if rng.random() < 0.5 else f"text {i}") for i in range(300)]
    rows += [(None, None, None, None, None, None), (900, None, "xx", 0, "", ""), (901, "é", "漢", -5, "é\x00" * 3000, "é"), (902, "z", "en", 1, "once", "once")]
    return [(*r, 1) for r in rows + [rows[0], rows[0]]]


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_lead_to_the_root_unless_the_copy_was_changed(spark, levels):
    rows = made_up_rows() if levels > 1 else made_up_rows()[-60:]
    found = audit_copy(spark.createDataFrame(rows, FIELDS).repartition(4), "copied", levels=levels).collect()
    assert sorted(map(tuple, found), key=str) == expected_audit(rows)


def test_single_and_missing_rows(spark):
    one = spark.createDataFrame([(1, "a", "en", 1, "t", "t", 1)], FIELDS)
    row = audit_copy(one, "copied").first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == digest([])
    assert audit_copy(one.limit(0), "copied").collect() == [] and write_manifest(one.limit(0)).root is None


def test_some_proofs_are_those_of_all(spark):
    built = write_manifest(spark.createDataFrame(made_up_rows(), FIELDS))
    some = {r["id"]: r.proof for r in built.proofs(F.col("id").isin(7, 900)).collect()}
    assert set(some) == {7, 900} and some == {r["id"]: r.proof for r in built.proofs().collect() if r["id"] in some}

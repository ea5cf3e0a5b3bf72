"""Inputs that are rare but real: regular long lines, tiny and huge vectors, clashing column names."""

from __future__ import annotations

import corpus_pipeline
from holdwise.llm import line_dedup, vector_dedup


def test_regular_long_lines_are_told_apart(spark):
    """The bits of the Thue-Morse sequence and their inverse, which sums modulo a power of two cannot tell apart."""
    one = "".join(str(i.bit_count() % 2) for i in range(2048))
    other = one.translate(str.maketrans("01", "10"))
    docs = spark.createDataFrame([(1, one), (2, one), (3, other), (4, other), (5, other)], "doc_id long, text string")
    assert {r["id"]: r.n_dropped for r in line_dedup.drop_shared_lines(docs).collect()} == {1: 0, 2: 0, 3: 1, 4: 1, 5: 0}


def test_tiny_and_huge_vectors_link_by_direction(spark):
    shapes = [[1.0, 2.0, 3.0], [3.0, -2.0, 1.0]]
    rows = [(i, [x * size for x in shapes[i % 2]]) for i, size in enumerate([1e-200, 1e-200, 1.0, 1.0, 1e250, 1e250])]
    rows += [(6, [0.0, 0.0, 0.0]), (7, [float("nan"), 1.0, 1.0]), (8, [1.0, None, 1.0]), (9, [float("inf"), 1.0, 1.0]), (10, None)]
    found = vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["id"]: (r.n_links, r.component_id) for r in found} == {i: (2, i % 2) if i < 6 else (0, i) for i in range(11)}


def test_mixing_stage_keeps_clashing_columns(spark):
    docs = spark.createDataFrame([(i, "a few words " * (i % 5 + 1), "ab"[i % 2], i, i, i) for i in range(200)],
                                 "doc_id long, text string, source string, copies int, mixed_copies int, id int")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    rows = mixed.collect()
    assert mixed.columns == docs.columns and all(r.doc_id == r["copies"] == r["id"] for r in rows)
    words = {s: sum(len(r.text.split()) for r in rows if r.source == s) for s in "ab"}
    assert abs(words["a"] / words["b"] - 2) < 0.4
    assert corpus_pipeline.mix_to_weights(spark, docs.limit(0), "").collect() == []


def test_pipeline_keeps_one_of_each_text_and_encodes_it(spark, small_dir):
    found = corpus_pipeline.run(spark, small_dir)
    ids = {r.doc_id for r in found.select("doc_id").collect()}
    known = {r.doc_id: (r.text or "").lower() for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert 0 < len(ids) < len(known) and len({known[i] for i in ids}) == len(ids)
    assert found.where("n_tokens = 0 or not restored").count() == 0

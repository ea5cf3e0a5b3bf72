"""Text preparation operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from holdwise.llm import exact_dedup, line_dedup, mixing, pieces, quality, token_files, vector_dedup
from holdwise.llm.store import scratch_path

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile("[^\x20\x09-\x0D]+")


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Invented texts with copies, near copies, shared lines, odd characters, null, and one long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéßo", k=rng.randint(2, 9))) for _ in range(400)]
    write = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base, line = write(150), "  This LINE stands in many documents "
    texts = [None, "", " \t\n", "one", "Two words", "a b c", base, base.upper(), base + " more", write(9000)]
    texts += [" ".join(w if rng.random() > 0.01 else "changed" for w in base.split()) for _ in range(20)]
    texts += [write(rng.randint(5, 200)) + "\n" + line + "\n" + write(20) for _ in range(10)]
    texts += ["x" * 49, "x" * 50, "é" * 25 + "x" * 60, "tab\t and  spaces\r\n\n end ", "don't stop 12 a1 _x_ 漢字 🎉", "\x00\x1c \x85 z"]
    return list(enumerate(texts, 10))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns have names that the operators use themselves.
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, 1, "x") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id int, row string").repartition(3)


def test_exact_groups_keep_the_largest_id(docs, texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[(t or "").translate(LOWER)].append(i)
    expected = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    _, found = exact_dedup.exact_groups(docs)
    assert {r["id"]: (r.keep_id, r.group_size, r.kept) for r in found.collect()} == expected
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_exact_dedup_keeps_one_of_repeated_rows_and_stops_at_a_clash(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "A"), (None, None)], "doc_id long, text string")
    assert sorted(map(tuple, exact_dedup.drop_exact_copies(rows).collect()), key=str) == [(1, "a"), (None, None)]
    assert exact_dedup.drop_exact_copies(rows.limit(0)).count() == 0
    from pyspark.sql import functions as F
    with pytest.raises(ValueError, match="digest"):
        exact_dedup.exact_groups(rows, digest=lambda text: F.lit(b"same"))


def test_shared_lines_stay_in_one_document(spark, docs, texts):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    having = defaultdict(set)
    for i, t in texts:
        for line in (t or "").split("\n"):
            having[key(line)].add(i)
    keeper = {k: max(ids) for k, ids in having.items() if len(k) >= 20 and len(ids) >= 3}
    expected = {i: "\n".join(x for x in (t or "").split("\n") if keeper.get(key(x), i) == i) for i, t in texts}
    assert keeper and {r["id"]: r.text for r in line_dedup.drop_shared_lines(docs).collect()} == expected
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    assert sorted(line_dedup.numbered(keys, *line_dedup.perfect_hash(keys))) == list(range(5000))


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    vectors = [(i, (centres[i % 30] + rng.normal(size=16) * 0.05).tolist()) for i in range(300)]
    odd = [(900, None), (901, [0.0] * 16), (902, [math.nan] * 16), (903, [None] * 16), (904, vectors[0][1]), (905, [1.0, 2.0])]
    found = {r["id"]: (r.n_links, r.component_id) for r in vector_dedup.link_vectors(
        spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([v for _, v in vectors] + [vectors[0][1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    ids = [*range(300), 904]
    assert sum(found[i][0] for i in ids) >= 0.99 * links.sum() and all(found[i][0] <= n for i, n in zip(ids, links))
    assert all(found[i] == (0, i) for i in (900, 901, 902, 903, 905))


@pytest.mark.parametrize("common", [0.6, 0.8])
def test_vectors_that_share_a_direction_find_their_links(spark, common):
    rng = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one = unit(math.sqrt(common / 64) + math.sqrt((1 - common) / 64) * rng.normal(size=(1500, 64)))
    aside = rng.normal(size=one.shape)
    aside = unit(aside - (aside * one).sum(axis=1, keepdims=True) * one)
    vectors = np.concatenate([one, 0.9501 * one + math.sqrt(1 - 0.9501**2) * aside])
    links = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    found = vector_dedup.link_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    assert 0.998 * links.sum() <= sum(r.n_links for r in found.collect()) <= links.sum()


def test_vectors_of_every_length_find_their_copies(spark):
    vectors = [(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [0.0, 1.0, 0.1]), (4, [3.0, 1.0]), (5, [3.0, 1.0]), (6, [1.0, -3.0])]
    found = vector_dedup.link_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>")).collect()
    assert {r["id"]: (r.n_links, r.component_id) for r in found} == {1: (0, 1), 2: (1, 2), 3: (1, 2), 4: (1, 4), 5: (1, 4), 6: (0, 6)}


def test_mix_meets_its_targets_and_agrees_on_reruns(docs, texts):
    mix = mixing.mix_sources(docs, [3, 1, 2], 1.5).toPandas()
    assert len(mix) == len(texts) and mix.copies.between(0, 2).all()
    assert math.isclose(mix.groupby("source", dropna=False).target.first().sum(), 1.5 * mix["size"].sum(), rel_tol=1e-9)
    again = mixing.mix_sources(docs.coalesce(1), [3, 1, 2], 1.5).toPandas()
    assert dict(zip(mix.id, mix.copies)) == dict(zip(again.id, again.copies))
    assert mixing.mix_sources(docs.limit(0), [3, 1, 2], 1.5).count() == 0


def test_pieces_match_the_library_and_round_trip(docs, texts):
    import sentencepiece
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in pieces.encode_documents(docs, model).collect():
        assert r.token_ids == library.encode(dict(texts)[r["id"]] or "") and r.restored
    coded = pieces.encode_documents(docs, model)
    assert sorted(r[0] for r in coded.select(pieces.decoded(model, "token_ids")).collect()) == sorted(t or "" for _, t in texts)
    for long in ("abcabdéx" * 3000, "abcabd" * 3000):
        assert list(pieces.coder(model).encode(long)) == library.encode(long)


def test_token_files_match_the_library_and_read_from_any_place(spark, docs, texts):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    library, path = Tokenizer.from_str(definition), scratch_path(spark, "test-token-files")
    token_files.write_token_files(docs, path, definition)
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts}
    at, expected = 0, {}
    for i in sorted(ids):
        expected[i] = at, len(ids[i]), zlib.crc32(np.array(ids[i], "<u4").tobytes())
        at += len(ids[i])
    assert {r["id"]: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_checksums(spark, path).collect()} == expected
    for shard in spark.read.parquet(path).collect():
        for number, i in enumerate(shard.ids):
            assert token_files.document_ids(shard.asDict(), number).tolist() == ids[i]


def test_rules_join_equal_ids_and_ids_of_different_words(spark):
    symbols, one = np.array([7] * 65, np.uint32), np.zeros(65, int)
    rules, short, _ = token_files.repair(symbols, one, np.ones(1), 10)
    assert rules[0].tolist() == [7, 7] and len(short) == 17
    assert token_files.expand(short, 10, rules, np.array([2 ** (i + 1) for i in range(len(rules))])).tolist() == symbols.tolist()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = scratch_path(spark, "test-token-rules")
    token_files.write_token_files(spark.createDataFrame([(1, "two words " * 400)], "doc_id long, text string"), path, definition)
    assert spark.read.parquet(path).first().symbol_ends[-1] < 400


def test_quality_is_told_apart_on_held_out_texts(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    good = [" ".join(word() for _ in range(rng.randint(20, 200))).capitalize() + "." for _ in range(120)]
    junk = [" ".join([word()] * 80) for _ in range(60)] + [" ".join(word().upper() + "!!" for _ in range(90)) for _ in range(60)]
    rows = [(i, t, int(i < 120)) for i, t in enumerate(good + junk)]
    docs = spark.createDataFrame(rows + [(999, None, None)], "doc_id long, text string, quality int")
    model = quality.learn_quality(docs.drop("quality"), docs.where("doc_id % 3 > 0").select("doc_id", "quality"))
    scored = docs.select("doc_id", "quality", quality.quality_score(model, "text").alias("score")).where("doc_id % 3 = 0").collect()
    assert all(0 <= r.score <= 1 for r in scored)
    known = [r for r in scored if r.quality is not None]
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in known) >= 0.95 * len(known)

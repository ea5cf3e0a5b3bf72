"""Token counts against the library's own counts of whole texts."""

from __future__ import annotations

import random

import sentencepiece

from holdwise.llm import token_counts
from holdwise.llm.pieces import read_model

ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "▁", "a ▁b", "a▁ b", "x" * 5000, "é ﬁ 漢字 🎉\x00\n\t\r\n", "<s>a</s> <unk>", "e ́   x"]


def texts_to_count() -> list[str | None]:
    """Made-up texts, some much longer than a part, with runs of every kind of space."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéßo.,1▁漢", k=rng.randint(1, 9))) for _ in range(300)]
    gaps = [" ", " ", " ", " ", "  ", "\n", " \n ", "\t", " ", "▁", " ▁"]
    return ODD + ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(n)) for n in (10, 100, 1000, 20000)]


def test_counts_equal_those_of_whole_texts(spark, monkeypatch):
    texts = texts_to_count()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate([*texts, "a", "a"])], "doc_id long, text string, id int").repartition(3)
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    found = {r["id"]: r for r in token_counts.count_tokens(docs, read_model(), limit=40).collect()}
    assert len(found) == len(texts) + 2
    for i, text in enumerate(texts):
        expected = len(library.encode(text or ""))
        assert found[i][1:] == (len((text or "").encode()), expected, expected > 40), i
    counter = token_counts.TokenCounter(read_model())
    assert len(list(counter.parts(texts[-1]))) > 50
    monkeypatch.setattr(token_counts, "PART_CHARACTERS", 1)
    monkeypatch.setattr(token_counts, "BATCH_CHARACTERS", 50)
    assert counter.count(iter(texts), len(texts)).tolist() == [found[i].n_tokens for i in range(len(texts))]


def test_no_rows_give_no_counts_and_repeats_each_theirs(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert sorted(r.n_tokens for r in token_counts.count_tokens(rows, read_model()).collect()) == [0, 2, 2]
    assert token_counts.count_tokens(rows.limit(0), read_model()).count() == 0

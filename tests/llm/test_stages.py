"""Stages from raw documents to training sequences."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def test_one_row_of_each_near_duplicate_group_stays(spark, make_docs):
    rng = random.Random(12)
    first, second, third, fourth = (" ".join(f"w{rng.randrange(500)}" for _ in range(80)) for _ in range(4))
    rows = [(5, first), (5, first), (3, first + " more"), (None, first), (None, second), (None, third), (None, third), (8, fourth), (9, ""), (9, "")]
    docs = make_docs(rows, lang=["en"] * len(rows), source=["web"] * len(rows), n_chars=["1"] * len(rows))
    kept = corpus_pipeline.keep_one_of_duplicates(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(3, first + " more"), (None, second), (None, third), (8, fourth), (9, "")])


def plain_documents(make_docs, rows, **columns):
    return make_docs(rows, **({"lang": ["en"] * len(rows), "source": ["web"] * len(rows), "n_chars": ["1"] * len(rows)} | columns))


def test_language_stage_drops_texts_without_a_language(spark, make_docs):
    texts = ["the door of the house was open that night", "la puerta de la casa estaba abierta esa noche"] * 20
    rows = [*((i, f"{t} {i}") for i, t in enumerate(texts)), (90, None), (91, "12 34"), (92, ""), (None, texts[0])]
    docs = plain_documents(make_docs, rows, lang=[*["en", "es"] * 20, "en", None, "es", None])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == corpus_pipeline.COLUMNS
    assert Counter((r.doc_id, r.text, r.lang) for r in kept.collect()) == Counter(
        (i, t, "es" if "puerta" in t else "en") for i, t in rows if i not in (90, 91, 92)
    )


def test_benchmark_stage_drops_documents_that_contain_items(spark, make_docs, tmp_path):
    question = "which of these made up words comes after the tenth one in order"
    spark.createDataFrame([(1, question), (None, "short item"), (3, None)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"He asked: {question.upper()}?"), (2, "a short item here"), (3, None), (4, "clean"), (4, "clean"), (None, "clean too")]
    kept = corpus_pipeline.drop_benchmark_text(spark, plain_documents(make_docs, rows), str(tmp_path))
    assert kept.columns == corpus_pipeline.COLUMNS
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(rows[2:])


def test_secrets_stage_masks_and_keeps_every_document(spark, make_docs):
    """The password is made up for this test."""
    rows = [(1, "é password=hunter2-hunter2 ok"), (2, None), (3, ""), (4, "plain"), (4, "plain"), (None, "plain")]
    kept = corpus_pipeline.mask_secrets(spark, plain_documents(make_docs, rows), "")
    assert kept.columns == corpus_pipeline.COLUMNS
    assert Counter((r.doc_id, r.text, r.n_chars) for r in kept.collect()) == Counter(
        [(1, "é [secret] ok", 13), *((i, t, None if t is None else len(t)) for i, t in rows[1:])]
    )


def test_packing_stage_and_all_stages_without_documents(spark, make_docs, tmp_path):
    packed = corpus_pipeline.pack_sequences(spark, plain_documents(make_docs, [(1, "some words"), (2, None), (None, "")]), "").collect()
    assert {r.doc_id for r in packed} == {1, 2, None}
    plain_documents(make_docs, []).select(corpus_pipeline.COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

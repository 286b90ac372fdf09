"""Stages of the corpus pipeline on small tables made for the tests."""

import pytest

import corpus_pipeline
from larder.llm.storage import stored


@pytest.mark.parametrize("label", [None, "und"])
def test_unlabelled_documents_stay(spark, label):
    docs = spark.createDataFrame([(1, "Some words", label), (2, "Слова", label), (3, "12 !", label), (4, None, label)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_one_of_each_with_null_and_repeated_ids(spark):
    # Invented texts: "a" to "d" share no words.
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(None, a), (None, a), (None, b), (5, c), (5, d), (7, c), (5, c), (9, b)]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, a), (5, c), (5, d), (9, b)]


def test_all_stages_with_odd_rows(spark):
    # Invented texts in four languages, a short one, one of junk, and rows without ids, texts and labels.
    says = {"en": "the house is on the hill and we were there", "de": "das Haus steht auf dem Berg und wir waren dort",
            "fr": "la maison est sur la colline et nous y étions", "es": "la casa está en la colina y nosotros estábamos allí"}
    rows = [(i, f"{says[lang]} {' '.join(f'{w}{i % 9}' for w in says[lang].split()[i % 5:])}", lang, "web") for i, lang in enumerate(list(says) * 25)]
    rows += [(None, says["en"] + " once more", None, None), (500, says["de"], None, "web"), (501, "# $ % & " * 30, "en", "web"), (502, "", "en", "web"), (503, None, None, None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), "").count() == 0, name
        docs = stored(stage(spark, docs, ""), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept = {(r.doc_id, r.lang) for r in docs.collect()}
        assert not {501, 502, 503} & {i for i, _ in kept}, name
        if name != "source mix":
            assert {(None, "en"), (500, "de")} <= kept, name
    name, encode = corpus_pipeline.STAGES[-1]
    out = encode(spark, docs, "").collect()
    assert len(out) == docs.count() and all(r.reversible for r in out)

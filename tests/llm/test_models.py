import numpy as np

from carteira.llm import language, quality_model
from odd_documents import SYLLABLES, empty_documents, odd_documents, odd_rows, prose


def test_languages_are_told_apart(spark):
    rows = [(i, prose(i, 40, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    held_out = spark.createDataFrame([(1000 + i, prose(1000 + i, 40, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 20)], docs.schema)
    found = {r.doc_id: r for r in language.identify(held_out.drop("lang"), docs).collect()}
    assert np.mean([found[r.doc_id].lang_pred == r.lang for r in held_out.collect()]) > 0.95
    assert all(0 <= r.score <= 1 for r in found.values())


def test_codewords_of_many_languages_differ():
    for languages in (1, 2, 4, 60, 100, 300):
        code = language.codewords(languages, 15)
        assert len(code) == languages
        assert all((code[i] != code[j]).sum() >= 3 for i in range(languages) for j in range(i))


def test_texts_without_letters_have_no_language(spark):
    docs = odd_documents(spark)
    found = language.identify(docs, docs).collect()
    assert len(found) == len(odd_rows())
    blank = {r[0] for r in odd_rows() if not any(c.isalpha() for c in r[1] or "")}
    assert {r.doc_id for r in found if r.lang_pred == "und"} == blank
    assert {r.lang_pred for r in language.identify(docs, empty_documents(spark)).collect()} == {"und"}
    assert language.identify(empty_documents(spark), docs).count() == 0


def test_quality_is_learned_from_labels(spark):
    def text(i):
        return prose(i, 60) if i % 3 else " | ".join(prose(i, 60).split())

    docs = spark.createDataFrame([(i, text(i)) for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_model.score_quality(docs, docs, labels).collect()}
    assert np.mean([(scores[i] > 0.5) == (i % 3 > 0) for i in range(200, 300)]) > 0.95


def test_quality_of_odd_documents(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in quality_model.score_quality(docs, docs, labels).collect())
    assert {r.score for r in quality_model.score_quality(docs, docs, labels.limit(0)).collect()} == {0.5}


def test_pairs_of_features_are_learned():
    rng = np.random.default_rng(1)
    values = rng.random((3000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)  # neither feature tells anything alone
    model = quality_model.QualityModel(values, labels)
    assert ((model.score(values) > 0.5) == labels).mean() > 0.9

"""The jobs on a folder of tables: their columns, digests and folds, on small tables made up for the test."""

import hashlib
import zlib

import pytest

from carteira.llm import queries
from odd_documents import prose


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("corpus")
    # "xx" only labels documents that the language model must not learn from
    docs = [(i, prose(i, 60, "en" if i % 2 else "de"), "xx" if fold(i, 3) == 1 else "en" if i % 2 else "de", "s") for i in range(60)]
    docs += [(100, None, "en", "s"), (101, " 1234 ?!", "de", "s"), (102, prose(900, 12) + " " + prose(901, 12), "en", "s")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{base}/documents.parquet")
    # labels of held-out documents are the wrong way round, so learning from them would show
    labels = [(i, int(i % 2 == (fold(i, 4) != 2)), 0) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    items = [(10, prose(900, 12)), (9, prose(901, 12)), (8, prose(902, 12))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return str(base)


def test_benchmark_hits_name_their_items_in_text_order(spark, folder):
    hits = queries.benchmark_hits(spark, folder)
    assert dict(hits.dtypes) == {
        "doc_id": "bigint", "n_words": "bigint", "n_hit": "bigint", "n_items": "bigint", "items_sha256": "string", "contaminated": "boolean",
    }
    found = {r.doc_id: tuple(r)[1:] for r in hits.collect()}
    assert found[102] == (24, 24, 2, hashlib.sha256(b"10,9").hexdigest(), True)
    assert found[100] == (0, 0, 0, hashlib.sha256(b"").hexdigest(), False)


def test_languages_are_learned_without_the_held_out_documents(spark, folder):
    found = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert len(found) == 63 and all(r.held_out == (fold(i, 3) == 1) and 0 <= r.score <= 1 for i, r in found.items())
    assert found[100].lang_pred == found[101].lang_pred == "und"
    assert [found[i].lang_pred for i in range(60)] == ["en" if i % 2 else "de" for i in range(60)]


def test_quality_is_learned_without_the_held_out_documents(spark, folder):
    found = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert all(r.held_out == (fold(i, 4) == 2) and r.predicted == (r.score >= 0.7) for i, r in found.items())
    # learned from the others, odd documents are good, held out or not
    good = [found[i].score for i in range(1, 60, 2) if found[i].held_out]
    bad = [found[i].score for i in range(0, 60, 2) if found[i].held_out]
    assert sum(good) / len(good) > sum(bad) / len(bad)

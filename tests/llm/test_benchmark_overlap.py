import random
import re

import pytest

from carteira.llm import benchmark_overlap as overlap
from odd_documents import SCHEMA, empty_documents, odd_documents, odd_rows, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, width):
    out = []
    for text in texts:
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            theirs = words(item_text)
            size = min(width, len(theirs))
            windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if theirs else set()
            for i in range(len(own) - size + 1 if theirs else 0):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= {str(item)} - {"None"}
        out.append((len(own), len(hit), sorted(found)))
    return out


def items_and_texts():
    rng = random.Random(3)
    long = prose(99, 30_000).split()
    items = [(i, prose(1000 + i, rng.randint(3, 60))) for i in range(30)]
    items += [(30, items[4][1]), (4, items[4][1]), (31, None), (32, " ?! "), (33, "qqq"), (34, "Two words"), (None, items[7][1] + " tail"), (35, " ".join(long[5:25_000]))]
    texts = [t for _, t, *_ in odd_rows()]
    for item, text in items[:30]:
        part = (text or "").upper().split()[1 : rng.randint(8, 60)]
        texts.append(f"{prose(item, 20)} {'—'.join([''])}{' / '.join(part)}, {prose(item + 500, 20)}")
    return items, texts


@pytest.mark.parametrize("part_words", [4_000_000, 9_000])
def test_overlap_matches_a_plain_search(spark, monkeypatch, part_words):
    monkeypatch.setattr(overlap, "PART_WORDS", part_words)
    items, texts = items_and_texts()
    docs = spark.createDataFrame([(i, t, None, None, None, None, None, None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = overlap.find_overlap(docs, benchmark).selectExpr("doc_id", "overlap.n_words", "overlap.items", "overlap.ranges")
    got = [(r.n_words, sum(e - s for s, e in r.ranges), r["items"]) for r in sorted(found.collect())]
    assert got == brute_force(texts, items, 10)
    assert sum(n > 0 for _, n, _ in got) > 20


def test_passages_are_cut_and_copied_documents_go(spark):
    passage = "The quick, brown fox (aged 7) jumps over the lazy dog today."
    rows = [(1, f"Before this. {passage} And after it, much more text of one's own follows here."), (2, f"See: {passage}"), (3, "clean text"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, passage.lower())], "item_id long, text string")
    left = {r.doc_id: r.text for r in overlap.remove_overlap(docs, benchmark).collect()}
    assert left == {1: "Before this. . And after it, much more text of one's own follows here.", 3: "clean text", 4: None}


def test_empty_tables_pass_and_columns_stay(spark):
    docs, nothing = odd_documents(spark), spark.createDataFrame([], "item_id long, text string")
    assert overlap.remove_overlap(docs, nothing).schema.simpleString() == docs.schema.simpleString()
    assert overlap.remove_overlap(docs, nothing).count() == docs.count()
    assert overlap.find_overlap(empty_documents(spark), nothing).count() == 0

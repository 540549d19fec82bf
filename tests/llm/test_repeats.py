import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from carteira.llm import repeats
from odd_documents import empty_documents, odd_documents, odd_rows, prose


def plain_removal(rows, depth):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - depth + 1):
            if i is not None:
                run = tuple(w[k : k + depth])
                first[run] = min(first.get(run, i), i)
    out = []
    for i, w in words:
        gone = {k + j for k in range(len(w) - depth + 1) if i is not None and first[tuple(w[k : k + depth])] < i for j in range(depth)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def test_odd_documents(spark):
    got = repeats.remove_repeats(odd_documents(spark)).collect()
    assert sorted(map(tuple, got), key=str) == plain_removal(odd_rows(), 50)
    assert repeats.remove_repeats(empty_documents(spark)).count() == 0


# With groups of 3 stretches, most prefixes are lengthened to single runs.
@pytest.mark.parametrize("group_rows", [10_000, 3])
def test_passages_between_other_text(spark, group_rows):
    passage, long = prose(1, 50), prose(2, 200)
    parts = long.split()
    texts = [f"{prose(3, 40)} {passage} {prose(4, 9)}", f"{passage} {prose(5, 70)}", " ".join(passage.split()[:49]), long,
             " ".join(parts[20:90] + ["x"] + parts[60:180]), "z " * 120, "z " * 70, f"{prose(6, 30)} {passage} {passage}"]
    texts += [f"{prose(20 + i, 15)} {' '.join(parts[i * 9 : i * 9 + 70])} {prose(40 + i, 15)}" for i in range(12)]
    rows = [(2**60 + i, t) for i, t in enumerate(texts)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), group_rows=group_rows).collect()
    assert sorted(map(tuple, got), key=str) == plain_removal(rows, 50)


@pytest.mark.parametrize("depth", [1, 2, 5, 8])
def test_subtrees_match_a_comparison_of_all_runs(depth):
    rng = random.Random(depth)
    stretches = [[rng.randint(0, 1) for _ in range(rng.randint(depth, depth + 9))] for _ in range(40)]
    ids = [rng.randint(0, 15) for _ in stretches]
    first = {}
    for i, words in zip(ids, stretches):
        for k in range(len(words) - depth + 1):
            run = tuple(words[k : k + depth])
            first[run] = min(first.get(run, i), i)
    got = repeats.earlier_runs(np.array(sum(stretches, []), np.uint64), np.array([len(s) for s in stretches]), np.array(ids), depth)
    expected = [[first[tuple(s[k : k + depth])] < i for k in range(len(s) - depth + 1)] for i, s in zip(ids, stretches)]
    assert [g.tolist() for g in got] == expected


def test_texts_of_a_batch_are_cut_one_at_a_time():
    numbers = np.random.default_rng(5).integers(0, 99_999, (500, 300))  # words made up for the test
    batch = pd.DataFrame({"doc_id": range(500), "text": [" ".join(map(str, row)).encode() for row in numbers]})
    tracemalloc.start()
    try:
        found = repeats.stretch_rows(batch, 50, 12)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert set(found["doc_id"]) == set(range(500))
    assert peak < 2 * batch["text"].str.len().sum()

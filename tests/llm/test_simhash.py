import re

import pytest
import xxhash

from carteira.llm import simhash
from odd_documents import empty_documents, odd_documents, odd_rows, prose


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance):
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= distance and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_fingerprints_and_groups(spark):
    rows = odd_rows()
    prints = [plain_fingerprint(r[1]) for r in rows]
    group = plain_groups(sorted(set(prints)), 2)
    first = {}
    for row, p in zip(rows, prints):
        if row[0] is not None:
            first[group[p]] = min(first.get(group[p], row[0]), row[0])
    expected = sorted(str((row[0], f"{p:016x}", first.get(group[p]))) for row, p in zip(rows, prints))
    got = simhash.group_near_copies(odd_documents(spark)).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(str(tuple(r)) for r in got) == expected


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_all_close_fingerprints(spark, distance):
    base = 0x0123456789ABCDEF
    values = [base, base ^ 1, base ^ 7, base ^ 0xF0, base ^ 0xF1, base ^ (1 << 62) ^ 1, 0, 3, 12, 1 << 40]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance)
    group = {v: v for v in values}
    for _ in values:
        for a, b in links.collect():
            assert (a ^ b).bit_count() <= distance
            group[a] = group[b] = min(group[a], group[b])
    assert group == plain_groups(values, distance)


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    left = simhash.drop_near_copies(docs)
    assert left.schema.simpleString() == docs.schema.simpleString()
    groups = {(r.component_id, r.fingerprint if r.component_id is None else None) for r in simhash.group_near_copies(docs).collect()}
    assert left.count() == len(groups)
    assert simhash.drop_near_copies(empty_documents(spark)).count() == 0


def test_rows_without_ids_keep_one_of_each_text(spark):
    docs = spark.createDataFrame([(None, prose(1, 80)), (None, prose(1, 80)), (None, prose(2, 80))], "doc_id long, text string")
    assert sorted(r.text for r in simhash.drop_near_copies(docs).collect()) == sorted([prose(1, 80), prose(2, 80)])

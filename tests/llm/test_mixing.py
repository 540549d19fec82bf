from collections import Counter, defaultdict

from carteira.llm import mixing
from odd_documents import empty_documents, odd_documents, odd_rows


def plain_targets(sizes, weights, share, passes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, targets = share * sum(sizes.values()), set(order), {}
    while True:
        asked = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if asked[s] > passes * sizes[s]]
        if not over:
            return targets | asked
        for s in over:
            targets[s] = passes * sizes[s]
            left -= targets[s]
            free.remove(s)


def test_sources_come_near_their_targets(spark):
    sizes = {"a": 400, "b": 3000, "c": 3000, "d": 50, None: 900}
    rows = [(i, " ".join(["w"] * 10), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n // 10))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_report(docs, rows_per_range=100).collect()
    targets = plain_targets(sizes, (5, 2, 1), 1.5, 2)
    taken, source = defaultdict(int), {r[0]: r[2] for r in rows}
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]] and abs(r.target - targets[source[r.doc_id]]) < 1e-6
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 20 for s in sizes)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_report(docs.repartition(7), rows_per_range=37).collect()))


def test_late_finish_times_spread_over_ranges(spark):
    times = sorted(last * i / 2000 for last in (1.5, 4.0, 300.0) for i in range(1, 2001))
    frame = spark.createDataFrame([(t,) for t in times], "finish double").coalesce(1)
    ranges = [r[0] for r in frame.select(mixing.time_range(frame["finish"], 50)).collect()]
    assert ranges == sorted(ranges)
    assert max(Counter(ranges).values()) < 200


def test_documents_are_repeated_as_reported(spark):
    docs = odd_documents(spark)
    report = mixing.mix_report(docs).collect()
    assert len(report) == len(odd_rows())
    mixed = mixing.mixed_documents(docs)
    assert mixed.schema.simpleString() == docs.schema.simpleString()
    expected = Counter()
    for r in report:
        if r["size"]:
            expected[r.doc_id] += r.taken // r["size"]
    assert Counter(r.doc_id for r in mixed.collect()) == +expected


def test_empty_table(spark):
    assert mixing.mix_report(empty_documents(spark)).count() == 0
    assert mixing.mixed_documents(empty_documents(spark)).count() == 0

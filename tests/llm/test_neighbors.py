import numpy as np
import pytest

from carteira.llm import neighbors


def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(c * 1.0, i % 3) for i, c in enumerate(rng.normal(size=(150, 16)))]
    rows += [(centres[i % 12] + rng.normal(size=16) * 0.08, i % 3) for i in range(240)]
    rows += [(centres[0] + rng.normal(size=16) * 0.03, 1) for _ in range(150)]  # one large group
    rows += [rows[-1], rows[-1]]
    rows += [(np.eye(16)[0], 2), (np.where(np.eye(16)[0] > 0, 1.0, -0.0), 2)]  # equal but for the sign of zero
    plain = [(i, [float(x) for x in v], label) for i, (v, label) in enumerate(rows)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, []]
    return plain + [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, plain[0][1], None), (2001, plain[0][1], None)]


@pytest.mark.parametrize(("kind", "shard_rows"), [("double", 40), ("float", 60), ("double", 10_000)])
def test_links_and_groups_match_brute_force(spark, kind, shard_rows):
    rows = vectors()
    frame = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, label int")
    got = {r.vec_id: r for r in neighbors.link_vectors(frame, shard_rows=shard_rows).collect()}
    assert len(got) == len(rows)
    usable = [r for r in rows if r[0] < 1000]
    unit = np.array([r[1] for r in usable], dtype="f4" if kind == "float" else "f8").astype("f8")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in usable])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    assert [got[r[0]].n_links for r in usable] == (linked.sum(axis=1) - 1).tolist()
    group = np.arange(len(usable))
    for _ in range(20):
        group = np.array([group[row].min() for row in linked])
    assert [got[r[0]].component_id for r in usable] == group.tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in got if i >= 1000)


def search(stored, queries, **options):
    """The share of brute force's pairs that the graph finds, and the graph."""
    stored, queries = neighbors.unit(stored), neighbors.unit(queries)
    graph = neighbors.Graph.build(stored.astype(np.float32), **options)
    found = {pair for rows, ids in neighbors.matches(graph, stored, queries, 0.98) for pair in zip(rows.tolist(), ids.tolist())}
    expected = set(zip(*(side.tolist() for side in np.nonzero(queries @ stored.T >= 0.98))))
    assert found <= expected and expected
    return len(found) / len(expected), graph


def test_random_and_clustered_vectors_are_found_by_walking():
    rng = np.random.default_rng(4)
    loose = rng.normal(size=(4000, 48))
    clustered = rng.normal(size=(400, 48))[rng.integers(0, 400, 4000)] + rng.normal(size=(4000, 48)) * 0.3
    for stored in (loose, clustered):
        recall, graph = search(stored, stored[:1500] + rng.normal(size=(1500, 48)) * 0.1)
        assert recall >= 0.99 and graph.compared_in_full == 0


def test_wider_beams_mend_a_failed_audit():
    rng = np.random.default_rng(6)
    # Groups so tight that a narrow beam stops at another member.
    stored = rng.normal(size=(15, 96))[rng.integers(0, 15, 6000)] + rng.normal(size=(6000, 96)) * 0.22
    queries = stored[:2000] + rng.normal(size=(2000, 96)) * 0.19
    narrow, _ = search(stored, queries, beam=4, recall=0)
    recall, graph = search(stored, queries, beam=4)
    assert narrow < 0.99 <= recall
    assert 4 < graph.beam <= 6000 * neighbors.WIDEST and graph.compared_in_full == 0


def test_single_pairs_beside_a_large_group_are_found():
    rng = np.random.default_rng(5)
    centre = rng.normal(size=32)
    single = centre + rng.normal(size=(20, 32)) * 0.6
    stored = np.vstack([centre + rng.normal(size=(1500, 32)) * 0.05, rng.normal(size=(500, 32)), single])
    order = rng.permutation(len(stored))
    queries = np.vstack([centre + rng.normal(size=(150, 32)) * 0.05, single + rng.normal(size=(20, 32)) * 0.01])
    assert search(stored[order], queries)[0] == 1
    assert search(stored[order], queries[150:])[0] == 1


def test_empty_table(spark):
    assert neighbors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0

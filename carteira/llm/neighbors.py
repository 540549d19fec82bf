"""Near-duplicate vectors with navigable small-world graphs.

Vectors of one label are dealt into shards. In each shard a task inserts the vectors one block
after the other into a graph, and widens the beam of its searches until an audit finds what it
planted there. Then every shard's vectors query their own graph and those of the label's other
shards; a graph is sent once for several shards of queries. What is found is verified in double
precision. A task reports counts and, for the links, only its local groups, so a large group of
near copies never becomes a list of pairs.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm.components import components
from carteira.session import materialize

# Links of a vector to others, links back to it, and how much smaller each higher layer is.
FORWARD, BACK, LAYER_SHARE = 10, 20, 8
# A layer of this size is compared as a whole; that many of the best lead into the one below.
TOP_LAYER, ENTRIES = 1024, 4
# A beam of more than this share of the graph takes in all of it.
WIDEST = 1 / 64
# Queries searched at a time, and shards whose vectors are sent to a graph together.
BLOCK, TOGETHER = 512, 8
# Columns of a stored shard, and of the links found.
STORED, LINKS = ["nodes", "counts", "vectors", "graph"], ["node", "links", "near"]


def unit(values: np.ndarray) -> np.ndarray:
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def best_of(near: np.ndarray, count: int) -> np.ndarray:
    """The columns of the ``count`` largest values of every row, in any order."""
    if count >= near.shape[1]:
        return np.broadcast_to(np.arange(near.shape[1]), near.shape)
    return np.argpartition(-near, count - 1, axis=1)[:, :count]


def spread_out(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Of every row's candidates, best first, the ``FORWARD`` to link to.

    A candidate that is nearer to one already taken than to the row's own vector comes after all
    others, so that links lead out of a group of near copies too.
    """
    around = vectors[ids]
    between = around @ around.transpose(0, 2, 1)
    taken = np.zeros(ids.shape, dtype=bool)
    for place in range(ids.shape[1]):
        nearest_taken = np.where(taken, between[:, place], -np.inf).max(axis=1)
        taken[:, place] = near[:, place] > nearest_taken
    order = np.argsort(~taken, axis=1, kind="stable")[:, :FORWARD]
    return np.take_along_axis(ids, order, axis=1)


class Graph:
    """Unit vectors in random order, linked so that a search walks from far to near.

    The layers above are the graph as it was when it held an eighth of the vectors, an eighth of
    those, and so on. Each is a random sample, as the order is random. ``compared_in_full`` counts
    the queries for which no beam was wide enough.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None, beam: int = 0):
        self.vectors, self.layers, self.beam, self.compared_in_full = vectors, layers or [], beam, 0

    @classmethod
    def build(cls, vectors: np.ndarray, recall: float = 0.99, beam: int = 16, seed: int = 0) -> Graph:
        """Inserts the vectors and finds the beam with which searches reach ``recall``."""
        graph, n = cls(vectors, beam=beam), len(vectors)
        sizes = [n]
        while sizes[-1] > TOP_LAYER:
            sizes.append(max(TOP_LAYER // 4, sizes[-1] // LAYER_SHARE))
        if len(sizes) > 1:
            forward = np.repeat(np.arange(n, dtype=np.int32)[:, None], FORWARD, axis=1)
            size = 0
            for layer in reversed(sizes):
                while size < layer:
                    block = np.arange(size, min(layer, max(2 * size, TOP_LAYER // 4), size + 2 * BLOCK))
                    graph.insert(forward, block)
                    size = block[-1] + 1
                    graph.layers[-1:] = [with_links_back(forward[:size])]
                if layer < n:
                    graph.layers.append(graph.layers[-1])
            # The first vectors were linked when most others weren't there yet.
            graph.insert(forward, np.arange(n // 4))
            graph.layers[-1] = with_links_back(forward)
            while graph.beam <= n * WIDEST and not graph.audit(recall, seed):
                graph.beam *= 2
        return graph

    def insert(self, forward: np.ndarray, block: np.ndarray) -> None:
        """Links the block's vectors to near ones among those inserted before and among each other."""
        queries = self.vectors[block]
        among = queries @ queries.T
        np.fill_diagonal(among, -np.inf)
        columns = best_of(among, 2 * FORWARD)
        ids, near = block[columns], np.take_along_axis(among, columns, axis=1)
        if self.layers:
            found, found_near = self.search(queries, 2 * FORWARD)
            found_near = np.where(np.isin(found, block), -np.inf, found_near)
            ids, near = np.concatenate([found, ids], axis=1), np.concatenate([found_near, near], axis=1)
        order = np.argsort(-near, axis=1)[:, : 2 * FORWARD]
        ids, near = np.take_along_axis(ids, order, axis=1), np.take_along_axis(near, order, axis=1)
        for start in range(0, len(block), 128):
            part = slice(start, start + 128)
            chosen = spread_out(self.vectors, ids[part], near[part])
            forward[block[part], : chosen.shape[1]] = chosen

    def audit(self, recall: float, seed: int = 0, count: int = 512) -> bool:
        """Whether searches find the vectors that planted queries were made from.

        Each query is a stored vector turned by as much as near-duplicates may differ. The share
        ``recall`` of vectors drawn at random must be found, and of those to which the fewest links
        lead, all but five times as many as may be missed otherwise.
        """
        rng, n = np.random.default_rng(seed), len(self.vectors)
        links = np.bincount(self.layers[-1].ravel(), minlength=n)

        def found(planted: np.ndarray) -> float:
            stored = self.vectors[planted]
            aside = rng.normal(size=stored.shape).astype(np.float32)
            aside -= np.einsum("ij,ij->i", aside, stored)[:, None] * stored
            length = np.linalg.norm(aside, axis=1, keepdims=True)
            queries = 0.98 * stored + np.float32(np.sqrt(1 - 0.98**2)) * aside / np.maximum(length, 1e-6)
            ids, near = self.search(queries, self.beam)
            # A beam full of vectors as near as the planted one is widened in a real search.
            full = near[:, -1] >= np.einsum("ij,ij->i", queries, stored) - 1e-6
            return ((ids == planted[:, None]).any(axis=1) | full).mean()

        rare = np.argsort(links, kind="stable")[: count // 2]
        return found(rng.integers(0, n, count)) >= recall and found(rare) >= 1 - 5 * (1 - recall)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and similarities of the nearest vectors found for every query, best first."""
        parts = [self._search(queries[i : i + BLOCK], beam) for i in range(0, len(queries), BLOCK)]
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([near for _, near in parts])

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        top = len(self.layers[0])
        near = queries @ self.vectors[:top].T
        ids = best_of(near, beam if len(self.layers) == 1 else ENTRIES)
        near = np.take_along_axis(near, ids, axis=1)
        for depth, links in enumerate(self.layers[1:], 2):
            ids, near = self._walk(queries, links, ids, near, beam if depth == len(self.layers) else ENTRIES)
        order = np.argsort(-near, axis=1)
        return np.take_along_axis(ids, order, axis=1), np.take_along_axis(near, order, axis=1)

    def _walk(self, queries: np.ndarray, links: np.ndarray, start: np.ndarray, start_near: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Looks at the neighbours of the best vectors seen until none of the best ``width`` is new."""
        width = max(min(width, len(links)), start.shape[1])
        take = max(3, width // 8)
        seen = np.zeros((len(queries), len(links)), dtype=np.int16)
        np.put_along_axis(seen, start, -1, axis=1)
        ids = np.zeros((len(queries), width), dtype=np.int32)
        near = np.full((len(queries), width), -np.inf, dtype=np.float32)
        fresh = np.zeros((len(queries), width), dtype=bool)
        ids[:, : start.shape[1]], near[:, : start.shape[1]], fresh[:, : start.shape[1]] = start, start_near, True
        active = np.arange(len(queries))
        while len(active):
            rank = np.where(fresh[active], near[active], -np.inf)
            best = best_of(rank, take)
            r, c = np.nonzero(np.isfinite(np.take_along_axis(rank, best, axis=1)))
            c = best[r, c]
            fresh[active[r], c] = False
            around = links[ids[active[r], c]]
            # A vector that several links lead to keeps the last mark and counts once.
            owner = np.repeat(r, links.shape[1])
            around = around.ravel()
            mark = (np.arange(len(around)) % 32_749 + 1).astype(np.int16)
            new = np.flatnonzero(seen[active[owner], around] == 0)
            owner, around, mark = owner[new], around[new], mark[new]
            seen[active[owner], around] = mark
            last = seen[active[owner], around] == mark
            owner, around = owner[last], around[last]
            sims = np.einsum("ij,ij->i", queries[active[owner]], self.vectors[around])
            better = sims > near[active].min(axis=1)[owner]
            owner, around, sims = owner[better], around[better], sims[better]
            counts = np.bincount(owner, minlength=len(active))
            place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            more = int(counts.max())
            if more:
                new_near = np.full((len(active), more), -np.inf, dtype=np.float32)
                new_ids = np.zeros((len(active), more), dtype=np.int32)
                new_near[owner, place], new_ids[owner, place] = sims, around
                all_near = np.concatenate([near[active], new_near], axis=1)
                all_ids = np.concatenate([ids[active], new_ids], axis=1)
                all_fresh = np.concatenate([fresh[active], np.isfinite(new_near)], axis=1)
                keep = best_of(all_near, width)
                near[active], ids[active], fresh[active] = (np.take_along_axis(x, keep, axis=1) for x in (all_near, all_ids, all_fresh))
            active = active[fresh[active].any(axis=1)]
        return ids, near


def with_links_back(forward: np.ndarray) -> np.ndarray:
    """The lists with columns that lead back: vectors that link to this one, first those to which
    the fewest links lead, so that one beside a large group can be reached. Free places hold the
    vector itself."""
    n = len(forward)
    linked = np.bincount(forward.ravel(), minlength=n)
    source, rank = np.divmod(np.arange(forward.size), forward.shape[1])
    order = np.lexsort((rank, linked[source], forward.ravel()))
    target, source = forward.ravel()[order], source[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.repeat(np.arange(n, dtype=np.int32)[:, None], BACK, axis=1)
    back[target[place < BACK], place[place < BACK]] = source[place < BACK]
    return np.concatenate([forward, back], axis=1)


def matches(graph: Graph, stored: np.ndarray, queries: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query row, vector id) with a cosine of at least ``least``, some at a time.

    ``stored`` are the graph's vectors in double precision, as ``queries`` are. A beam full of
    matches may have missed some, so it widens. One that would hold a large part of the graph
    takes in all of it: either the query has that many matches, or the audit asked for it.
    """
    single, loose = queries.astype(np.float32), least - 1e-5
    left, width = np.arange(len(queries)), graph.beam
    while len(left) and len(graph.layers) > 1 and width <= len(stored) * WIDEST:
        full = []
        for start in range(0, len(left), BLOCK):
            part = left[start : start + BLOCK]
            found, near = graph.search(single[part], width)
            more = near[:, -1] >= loose
            r, c = np.nonzero((near >= loose) & ~more[:, None])
            rows, ids = part[r], found[r, c]
            for i in range(0, len(rows), 16_384):
                a, b = rows[i : i + 16_384], ids[i : i + 16_384]
                right = np.einsum("ij,ij->i", queries[a], stored[b]) >= least
                yield a[right], b[right]
            full.append(part[more])
        left, width = np.concatenate(full), width * 4
    graph.compared_in_full += len(left)
    for start in range(0, len(left), BLOCK):
        part = left[start : start + BLOCK]
        r, c = np.nonzero(queries[part] @ stored.T >= least)
        yield part[r], c


def local_groups(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links (a, b), each with the smallest node of its group among these links."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[: len(a)], places[len(a) :]
    group = np.arange(len(nodes))
    while True:
        new = group.copy()
        np.minimum.at(new, a, group[b])
        np.minimum.at(new, b, group[a])
        new = np.minimum(new, new[new])
        if (new == group).all():
            return nodes, nodes[group]
        group = new


class Shard:
    """The distinct vectors of a shard: their least ids, how many rows have each, and unit vectors."""

    def __init__(self, nodes: bytes, counts: bytes, vectors: bytes, kind: str):
        self.nodes, self.counts = np.frombuffer(nodes, "<i8"), np.frombuffer(counts, "<i8")
        self.vectors = unit(np.frombuffer(vectors, kind).reshape(len(self.nodes), -1).astype("<f8"))

    def links(self, graph: Graph, queries: Shard, least: float) -> pd.DataFrame:
        """The links of ``queries`` with this shard: (node, links, near).

        Each node has one row with the number of its links, and one that names the smallest node
        of its group among these links. Within one shard each vector counts what its own search finds.
        """
        asked, answered = np.zeros(len(queries.nodes), np.int64), np.zeros(len(self.nodes), np.int64)
        stars = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for a, b in matches(graph, self.vectors, queries.vectors, least):
            other = queries.nodes[a] != self.nodes[b]
            a, b = a[other], b[other]
            asked += np.bincount(a, self.counts[b], len(asked)).astype(np.int64)
            if queries is not self:
                answered += np.bincount(b, queries.counts[a], len(answered)).astype(np.int64)
            stars.append(local_groups(queries.nodes[a], self.nodes[b]))
        members, groups = local_groups(*(np.concatenate(side) for side in zip(*stars)))
        nodes, links = np.concatenate([queries.nodes, self.nodes]), np.concatenate([asked, answered])
        nodes, links = nodes[links > 0], links[links > 0]
        return pd.DataFrame({
            "node": np.concatenate([nodes, members]), "links": np.concatenate([links, np.zeros(len(members), np.int64)]),
            "near": np.concatenate([nodes, groups]),
        })


def link_vectors(
    vectors: DataFrame, least: float = 0.98, recall: float = 0.99, id_col: str = "vec_id", vector_col: str = "embedding",
    label_col: str = "label", shard_rows: int = 10_000,
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors with equal, non-NULL labels are linked when their cosine is at least ``least``;
    ``component_id`` is the smallest id reachable by links, ``kept`` whether that is the
    vector's own. A vector that is NULL, zero, or holds a NULL or non-finite component has no
    links, nor does one without id or label. Vectors of different lengths aren't compared.
    Rows that repeat an id are vectors like any others, so they count as links of each other.
    """
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    kind, vector = ("<f4", F.col(vector_col)) if single else ("<f8", F.col(vector_col).cast("array<double>"))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"), F.col(label_col).alias("label"))
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.abs(x.cast("double")))
    usable = F.coalesce((size > 0) & (size < float("inf")) & ~F.isnan(size) & F.expr("vec_id is not null and label is not null"), F.lit(False))
    # Equal vectors are one node with a count. Two hashes stand for a vector where only ids are needed.
    keys = [F.xxhash64("vector").alias("key"), F.xxhash64(F.lit(1), "vector").alias("key2")]
    group = ["label", "length", "shard"]
    shards = materialize(
        rows.where(usable).groupBy("label", F.size("vector").alias("length"))
        .agg(F.ceil(F.approx_count_distinct(keys[0]) / shard_rows).cast("int").alias("shards")), "shard-counts",
    )
    total = shards.agg(F.sum("shards")).first()[0] or 1
    distinct = (
        rows.where(usable).withColumn("length", F.size("vector")).join(shards, ["label", "length"])
        .withColumn("shard", F.pmod(keys[0], "shards").cast("int"))
        .groupBy(*group, "shards", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("node").sample(frac=1, random_state=0)
        first = frame.iloc[0]
        stored = [frame["node"].to_numpy("<i8").tobytes(), frame["copies"].to_numpy("<i8").tobytes(), np.stack(frame["vector"].to_list()).astype(kind).tobytes()]
        shard = Shard(*stored, kind)
        graph = Graph.build(shard.vectors.astype(np.float32), recall)
        links = shard.links(graph, shard, least)
        # The graph is only of use to other shards.
        if first["shards"] > 1:
            own = pd.DataFrame([[*first[[*group, "shards"]], *stored, pickle.dumps((graph.layers, graph.beam))]], columns=[*group, "shards", *STORED])
            links = pd.concat([own, links])
        return links.reindex(columns=[*group, "shards", *STORED, *LINKS]).astype({c: "Int64" for c in ["length", "shard", "shards", *LINKS]})

    label = f"label {rows.schema['label'].dataType.simpleString()}"
    tasks = min(4 * total, 10_000)
    built = materialize(
        distinct.repartition(tasks, *group).groupBy(*group).applyInPandas(
            build, f"{label}, length int, shard int, shards int, nodes binary, counts binary, vectors binary, graph binary, node long, links long, near long"
        ),
        "vector-shards",
    )
    found = built.where("node is not null").select(*LINKS)
    if not shards.where("shards > 1").isEmpty():
        found = found.unionByName(materialize(links_across(built.where("nodes is not null"), kind, least, tasks), "vector-links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    ids = rows.where(usable).select("vec_id", "label", *keys)
    known = (
        ids.groupBy("label", "key", "key2").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
        .select("label", "key", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    linked = ids.join(known, ["label", "key", "key2"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def links_across(blocks: DataFrame, kind: str, least: float, tasks: int) -> DataFrame:
    """The links between different shards of a label.

    Each pair of shards meets once: the vectors of the lower one query the graph of the other.
    """
    meeting = ["label", "length", "target", "part"]
    part = F.floor(F.col("shard") / TOGETHER).cast("int")
    asked = blocks.where("shard > 0").select(
        "label", "length", F.col("shard").alias("target"),
        F.explode(F.sequence(F.lit(0), F.floor((F.col("shard") - 1) / TOGETHER).cast("int"))).alias("part"), *STORED,
    )
    asking = blocks.where("shard < shards - 1").select(
        "label", "length", F.explode(F.expr("sequence(shard + 1, shards - 1)")).alias("target"), part.alias("part"),
        "nodes", "counts", "vectors", F.lit(None).cast("binary").alias("graph"),
    )

    def meet(frame: pd.DataFrame) -> pd.DataFrame:
        known = frame["graph"].notna()
        if not known.any():
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in LINKS})
        target = frame[known].iloc[0]
        shard = Shard(target["nodes"], target["counts"], target["vectors"], kind)
        graph = Graph(shard.vectors.astype(np.float32), *pickle.loads(target["graph"]))
        return pd.concat([
            shard.links(graph, Shard(row.nodes, row.counts, row.vectors, kind), least) for row in frame[~known].itertuples()
        ] or [pd.DataFrame({c: pd.Series(dtype="int64") for c in LINKS})])

    return asked.unionByName(asking).repartition(min(4 * tasks, 10_000), *meeting).groupBy(*meeting).applyInPandas(meet, "node long, links long, near long")

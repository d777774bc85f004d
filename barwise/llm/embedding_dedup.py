"""Near-duplicate embeddings by search over a robust-pruned neighbour graph.

Vectors are dealt to overlapping clusters. Each cluster builds a flat graph whose edges point in different
directions, the edges of all clusters are united, and every vector searches its clusters' part of the graph:
greedily from the medoid and from itself, then outwards over all nodes within range. Links are confirmed in double
precision, and a brute-force audit of some vectors decides whether more overlap is needed. Where no overlap finds enough,
all vectors that may be in range are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barwise.llm.components import connected_components
from barwise.session import materialize

MIN_COSINE = 0.98
MIN_RECALL = 0.9
SAMPLE = 20_000
CLUSTER_VECTORS = 1_000
MAX_CLUSTERS = 1_024
BLOCK_VECTORS = 4_000
AUDITED = 500

_DEGREE, _CANDIDATES, _BEAM, _QUERIES = 16, 32, 16, 128


def usable(vector: str, label: str) -> Column:
    """Whether a vector can link with others: labelled, finite, without null components and not zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(label).isNotNull() & sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors) -> np.ndarray:
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cluster_centres(vectors: DataFrame, count: int) -> np.ndarray:
    """Centres from a few k-means steps over at most ``SAMPLE`` vectors, those with the smallest hashes of their id."""
    sample = unit_rows(vectors.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toPandas()["vector"])
    centres = sample[: min(len(sample), MAX_CLUSTERS, -(-count // CLUSTER_VECTORS))]
    for _ in range(5):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


def pruned_edges(rows: np.ndarray, slack: float = 1.2) -> tuple[np.ndarray, np.ndarray]:
    """Edges of a flat graph over unit vectors, as two arrays of places.

    Each node takes its nearest candidate again and again, and drops those that this one is clearly closer to. A few
    random candidates keep distant parts connected.
    """
    n = len(rows)
    random = np.random.default_rng(n)
    sources, targets = [], []
    for start in range(0, n, 256):
        near = rows[start:start + 256] @ rows.T
        places = np.arange(len(near))
        near[places, start + places] = -2
        wide = min(_CANDIDATES, n - 1)
        found = np.argpartition(-near, wide - 1, axis=1)[:, :wide] if wide else np.zeros((len(near), 0), int)
        found = np.concatenate([found, random.integers(0, n, (len(near), 4))], axis=1)
        own = 1 - np.take_along_axis(near, found, axis=1)
        own[found == (start + places)[:, None]] = np.inf
        between = 1 - np.einsum("icd,ied->ice", rows[found], rows[found])
        for _ in range(_DEGREE):
            best = own.argmin(axis=1)
            alive = np.isfinite(own[places, best])
            sources.append((start + places)[alive])
            targets.append(found[places, best][alive])
            own[slack * between[places, best] <= own] = np.inf
            own[places, best] = np.inf
    return np.concatenate(sources), np.concatenate(targets)


def range_search(rows: np.ndarray, neighbours: list[np.ndarray], queries: np.ndarray, own: np.ndarray,
                 min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, node) of at least ``min_cosine`` found over the graph, for a few queries at a time.

    ``own`` is a query's node or -1.
    """
    n = len(rows)
    sizes = np.array([len(x) for x in neighbours])
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    flat = np.concatenate(neighbours).astype(np.int64) if n else np.zeros(0, np.int64)
    medoid = int((rows @ rows.mean(axis=0)).argmax())
    reach = min_cosine - 0.05

    def expand(asking: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Neighbours of each node, as distinct places in the table of queries and nodes."""
        counts = sizes[nodes]
        ends = np.cumsum(counts)
        steps = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
        return np.unique(np.repeat(asking, counts) * n + flat[np.repeat(offsets[nodes], counts) + steps])

    for start in range(0, len(queries), _QUERIES):
        part = queries[start:start + _QUERIES]
        known = np.full((len(part), n), -2.0)
        opened = np.zeros((len(part), n), bool)

        def visit(cells: np.ndarray) -> np.ndarray:
            new = cells[known.ravel()[cells] == -2]
            known.ravel()[new] = np.einsum("ij,ij->i", part[new // n], rows[new % n])
            return new

        asking = np.arange(len(part))
        itself = own[start:start + _QUERIES]
        visit(asking * n + medoid)
        visit((asking * n + itself)[itself >= 0])
        for _ in range(2 * _BEAM):  # greedy: open the best node not yet opened, while it is among the best seen
            closed = np.where(opened, -3.0, known)
            best = closed.argmax(axis=1)
            value = closed[asking, best]
            better = (known > value[:, None]).sum(axis=1)
            going = (value > -2) & (better < _BEAM)
            if not going.any():
                break
            opened[asking[going], best[going]] = True
            visit(expand(asking[going], best[going]))
        while len(cells := np.flatnonzero((known >= reach) & ~opened)):  # outwards over all nodes within range
            opened.ravel()[cells] = True
            visit(expand(cells // n, cells % n))
        hits = np.flatnonzero(known >= min_cosine)
        yield hits // n + start, hits % n


def compare_all(rows: np.ndarray, queries: np.ndarray, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs (query, node) of at least ``min_cosine``, for a few queries at a time."""
    for start in range(0, len(queries), _QUERIES):
        asking, nodes = np.nonzero(queries[start:start + _QUERIES] @ rows.T >= min_cosine)
        yield asking + start, nodes


def join_groups(lowest: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unites the groups that the links a-b connect; ``lowest`` names the smallest place of each place's group."""
    while True:
        a, b = lowest[a], lowest[b]
        apart = a != b
        if not apart.any():
            return lowest
        a, b = a[apart], b[apart]
        np.minimum.at(lowest, np.maximum(a, b), np.minimum(a, b))
        while ((lower := lowest[lowest]) != lowest).any():
            lowest = lower


def _search(vectors: DataFrame, overlap: int | None, min_cosine: float) -> tuple[DataFrame, DataFrame]:
    """Links of distinct vectors: ``node`` with its number of ``links``, and the groups as links ``a``, ``b``.

    Each vector searches the graph of its ``overlap`` nearest clusters. Without an overlap it is compared with all vectors
    of every cluster that can hold one in range: by the triangle inequality, those whose centre is at most twice the
    allowed angle further away than its nearest. A cluster is cut into blocks, and a task holds two of them at most.
    """
    spark = vectors.sparkSession
    centres = spark.sparkContext.broadcast(cluster_centres(vectors, vectors.count()))
    margin = 2 * np.arccos(min_cosine) + 1e-6

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cosines = unit_rows(batch["vector"]) @ centres.value.T
                near = np.argsort(-cosines, axis=1, kind="stable")
                if overlap:
                    yield batch.assign(clusters=near[:, :overlap].tolist())
                else:
                    angles = np.arccos(np.clip(cosines, -1, 1))
                    within = (angles <= angles.min(axis=1, keepdims=True) + margin).sum(axis=1)
                    yield batch.assign(clusters=[row[:n].tolist() for row, n in zip(near, within)])

    dealt = vectors.mapInPandas(deal, "label int, vector array<float>, node long, copies long, clusters array<int>")
    members = materialize(dealt.withColumn("cluster", F.explode("clusters")))
    blocks = members.groupBy("label", "cluster").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    members = members.join(F.broadcast(blocks), ["label", "cluster"]).withColumn(
        "home", F.pmod(F.xxhash64("node"), "blocks").cast("int"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        nodes = group["node"].to_numpy()
        a, b = pruned_edges(unit_rows(group["vector"]))
        return pd.DataFrame({"a": np.concatenate([nodes[a], nodes[b]]), "b": np.concatenate([nodes[b], nodes[a]])})

    if overlap:
        edges = members.groupBy("label", "cluster", "home").applyInPandas(build, "a long, b long")
        united = edges.groupBy(F.col("a").alias("from")).agg(F.collect_set("b").alias("edges"))
        members = members.join(united, F.col("node") == F.col("from"), "left")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    as_query = F.transform(every, lambda other: F.struct(other.alias("block"), F.col("home").alias("part")))
    as_node = F.transform(every, lambda other: F.struct(F.col("home").alias("block"), other.alias("part")))
    cells = members.withColumn("cell", F.explode(F.array_union(as_query, as_node))).select("*", "cell.*").drop("cell")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        """The vectors of one part of a cluster search those of one block."""
        group = group.sort_values("node", ignore_index=True)
        cluster, clusters = group["cluster"].iloc[0], group["clusters"]
        asking, here = np.flatnonzero(group["home"] == group["part"]), np.flatnonzero(group["home"] == group["block"])
        if not overlap:  # each vector is a node of its nearest cluster only, so that no pair is met twice
            here = here[[clusters[place][0] == cluster for place in here]] if len(here) else here
        ids, rows, copies = group["node"].to_numpy(), unit_rows(group["vector"]), group["copies"].to_numpy()
        links, lowest = np.zeros(len(group), np.int64), np.arange(len(group))
        if not len(here) or not len(asking):
            hits = iter(())
        elif overlap:
            own = np.full(len(group), -1)
            own[here] = np.arange(len(here))
            neighbours = []
            for edges in group["edges"].iloc[here]:
                edges = np.asarray([] if edges is None else edges, np.int64)
                places = np.minimum(np.searchsorted(ids[here], edges), len(here) - 1)
                neighbours.append(places[ids[here][places] == edges])
            clusters = np.stack(clusters.to_numpy())
            hits = range_search(rows[here], neighbours, rows[asking], own[asking], min_cosine)
        else:
            hits = compare_all(rows[here], rows[asking], min_cosine)
        for a, b in hits:
            a, b = asking[a], here[b]
            a, b = a[a != b], b[a != b]
            lowest = join_groups(lowest, a, b)
            if overlap:  # a pair counts in the first cluster that both are in
                shared = np.where((clusters[a][:, :, None] == clusters[b][:, None, :]).any(axis=2), clusters[a], 1 << 30)
                counted = shared.min(axis=1, initial=1 << 30) == cluster
                a, b = a[counted], b[counted]
            links += np.bincount(a, copies[b], len(group)).astype(np.int64)
        return pd.DataFrame({"node": ids, "links": links, "linked": ids[lowest]})

    found = materialize(cells.groupBy("label", "cluster", "block", "part").applyInPandas(search, "node long, links long, linked long"))
    return (found.groupBy("node").agg(F.sum("links").alias("links")),
            found.where("node <> linked").select(F.col("node").alias("a"), F.col("linked").alias("b")).distinct())


def audit_recall(vectors: DataFrame, links: DataFrame, min_cosine: float = MIN_COSINE, audited: int = AUDITED) -> float:
    """Mean share of its links that the search found for each of up to ``audited`` vectors, compared with all vectors.

    Vectors without links don't count, and one with many links weighs no more than one with few.
    """
    queries = vectors.join(links, "node").orderBy(F.xxhash64("node", F.lit(1))).limit(audited).toPandas()
    if queries.empty:
        return 1.0
    asked = vectors.sparkSession.sparkContext.broadcast(
        (unit_rows(queries["vector"]), queries["label"].to_numpy(), queries["node"].to_numpy()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, labels, ids = asked.value
        expected = np.zeros(len(ids), np.int64)
        for batch in batches:
            if len(batch):
                near = (rows @ unit_rows(batch["vector"]).T >= min_cosine) & (labels[:, None] == batch["label"].to_numpy())
                near &= ids[:, None] != batch["node"].to_numpy()
                expected += near @ batch["copies"].to_numpy()
        yield pd.DataFrame({"node": ids, "expected": expected})[expected > 0]

    expected = vectors.mapInPandas(count, "node long, expected long").groupBy("node").agg(F.sum("expected").alias("expected"))
    both = queries.merge(expected.toPandas(), on="node")
    return float((both["links"] / both["expected"]).clip(upper=1).mean()) if len(both) else 1.0


def near_duplicates(table: DataFrame, min_cosine: float = MIN_COSINE, min_recall: float = MIN_RECALL) -> DataFrame:
    """Links between embeddings with equal labels and a cosine of at least ``min_cosine``.

    Takes ``vec_id``, ``embedding`` and ``label``. Returns per row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest vec_id reachable) and ``kept``. Equal vectors are searched once. A cluster
    of more than ``BLOCK_VECTORS`` is split into blocks that all its vectors search. Should the audit stay below
    ``min_recall`` with every overlap, links are found by comparison and none is missed. Rows that can't link (null label,
    null or zero vector, null or non-finite components) are their own component. Vectors of one label must have
    one length.
    """
    rows = table.select("vec_id", F.col("embedding").cast("array<float>").alias("vector"), F.col("label").cast("int"),
                        usable("embedding", "label").alias("usable"))
    vectors = materialize(rows.where("usable and vec_id is not null").groupBy("label", "vector").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    if vectors.isEmpty():
        links, groups = (rows.sparkSession.createDataFrame([], s) for s in ("node long, links long", "a long, b long"))
    else:
        for overlap in (2, 3, 4, 6, None):
            links, groups = _search(vectors, overlap, min_cosine)
            if overlap is None or audit_recall(vectors, links, min_cosine) >= min_recall:
                break
    components = connected_components(groups).withColumnRenamed("node", "member")
    known = vectors.join(links, "node").join(components, F.col("node") == F.col("member"), "left").select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"), (F.col("links") + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "node").alias("component"))
    return rows.join(known, F.col("usable") & (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

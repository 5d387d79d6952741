"""Approximate nearest neighbours by robust-pruned directed graphs, one per shard.

Distinct vectors are dealt at random into shards of a bounded size.  In each, a
greedy search from the middle proposes a vector's neighbours; pruning with
relaxed distances keeps those that lead in different directions.  The graphs are
a stored table.  A query walks every shard's graph with a beam, and the shards'
best are merged.  Searches run side by side in arrays, many vectors at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.storage import stored

SHARD_VECTORS = 65536  # building and searching a graph cost nearly the same a vector at any size up to this one
QUERY_BLOCK = 16384
DEGREE, BEAM, RELAX = 28, 64, 1.2
SEARCH_BEAM = 128

_TOGETHER, _STEPS = 256, 4  # searches run side by side, and nodes each opens at once


def beam_search(vectors: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors a greedy walk finds for each query: rows (-1: none) and squared distances."""
    count, lines = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((count, len(vectors) + 1), dtype=bool)  # the last column takes missing neighbours
    seen[:, [start, -1]] = True
    rows = np.full((count, beam), -1)
    rows[:, 0] = start
    far = np.full((count, beam), np.inf, dtype=np.float32)
    far[:, 0] = ((queries - vectors[start]) ** 2).sum(axis=1)
    opened = rows < 0
    while not opened.all():
        next_up = np.argsort(opened, axis=1, kind="stable")[:, :_STEPS]  # beams are sorted, so these are the nearest
        usable = ~opened[lines, next_up]
        opened[lines, next_up] = True
        found = np.where(usable[:, :, None], graph[rows[lines, next_up]], -1).reshape(count, -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[lines, found]] = -1
        seen[lines, found] = True
        gap = np.full(found.shape, np.inf, dtype=np.float32)
        at, place = np.nonzero(found >= 0)
        gap[at, place] = ((vectors[found[at, place]] - queries[at]) ** 2).sum(axis=1)
        rows, far = np.concatenate((rows, found), axis=1), np.concatenate((far, gap), axis=1)
        opened = np.concatenate((opened, found < 0), axis=1)
        best = np.argsort(far, axis=1, kind="stable")[:, :beam]
        rows, far, opened = rows[lines, best], far[lines, best], opened[lines, best]
    return rows, far


def robust_prune(vectors: np.ndarray, of: np.ndarray, choices: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """For each vector in ``of``, up to ``degree`` of its ``choices`` (-1: none) in diverse directions.

    The nearest choice stays and removes all that lie nearer to it, by the factor
    ``relax``, than to the vector itself; then the next nearest, and so on.
    """
    choices = np.sort(choices, axis=1)
    repeated = np.concatenate((np.zeros((len(of), 1), dtype=bool), choices[:, 1:] == choices[:, :-1]), axis=1)
    points = vectors[choices]
    square = (points**2).sum(axis=2)
    apart = np.maximum(square[:, :, None] + square[:, None, :] - 2 * points @ points.transpose(0, 2, 1), 0)
    far = ((points - vectors[of][:, None, :]) ** 2).sum(axis=2)
    left = np.where(repeated | (choices < 0) | (choices == of[:, None]), np.inf, far)
    lines, kept = np.arange(len(of)), np.full((len(of), degree), -1)
    for place in range(degree):
        nearest = left.argmin(axis=1)
        alive = left[lines, nearest] < np.inf
        if not alive.any():
            break
        kept[alive, place] = choices[lines, nearest][alive]
        left[relax**2 * apart[lines, nearest] <= far] = np.inf
        left[lines, nearest] = np.inf
    return kept


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX) -> tuple[np.ndarray, int]:
    """The neighbours of every vector (-1: none), and the row where searches start."""
    count, draw = len(vectors), np.random.default_rng(5)
    start = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    graph = np.full((count, degree), -1)
    if count > 1:
        graph[:, : degree // 2] = draw.integers(0, count, (count, degree // 2))
    for some in np.array_split(draw.permutation(count), -(-count // _TOGETHER)):
        near, _ = beam_search(vectors, graph, start, vectors[some], beam)
        graph[some] = robust_prune(vectors, some, np.concatenate((near, graph[some]), axis=1), degree, relax)
        # Each neighbour points back; lists that overflow are pruned in turn.
        source, place = np.nonzero(graph[some] >= 0)
        to, back = graph[some][source, place], some[source]
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        which, first, size = np.unique(to, return_index=True, return_counts=True)
        for part in np.array_split(np.arange(len(which)), -(-len(which) // _TOGETHER) or 1):
            if not len(part):
                continue
            width = int(size[part].max())
            fresh = np.full((len(part), width), -1)
            slot = np.arange(width)
            inside = slot < size[part][:, None]
            fresh[inside] = back[(first[part][:, None] + slot)[inside]]
            for at in range(0, width, 2 * degree):
                graph[which[part]] = robust_prune(
                    vectors, which[part], np.concatenate((graph[which[part]], fresh[:, at : at + 2 * degree]), axis=1), degree, relax
                )
    return graph, start


def _usable(vector: str) -> Column:
    """Vectors with only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, copies: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The stored index of ``vectors`` (vec_id, embedding): one row per shard.

    Equal vectors are indexed once, with their ``copies`` smallest ids.  Vectors of
    different length lie in different shards.
    """

    def first_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.assign(key=[vector.tobytes() for vector in batch["embedding"]]).sort_values("vec_id")
            yield batch.groupby("key", sort=False).head(copies)[["vec_id", "key"]]

    known = vectors.where(_usable("embedding") & F.col("vec_id").isNotNull())
    known = known.select("vec_id", F.transform("embedding", lambda x: x.cast("float") + F.lit(0).cast("float")).alias("embedding"))
    distinct = stored(
        known.mapInPandas(first_copies, "vec_id bigint, key binary")
        .groupBy("key")
        .agg(F.slice(F.array_sort(F.collect_set("vec_id")), 1, copies).alias("ids"))
        .withColumn("length", F.octet_length("key")),
        "distinct-vectors",
    )
    shards = distinct.groupBy("length").agg(F.ceil(F.count("*") / shard_vectors).cast("int").alias("shards"))
    dealt = distinct.join(F.broadcast(shards), "length").withColumn("shard", F.pmod(F.xxhash64("key"), F.col("shards")).cast("int"))

    def graph(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.stack([np.frombuffer(key, dtype=np.float32) for key in rows["key"]])
        edges, start = build_graph(points)
        ids = rows["ids"].tolist()
        return pd.DataFrame(
            {
                "length": [rows["length"].iloc[0]],
                "shard": [rows["shard"].iloc[0]],
                "start": [start],
                "points": [points.tobytes()],
                "edges": [edges.astype("<i4").tobytes()],
                "ids": [np.concatenate(ids)],
                "held": [list(map(len, ids))],
            }
        )

    kind = "length int, shard int, start int, points binary, edges binary, ids array<bigint>, held array<int>"
    return stored(dealt.groupBy("length", "shard").applyInPandas(graph, kind), "vector-index")


def search_index(index: DataFrame, queries: DataFrame, k: int = 10, beam: int = SEARCH_BEAM, block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` nearest vectors found for each query (query_id, embedding), other than the query's own id.

    Queries meet the shards in blocks of about ``block`` rows.  Returns query_id,
    rank from 1, vec_id and score, the Euclidean distance in double precision; ties
    go to the smaller vec_id.  The index must hold at least k + 1 copies of a vector.
    """

    def search(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if shard.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        shard = shard.iloc[0]
        points = np.frombuffer(shard["points"], dtype=np.float32).reshape(-1, int(shard["length"]) // 4)
        edges = np.frombuffer(shard["edges"], dtype="<i4").reshape(len(points), -1)
        last = np.cumsum(shard["held"])
        rows = []
        for at in range(0, len(asked), _TOGETHER):
            some = asked.iloc[at : at + _TOGETHER]
            exact = np.stack(some["embedding"].to_list()).astype(np.float64)
            near, _ = beam_search(points, edges, int(shard["start"]), exact.astype(np.float32), max(beam, 2 * k))
            for query, vector, found in zip(some["query_id"], exact, near):
                found = found[found >= 0]
                gaps = np.sqrt(((points[found].astype(np.float64) - vector) ** 2).sum(axis=1))
                best = []
                for place in np.argsort(gaps, kind="stable"):
                    if len(best) >= k and gaps[place] > best[k - 1][0]:
                        break
                    ids = shard["ids"][last[found[place]] - shard["held"][found[place]] : last[found[place]]]
                    best = sorted(best + [(gaps[place], vec) for vec in ids if vec != query])[:k]
                rows += [(query, vec, gap) for gap, vec in best]
        return pd.DataFrame(rows, columns=columns)

    asked = queries.where(_usable("embedding") & F.col("query_id").isNotNull())
    blocks = max(1, -(-asked.count() // block))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn("length", F.size("embedding") * 4)
    shards = index.groupBy("length").agg(F.max("shard").alias("last"))
    asked = asked.join(F.broadcast(shards), "length").withColumn("shard", F.explode(F.sequence(F.lit(0), "last"))).drop("last")
    parts = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["length", "shard", "block"]
    found = parts.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, beam: int = SEARCH_BEAM, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` nearest of all ``vectors`` (vec_id, embedding) for the rows that ``is_query`` selects.

    Columns as in ``search_index``.  Null vectors, vectors of zeros and those with
    null or non-finite components take no part, nor do rows without vec_id; equal
    vectors are all found; repeated rows with one vec_id count once; other columns
    are ignored.
    """
    index = build_index(vectors.select("vec_id", "embedding"), k + 1, shard_vectors)
    queries = vectors.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding").dropDuplicates(["query_id"])
    return search_index(index, queries, k, beam)

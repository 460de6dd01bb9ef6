"""Approximate nearest neighbour search by cosine similarity, using LSH Forest (Bawa et al., 2005).

Each tree is a sorted array of 64-bit random hyperplane hashes. A query descends to its longest
matching prefix. The prefix is then shortened one bit at a time across all trees, and every row that
starts to match is compared with the query.

Rows are partitioned into shards of bounded size. Each shard builds its own forest and processes its
queries in blocks. With few shards, every query is replicated to all of them. With more, rows are
range-partitioned by a few routing trees, and the same prefix search selects each query's shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldersift.llm.arrays import run_bounds, expand_ranges
from foldersift.llm.routing import SUFFIX_MASKS, HASH_BITS, Router, miss_chance
from foldersift.llm.tasks import Batches, map_batches, add_library_to_worker_path
from foldersift.operators.joins import skew_join, union_by_name
from foldersift.sources.scratch import save_with_metrics, stage

_QUERY_BLOCK_SIZE = 128
_MIN_SHARDS = 8
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class SearchConfig:
    """Parameters of the LSH Forest search.

    The search stops once the probability of missing a row nearer than the k-th best is at most
    ``miss_chance``, so expected recall is at least ``1 - miss_chance`` for any data distribution.
    """

    k: int = 5
    trees: int = 64
    miss_chance: float = 0.05
    seed: int = 0
    routing_trees: int = 8


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    search: SearchConfig = SearchConfig(),
    shard_rows: int = 100_000,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the exact cosine similarity in
    double precision. Ranks start at 1, and ties go to the smaller id. A query never matches its own
    id, and gets all other rows if there are fewer than ``k``.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or have a null or
    non-finite component. Only vectors of equal dimension are compared. Duplicate ids count once,
    with their best score. Other columns are ignored, and either input may be empty.
    """
    row_count = vectors.count()
    n_shards = max(math.ceil(row_count / shard_rows), _MIN_SHARDS)
    rows, valid_queries = (
        df.where(_IS_VALID_VECTOR).selectExpr("bigint(vec_id) AS id", "embedding")
        for df in (vectors, queries)
    )
    if n_shards <= 2 * search.routing_trees:
        sharded_rows = rows.selectExpr("*", f"pmod(xxhash64(id), {n_shards}) AS shard")
        visits = valid_queries.selectExpr(
            "*", f"explode(sequence(0, {n_shards - 1})) AS shard"
        )
        return _top_k_per_query(
            _searched(sharded_rows, visits, n_shards, search), search.k
        )

    # Deduplicate queries by embedding. Fetch k + 1 rows, since self-matches are removed afterwards.
    add_library_to_worker_path(vectors.sparkSession)
    router = Router.of(rows, row_count, n_shards, search.routing_trees, search.seed)
    keyed_queries = valid_queries.selectExpr(
        "id AS query_id", "xxhash64(embedding) AS id", "embedding"
    )
    routed_config = replace(search, k=search.k + 1, miss_chance=search.miss_chance / 2)
    neighbours = _search_routed_shards(
        rows,
        stage(keyed_queries.drop("query_id").dropDuplicates(["id"])),
        router,
        routed_config,
    )
    candidates = skew_join(
        keyed_queries.drop("embedding"),
        neighbours.withColumnRenamed("query_id", "id"),
        "id",
    )
    return _top_k_per_query(candidates.where("vec_id != query_id"), search.k)


def _search_routed_shards(
    rows: DataFrame, queries: DataFrame, router: Router, search: SearchConfig
) -> DataFrame:
    """Search each query's closest shards, then any others that may beat its k-th best score."""
    n_tasks = router.n_shards
    sharded_rows = rows.withColumn("shard", F.explode(router.homes()))
    visits = queries.withColumn("shard", F.explode(router.descent()))
    initial_top_k = stage(
        _top_k_per_query(_searched(sharded_rows, visits, n_tasks, search), search.k)
    )

    min_scores = initial_top_k.where(F.col("rank") == search.k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    bounded_queries = queries.join(min_scores, "id", "left").fillna(-1.0, "floor")
    visits = bounded_queries.withColumn(
        "shard", F.explode(router.ascent(search.miss_chance))
    )
    visits, metrics = save_with_metrics(visits, stage, count="count(*)")
    if not metrics["count"]:
        return initial_top_k
    candidate_rows = sharded_rows.join(
        visits.select("shard").distinct(), "shard", "left_semi"
    )
    return _top_k_per_query(
        initial_top_k.drop("rank").union(
            _searched(candidate_rows, visits, n_tasks, search)
        ),
        search.k,
    )


def _searched(
    rows: DataFrame, visits: DataFrame, n_tasks: int, search: SearchConfig
) -> DataFrame:
    """Search each query's assigned ``shard``, with ``floor`` as an optional lower score bound."""
    partitioned = (
        union_by_name([rows.selectExpr("*", "false is_query", "-1D floor"), visits])
        .fillna({"is_query": True, "floor": -1.0})
        .withColumn("forest", F.expr("shard + shiftleft(bigint(size(embedding)), 31)"))
        .repartitionById(n_tasks, (F.col("shard") % n_tasks).cast("int"))
        .sortWithinPartitions("forest", "is_query", "id")
    )
    return map_batches(
        partitioned, partial(_search_forests, search=search), _RESULT_SCHEMA
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


class Forest:
    """LSH Forest index for one shard. ``compared`` counts the rows scored across all searches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, search: SearchConfig):
        self.compared = 0
        self._ids = ids
        self._vectors = vectors
        self._search = search
        self._norms = np.linalg.norm(vectors, axis=1)
        self._directions = (
            vectors.astype(np.float32) / self._norms.astype(np.float32)[:, None]
        )
        shape = search.trees, vectors.shape[1], HASH_BITS
        self._planes = np.random.default_rng(search.seed).standard_normal(
            shape, np.float32
        )
        self._strings = self._hash(vectors)
        self._rows = np.array(
            [np.argsort(tree).astype(np.int32) for tree in self._strings]
        ).ravel()
        self._strings.sort(axis=1)

    def find(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray | float = -1.0,
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query id, id, score)`` for each query's top matches.

        The search is not widened to find rows that score below the query's minimum score.
        """
        min_scores = np.broadcast_to(min_scores, len(ids))
        hashes = self._hash(queries)[:, :, None]
        starts = self._positions(hashes & ~SUFFIX_MASKS, "left")
        ends = self._positions(hashes | SUFFIX_MASKS, "right")
        for query_id, *query_args in zip(
            ids.tolist(), queries, min_scores, starts, ends, strict=True
        ):
            for neighbour_id, score in self._ascend(query_id, *query_args).items():
                yield query_id, neighbour_id, score

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        vectors_f32 = vectors.astype(np.float32)
        sign_bits = (np.packbits(vectors_f32 @ planes > 0) for planes in self._planes)
        return np.array([packed.view(">u8") for packed in sign_bits], np.uint64)

    def _positions(self, hashes: np.ndarray, side: str) -> np.ndarray:
        """Return insertion points in the concatenated trees, indexed by query, depth and tree."""
        positions = (
            np.searchsorted(*pair, side)
            for pair in zip(self._strings, hashes, strict=True)
        )
        return np.stack([*positions], axis=-1) + np.arange(len(hashes)) * len(self._ids)

    def _ascend(
        self,
        query_id: int,
        query: np.ndarray,
        floor: float,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> dict[int, float]:
        match_counts = (ends - starts).sum(axis=1).tolist() + [0]
        unseen = self._ids != query_id
        top_k: dict[int, float] = {}
        for depth in reversed(range(match_counts.index(0))):
            if match_counts[depth] > match_counts[depth + 1]:
                matches_prefix = np.zeros_like(unseen)
                matches_prefix[
                    self._rows[
                        expand_ranges(starts[depth], ends[depth] - starts[depth])
                    ]
                ] = True
                rows = np.flatnonzero(matches_prefix & unseen)
                unseen[rows] = False
                self.compared += len(rows)
                top_k = self._improved(
                    top_k, query, self._contenders(top_k, query, rows)
                )
            if len(top_k) == self._search.k:
                floor = max(floor, min(top_k.values()))
            if (
                miss_chance(floor, depth, self._search.trees)
                <= self._search.miss_chance
            ):
                break
        return top_k

    def _contenders(
        self, top_k: dict[int, float], query: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the rows that may beat the k-th best score, using a fast float32 prefilter."""
        if len(top_k) < self._search.k:
            return rows
        unit_query = (query / math.sqrt(query @ query)).astype(np.float32)
        tolerance = (len(query) + 8) * 2.0**-23
        return rows[
            self._directions.take(rows, 0) @ unit_query
            >= min(top_k.values()) - tolerance
        ]

    def _improved(
        self, top_k: dict[int, float], query: np.ndarray, rows: np.ndarray
    ) -> dict[int, float]:
        if not len(rows):
            return top_k
        dot_products = np.einsum("ij,j->i", self._vectors[rows], query)
        scores = dot_products / (self._norms[rows] * np.linalg.norm(query))
        ids = np.append(self._ids[rows], np.fromiter(top_k, np.int64))
        scores = np.append(scores, list(top_k.values()))
        new_top_k: dict[int, float] = {}
        for index in np.lexsort((ids, -scores)):
            new_top_k.setdefault(int(ids[index]), float(scores[index]))
            if len(new_top_k) == self._search.k:
                break
        return new_top_k


def _search_forests(batches: Batches, search: SearchConfig) -> Batches:
    """Build each forest from its rows, then run the queries that follow them in the input."""
    for _, blocks in groupby(_iter_vector_blocks(batches), key=itemgetter(0)):
        rows, forest = [], None
        for _, is_query, ids, vectors, min_scores in blocks:
            if not is_query:
                rows.append((ids, vectors))
                continue
            if rows:
                forest = Forest(*map(np.concatenate, zip(*rows, strict=True)), search)
                rows = []
            if matches := forest and list(forest.find(ids, vectors, min_scores)):
                yield pa.record_batch(
                    [*map(list, zip(*matches))], ["query_id", "vec_id", "score"]
                )


def _iter_vector_blocks(
    batches: Batches,
) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield small blocks of rows with the same ``forest`` and ``is_query``.

    Vectors are scaled by powers of two, which adds no rounding error.
    """
    for batch in batches:
        forest_ids = batch["forest"].to_numpy()
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        for run_start, run_end in pairwise(
            run_bounds(2 * forest_ids + is_query).tolist()
        ):
            for start in range(run_start, run_end, _QUERY_BLOCK_SIZE):
                block = batch[start : min(start + _QUERY_BLOCK_SIZE, run_end)]
                components = block["embedding"].flatten().to_numpy()
                vectors = components.astype(float).reshape(len(block), -1)
                _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
                scaled = np.ldexp(vectors, -exponents)
                ids = block["id"].to_numpy().copy()
                min_scores = block["floor"].to_numpy()
                yield forest_ids[start], is_query[start], ids, scaled, min_scores

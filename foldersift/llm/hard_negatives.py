"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are exact integer inner products. Anchors are hash-partitioned into blocks and candidates
into shards, both by id, so frequent labels and duplicate vectors cannot cause skew. Each task holds
one block in memory, streams one shard tile by tile, and keeps a top-k heap for each score window
of each anchor. The heaps are then merged across shards. This search runs twice: once for the
positives, and once for the negatives below each positive.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldersift.llm import strassen
from foldersift.llm.arrays import Ragged, run_bounds, expand_ranges
from foldersift.llm.tasks import Batches, map_batches
from foldersift.sources.scratch import save_with_metrics, stage

_TILE_ANCHORS = 256
_TILE_CANDIDATES = 1024
_TILE_COMPONENTS = 1 << 21
_MAX_TASKS = 1 << 15

_CANDIDATE_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
)


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    A negative must score from ``low_percent`` to ``high_percent`` of its positive, inclusive.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    config: MiningConfig = MiningConfig(),
    block_components: int = 4 << 20,
    shard_rows: int = 250_000,
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both inputs have ``vec_id``, ``embedding`` and an integer ``label``. Each component ``x`` is
    quantised to ``floor(scale * x)``. An anchor's positives are the top-scoring rows with the same
    label, excluding itself. Each positive's negatives are the top-scoring rows with other labels
    in its score window, ranked from 1. Ties go to the smaller id. ``block_components`` and
    ``shard_rows`` control task size and do not affect the result.

    Rows are dropped if they have a null id, label or vector, a null or non-finite component, or a
    squared norm that overflows 64 bits. Shorter or empty vectors are zero-padded. Rows are
    deduplicated by id, keeping the lowest label and vector. Other columns are ignored, and either
    input may be empty.
    """
    if min(config.positives, config.negatives) < 1:
        raise ValueError("At least one positive and one negative must be asked for")
    quantised, metrics = save_with_metrics(
        _quantise_vectors(vectors, anchors, config.scale),
        stage,
        candidates="count_if(NOT is_anchor)",
        components="coalesce(sum(IF(is_anchor, size(vector) + 64L, 0)), 0)",
    )
    n_blocks = max(math.ceil(metrics["components"] / block_components), 1)
    cores = quantised.sparkSession.sparkContext.defaultParallelism
    n_shards = math.ceil(max(metrics["candidates"] / shard_rows, cores / n_blocks))
    search = partial(
        _top_candidates_per_window, quantised.where("NOT is_anchor"), n_blocks, n_shards
    )

    full_range = _window_struct_sql("0L", "0L", f"{-(2**63)}L", f"{2**63 - 1}L")
    unbounded = quantised.where("is_anchor").selectExpr(
        "*", f"array({full_range}) AS windows"
    )
    positives = search(unbounded, config.positives, same_label=True)

    percent_sql = "CAST(score AS decimal(19)) * {} / 100".format
    low = f"ceil({percent_sql(config.low_percent)})"
    high = f"floor({percent_sql(config.high_percent)})"
    windows = positives.groupBy("anchor_id").agg(
        F.expr(
            f"collect_list({_window_struct_sql('vec_id', 'score', low, high)}) AS windows"
        )
    )
    bounded = quantised.where("is_anchor").join(
        windows.toDF("vec_id", "windows"), "vec_id"
    )
    return search(bounded, config.negatives, same_label=False).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class TopKHeaps:
    """Heaps that each keep the top ``size`` entries, by descending score and then ascending id.

    Insertion order and batching do not matter, so heaps can be merged by offering the entries of
    one to another. ``floors`` holds the minimum score that each heap still accepts.
    """

    def __init__(self, min_scores: np.ndarray, size: int):
        self.floors = min_scores.copy()
        self._size = size
        self._last_ids = np.full(len(min_scores), np.iinfo(np.int64).max)
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in min_scores]

    def offer(
        self, heap_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        cutoffs = self.floors[heap_indices]
        eligible = (scores > cutoffs) | (scores == cutoffs) & (
            ids <= self._last_ids[heap_indices]
        )
        candidates = np.stack(
            [ids[eligible], -scores[eligible], heap_indices[eligible]]
        )
        candidates = candidates[:, np.lexsort(candidates)]
        bounds = run_bounds(candidates[2])
        top_indices = expand_ranges(
            bounds[:-1], np.minimum(np.diff(bounds), self._size)
        )
        for vec_id, negated_score, i in candidates[:, top_indices].T.tolist():
            heap = self._heaps[i]
            push = heapq.heappush if len(heap) < self._size else heapq.heappushpop
            push(heap, (-negated_score, -vec_id))
            if len(heap) == self._size:
                self.floors[i], self._last_ids[i] = heap[0][0], -heap[0][1]

    def entries(self) -> np.ndarray:
        """Return all entries as an array with three rows: heap index, score and id."""
        entries = [
            (i, score, -key)
            for i, heap in enumerate(self._heaps)
            for score, key in heap
        ]
        return np.array(entries, np.int64).reshape(-1, 3).T


class _Tile(NamedTuple):
    """Consecutive rows, sorted by label. ``start`` is the offset of the first row in its batch."""

    start: int
    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray


class _AnchorBlock:
    """The anchors of one task, with a top-k heap for each of their score windows."""

    def __init__(self, anchors: pa.RecordBatch, size: int, same_label: bool):
        self._ids = anchors["vec_id"]
        self._same_label = same_label
        self._tiles = list(_tiles(anchors, _TILE_ANCHORS))
        self._windows = anchors["windows"].flatten()
        self._highs = Ragged.from_lists(anchors["windows"], "high")
        self._heaps = TopKHeaps(self._windows.field("low").to_numpy(), size)

    def meet(self, candidates: _Tile) -> None:
        columns = np.ascontiguousarray(candidates.matrix.T)
        for anchors in self._tiles:
            if not self._same_label or np.isin(anchors.labels, candidates.labels).any():
                n_dims = min(anchors.matrix.shape[1], len(columns))
                scores = strassen.multiply(anchors.matrix[:, :n_dims], columns[:n_dims])
                self._offer(anchors, candidates, scores)

    def found(self) -> pa.RecordBatch:
        windows, scores, ids = self._heaps.entries()
        columns = {"anchor_id": self._ids.take(self._highs.rows_at(windows))}
        for name in ("positive_id", "positive_score"):
            columns[name] = self._windows.field(name).take(windows)
        return pa.record_batch(columns | {"vec_id": ids, "score": scores})

    def _offer(self, anchors: _Tile, candidates: _Tile, scores: np.ndarray) -> None:
        bounds = self._highs.bounds[
            anchors.start : anchors.start + len(anchors.ids) + 1
        ]
        min_scores = np.minimum.reduceat(self._heaps.floors[: bounds[-1]], bounds[:-1])
        max_scores = np.maximum.reduceat(self._highs.values[: bounds[-1]], bounds[:-1])
        in_range = np.flatnonzero(
            (scores >= min_scores[:, None]) & (scores <= max_scores[:, None])
        )
        rows, columns = np.divmod(in_range, scores.shape[1])
        eligible = (
            anchors.labels[rows] == candidates.labels[columns]
        ) == self._same_label
        eligible &= anchors.ids[rows] != candidates.ids[columns]
        rows, columns = rows[eligible], columns[eligible]

        counts = np.diff(bounds)[rows]
        windows = expand_ranges(bounds[rows], counts)
        pair_scores = scores[rows, columns].repeat(counts)
        ids = candidates.ids[columns].repeat(counts)
        in_window = pair_scores <= self._highs.values[windows]
        self._heaps.offer(windows[in_window], pair_scores[in_window], ids[in_window])


def _quantise_vectors(vectors: DataFrame, anchors: DataFrame, scale: int) -> DataFrame:
    """Return ``(is_anchor, vec_id, label, vector)``, quantised to integers and deduplicated.

    Invalid rows are dropped, as are vectors large enough to overflow an inner product.
    """
    columns = "bigint(vec_id) AS vec_id", "bigint(label) AS label", "embedding"
    combined = vectors.selectExpr("false AS is_anchor", *columns).union(
        anchors.selectExpr("true", *columns)
    )
    squared_norm = f"aggregate(embedding, 0D, (sum, x) -> sum + pow(abs({scale} * double(x)) + 1, 2))"
    vector = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return (
        combined.where(
            f"vec_id IS NOT NULL AND label IS NOT NULL AND {squared_norm} < pow(2, 63)"
        )
        .groupBy("is_anchor", "vec_id")
        .agg(F.min(F.struct("label", "embedding")).alias("row"))
        .select("is_anchor", "vec_id", "row.*")
        .selectExpr("is_anchor", "vec_id", "label", vector)
    )


def _window_struct_sql(
    positive_id: str, positive_score: str, low: str, high: str
) -> str:
    return f"""struct({positive_id} AS positive_id, {positive_score} AS positive_score,
        bigint({low}) AS low, bigint({high}) AS high)"""


def _top_candidates_per_window(
    candidates: DataFrame,
    n_blocks: int,
    n_shards: int,
    anchors: DataFrame,
    size: int,
    same_label: bool,
) -> DataFrame:
    """Return the top ``size`` candidates in each of the anchors' ``windows``, with a ``rank``."""

    def assign_cells(
        df: DataFrame, hash_col: str, n_buckets: int, copy_col: str, n_copies: int
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {n_buckets}) AS {hash_col}",
            f"explode(sequence(0L, {n_copies - 1})) AS {copy_col}",
        )

    n_tasks = min(n_blocks * n_shards, _MAX_TASKS)
    partitioned = (
        assign_cells(anchors, "block", n_blocks, "shard", n_shards)
        .unionByName(
            assign_cells(candidates, "shard", n_shards, "block", n_blocks), True
        )
        .selectExpr("* EXCEPT (block, shard)", f"block * {n_shards} + shard AS cell")
        .repartitionById(n_tasks, (F.col("cell") % n_tasks).cast("int"))
        .sortWithinPartitions("cell", F.desc("is_anchor"), "label")
    )
    matches = map_batches(
        partitioned,
        partial(_search_cells, size=size, same_label=same_label),
        _CANDIDATE_SCHEMA,
    )
    rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
        F.desc("score"), "vec_id"
    )
    return matches.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= size
    )


def _search_cells(batches: Batches, size: int, same_label: bool) -> Batches:
    """Buffer each cell's anchors, then score its candidates against them one tile at a time."""
    for _, runs in groupby(_split_by_cell_and_role(batches), itemgetter(0)):
        anchors, block = [], None
        for _, is_anchor, batch in runs:
            if is_anchor:
                anchors.append(batch)
            elif anchors:
                block = block or _AnchorBlock(
                    pa.concat_batches(anchors), size, same_label
                )
                for tile in _tiles(batch, _TILE_CANDIDATES):
                    block.meet(tile)
        if block:
            yield block.found()


def _split_by_cell_and_role(
    batches: Batches,
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    for batch in batches:
        cells = batch["cell"].to_numpy()
        roles = batch["is_anchor"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(run_bounds(2 * cells + roles).tolist()):
            yield cells[start], roles[start], batch[start:end]


def _tiles(batch: pa.RecordBatch, max_rows: int) -> Iterator[_Tile]:
    """Yield zero-padded tiles of up to ``max_rows`` rows, or fewer when the vectors are long."""
    ids = batch["vec_id"].to_numpy()
    labels = batch["label"].to_numpy()
    vectors = Ragged.from_lists(batch["vector"])
    sizes, start = vectors.sizes, 0
    while start < len(batch):
        max_dims = sizes[start : start + max_rows].max()
        end = min(
            start + min(_TILE_COMPONENTS // (max_dims + 1) + 1, max_rows), len(batch)
        )
        mask = np.arange(sizes[start:end].max()) < sizes[start:end, None]
        matrix = np.zeros(mask.shape, np.int64)
        matrix[mask] = vectors.values[vectors.bounds[start] : vectors.bounds[end]]
        yield _Tile(start, ids[start:end], labels[start:end], matrix)
        start = end

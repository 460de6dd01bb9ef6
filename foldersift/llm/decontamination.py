"""Detect benchmark items in documents, even when their passages have been reordered.

Documents are joined to items on seeds (hashes of word n-grams). Tiles can only occur where seeds
match, so a pair is tiled only if its shared seeds cover enough of the item, and only over the
matching spans of the document. A typical benchmark is broadcast, so the corpus is scanned once
without a shuffle. Larger benchmarks stay distributed and use a shuffle join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldersift.llm import arrays
from foldersift.llm.arrays import Ragged
from foldersift.llm.seeds import (
    COMMON_SEED_THRESHOLD,
    seed_starts,
    find_candidate_pairs,
    words_of,
)
from foldersift.llm.tasks import Batches, map_batches, add_library_to_worker_path
from foldersift.llm.tiling import Tile, tile
from foldersift.operators.joins import skew_join
from foldersift.operators.ordered import running
from foldersift.sources.scratch import save_with_metrics, stage

_TILES_DDL = "array<struct<item_start: int, doc_start: int, length: int>>"
_LEAKS_DDL = f"array<struct<item_id: long, coverage: double, tiles: {_TILES_DDL}>>"
_TILE_TYPE = pa.struct([(name, pa.int32()) for name in Tile._fields])
_LEAK_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        ("coverage", pa.float64()),
        ("tiles", pa.list_(_TILE_TYPE)),
    ]
)

_VALID_TEXT_SQL = "make_valid_utf8(coalesce(string(text), ''))"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    min_coverage: float = 0.5,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Add a ``leaks`` column listing benchmark items with tile coverage of at least ``min_coverage``.

    Each leak contains the ``item_id``, the fraction of the item's words covered, and the tiles as
    word offsets. A tile spans at least ``min_match`` words; case and punctuation are ignored.
    ``benchmark`` must have ``item_id`` and ``text`` columns. A process holds at most one benchmark
    shard (``shard_bytes`` plus one item). ``shard_bytes`` affects the query plan but never the result.

    Null and empty texts have no leaks, and items shorter than one tile never match. Very long texts
    are hashed in slices but searched in full. Rows are processed independently, so duplicate rows
    and null ids are preserved; benchmark items are deduplicated. An existing ``leaks`` column is
    overwritten and all other columns are preserved. Either input may be empty.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    add_library_to_worker_path(docs.sparkSession)
    items, n_shards = _shard_benchmark(benchmark, shard_bytes)
    if n_shards == 1:
        index = _SeedIndex.of(items.toArrow(), min_match, min_coverage)
        leaks = _scan_for_leaks(docs.sparkSession.sparkContext.broadcast(index))
        return docs.withColumn("leaks", F.sort_array(leaks))

    keyed_docs = docs.selectExpr(
        f"sha2({_VALID_TEXT_SQL}, 256) AS digest",
        f"{_VALID_TEXT_SQL} AS text",
        "struct(*) AS row",
    )
    leaks_by_digest = _find_leaks_by_join(
        keyed_docs.drop("row"), items, min_match, min_coverage
    )
    row = F.col("row").withField(
        "leaks", F.expr("sort_array(coalesce(leaks, array()))")
    )
    return (
        skew_join(keyed_docs, leaks_by_digest, "digest", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class _SeedIndex:
    """Inverted index from each seed to its offsets (``places``) in the items' concatenated words.

    As in the shuffle join, an item's common seeds are pruned from the postings while their
    cumulative coverage stays below ``share``. ``granted`` counts the words they cover, which are
    assumed to match during candidate selection. ``item_seeds`` holds every seed of each item.
    """

    item_ids: list[int | None]
    words: Ragged
    width: int
    share: float
    seeds: pd.Index
    item_seeds: Ragged
    places: Ragged
    granted: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, width: int, min_coverage: float) -> "_SeedIndex":
        words = words_of(items["text"])
        starts = seed_starts(words, width)
        seed_ids, seeds = pd.factorize(
            arrays.window_hashes(words.values, width)[starts.values]
        )
        is_pruned = np.bincount(seed_ids)[seed_ids] > COMMON_SEED_THRESHOLD
        common_starts = starts.where(is_pruned)
        newly_covered = np.minimum(np.diff(common_starts.values, prepend=-width), width)
        prefix_sums = arrays.sizes_to_bounds(newly_covered)
        covered = prefix_sums[1:] - prefix_sums[common_starts.bounds[:-1]].repeat(
            common_starts.sizes
        )
        below_threshold = (
            covered / words.sizes.repeat(common_starts.sizes) < min_coverage
        )
        is_pruned[np.flatnonzero(is_pruned)] = below_threshold

        indexed_ids = seed_ids[~is_pruned]
        counts = np.bincount(indexed_ids, minlength=len(seeds))
        postings = Ragged(
            starts.values[~is_pruned][np.argsort(indexed_ids)],
            arrays.sizes_to_bounds(counts),
        )
        lookups = pd.Index(seeds), Ragged(seed_ids, starts.bounds), postings
        pruned_word_counts = common_starts.sums(newly_covered * below_threshold)
        return cls(
            items["item_id"].to_pylist(),
            words,
            width,
            min_coverage,
            *lookups,
            pruned_word_counts,
        )

    def leaks(self, docs: Ragged) -> Iterator[tuple[int, tuple]]:
        """Yield ``(row index, leak)`` for every leak in a batch of documents."""
        seed_ids = self.seeds.get_indexer(arrays.window_hashes(docs.values, self.width))
        starts = np.flatnonzero(seed_ids >= 0)
        starts = starts[docs.rows_at(starts) == docs.rows_at(starts + self.width - 1)]
        rows = docs.rows_at(starts)
        for run_start, run_end in pairwise(arrays.run_bounds(rows)):
            row = rows[run_start]
            hits = starts[run_start:run_end]
            for item in self._seeded_items(np.unique(seed_ids[hits])):
                item_hits = (
                    hits[np.isin(seed_ids[hits], self.item_seeds[item])]
                    - docs.bounds[row]
                )
                tiles = self._tiles(item, docs[row], item_hits)
                coverage = sum(match.length for match in tiles) / len(self.words[item])
                if coverage >= self.share:
                    yield row, (self.item_ids[item], coverage, tiles)

    def _seeded_items(self, seed_ids: np.ndarray) -> np.ndarray:
        """Return the candidate items that could reach the coverage threshold given ``seed_ids``."""
        counts = self.places.bounds[seed_ids + 1] - self.places.bounds[seed_ids]
        offsets = np.sort(
            self.places.values[
                arrays.expand_ranges(self.places.bounds[seed_ids], counts)
            ]
        )
        items = self.words.rows_at(offsets)
        offsets_by_item = Ragged(offsets, arrays.run_bounds(items))
        items = items[offsets_by_item.bounds[:-1]]
        covered = offsets_by_item.sums(
            np.minimum(np.diff(offsets, prepend=-self.width), self.width)
        )
        sizes = self.words.bounds[items + 1] - self.words.bounds[items]
        return items[(covered + self.granted[items]) / sizes >= self.share]

    def _tiles(self, item: int, doc: np.ndarray, hits: np.ndarray) -> list[Tile]:
        """Tile only the spans with seed hits, separated by a sentinel token that no item contains."""
        hit_positions = hits[:, None] + np.arange(self.width)
        positions = np.union1d(hit_positions, hits + self.width)
        tokens = np.where(
            np.isin(positions, hit_positions), doc.take(positions, mode="clip"), 0
        )
        tiles = tile(self.words[item].tolist(), tokens.tolist(), self.width)
        return sorted(
            match._replace(doc_start=int(positions[match.doc_start])) for match in tiles
        )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return the deduplicated items with a ``shard`` column, and the number of shards.

    ``item_key`` is the cumulative text size in bytes, up to and including the item.
    """
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", f"{_VALID_TEXT_SQL} AS text"
    )
    size = F.octet_length("text")
    keyed_items = running(
        items.where(size > 0).distinct(), [], ["item_id", "text"], {"item_key": size}
    )
    items, metrics = save_with_metrics(
        keyed_items.withColumn(
            "shard", F.floor((F.col("item_key") - size) / shard_bytes)
        ),
        shards="coalesce(max(shard), 0) + 1",
    )
    return items, metrics["shards"]


def _find_leaks_by_join(
    docs: DataFrame, items: DataFrame, width: int, min_coverage: float
) -> DataFrame:
    """Return ``(digest, leaks)``, matching each distinct text to its candidates shard by shard."""
    deduplicated = docs.dropDuplicates(["digest"])
    texts = stage(deduplicated.withColumn("text_key", F.monotonically_increasing_id()))
    candidate_items = (
        skew_join(
            find_candidate_pairs(texts, items, width, min_coverage), items, "item_key"
        )
        .groupBy("text_key", "shard")
        .agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    )
    candidates = skew_join(candidate_items, texts, "text_key").select(
        "digest", "text", "items"
    )
    tile_batches = partial(_tile_candidates, width=width, min_coverage=min_coverage)
    tiled = map_batches(candidates, tile_batches, f"digest string, leaks {_LEAKS_DDL}")
    return tiled.groupBy("digest").agg(
        F.flatten(F.collect_list("leaks")).alias("leaks")
    )


def _tile_candidates(batches: Batches, width: int, min_coverage: float) -> Batches:
    for chunk in arrays.iter_chunks(batches):
        leaks_by_row = []
        for row, items in enumerate(chunk["items"]):
            index = _SeedIndex.of(
                pa.Table.from_struct_array(items.values), width, min_coverage
            )
            words = words_of(chunk["text"].slice(row, 1))
            leaks_by_row.append([leak for _, leak in index.leaks(words)])
        leaks = pa.array(leaks_by_row, pa.list_(_LEAK_TYPE))
        yield pa.record_batch({"digest": chunk["digest"], "leaks": leaks})


def _scan_for_leaks(index: Broadcast) -> Column:
    @F.arrow_udf(_LEAKS_DDL)
    def detect_leaks(texts: pa.Array) -> pa.Array:
        results = []
        for chunk in arrays.iter_chunks([pa.record_batch({"text": texts})]):
            leaks_by_row = [[] for _ in range(len(chunk))]
            for row, leak in index.value.leaks(words_of(chunk["text"])):
                leaks_by_row[row].append(leak)
            results += leaks_by_row
        return pa.array(results, pa.list_(_LEAK_TYPE))

    return detect_leaks(F.expr(_VALID_TEXT_SQL))

"""Pack documents into fixed-capacity training sequences, with few splits and little padding.

At most two pieces longer than a third of the capacity fit in a sequence, so these are paired by
greedy matching. The smaller pieces are then placed by best-fit decreasing bin packing.

Pieces of equal length are interchangeable, so the whole corpus is planned at once from its length
histogram, whose size depends only on the capacity. Each piece is then assigned a position by its
rank.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.llm.arrays import Ragged, sizes_to_bounds, iter_chunks, expand_ranges
from foldersift.llm.tasks import Batches, map_batches, select_texts
from foldersift.llm.token_ids import encoder
from foldersift.operators.ordered import number_rows
from foldersift.sources.scratch import stage

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class PlacementRun(NamedTuple):
    """Placement of ``count`` equal-length pieces, ``each`` per sequence from ``first_sequence``."""

    length: int
    count: int
    each: int
    first_sequence: int
    first_offset: int


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces.

    Returns ``(doc_id, piece, start, length, ids)``. Only documents longer than ``capacity`` are
    split, and only their first piece can be short. ``ids`` holds little-endian unsigned 32-bit
    integers. ``tokenizer_file`` must be readable on every executor.

    Null or empty text yields only the end id, and very long text is encoded in slices. Every row is
    tokenized, including duplicates and rows with a null id. Other columns are ignored, and empty
    input gives an empty result.
    """
    tokenize = partial(
        _tokenize_batches,
        tokenizer_file=tokenizer_file,
        capacity=capacity,
        end_id=end_id,
    )
    return map_batches(select_texts(docs), tokenize, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Pieces of equal ``length`` are placed in ``doc_id`` and ``piece`` order, and duplicate rows are
    placed separately. Existing columns with the output names are replaced; all others are kept.
    """
    spark = pieces.sparkSession
    staged = stage(
        pieces.selectExpr("struct(*) AS row", "monotonically_increasing_id() AS row_id")
    )
    piece_lengths = staged.select("row_id", "row.length", "row.doc_id", "row.piece")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    # Collects at most one row per length up to the capacity, plus one for all invalid lengths.
    histogram = dict(piece_lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have from 1 to {capacity} tokens"
        )

    runs = sorted(plan_packing(histogram, capacity), key=lambda run: run.length)
    columns = dict(
        zip(
            PlacementRun._fields, np.array(runs, np.int64).reshape(-1, 5).T, strict=True
        )
    )
    # There is at most one run per length and group of identically packed sequences, so this
    # broadcast table is bounded by a small multiple of the capacity squared.
    runs_df = spark.createDataFrame(
        pa.table(columns | {"begin": sizes_to_bounds(columns["count"])[:-1]})
    )
    placements = (
        number_rows(
            piece_lengths, ["length", "doc_id", "piece", "row_id"], "rank", start=0
        )
        .join(F.broadcast(runs_df), "length")
        .where("rank >= begin AND rank < begin + count")
        .selectExpr(
            "row_id",
            "first_sequence + (rank - begin) DIV each AS sequence_id",
            "first_offset + (rank - begin) % each * length AS offset",
        )
    )
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    row = row.withField("offset", F.col("offset"))
    return staged.join(placements, "row_id").select(row.alias("row")).select("row.*")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one ``(sequence_id, ids, doc_ids, offsets)`` row per sequence."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (before, ids) -> concat(before, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Plan the placement of all pieces from a histogram of their lengths."""
    bins = _SequenceBins(capacity)
    large_counts = Counter(
        {length: n for length, n in histogram.items() if 3 * length > capacity}
    )
    while large_counts := +large_counts:
        longest = max(large_counts)
        remaining = large_counts - Counter([longest])
        paired_length = max(
            (length for length in remaining if longest + length <= capacity), default=0
        )
        pair = Counter([longest, paired_length] if paired_length else [longest])
        count = min(
            large_counts[length] // per_sequence
            for length, per_sequence in pair.items()
        )
        bins.open(count, pair)
        large_counts.subtract(
            {length: count * per_sequence for length, per_sequence in pair.items()}
        )
    for length in sorted(histogram, reverse=True):
        if 3 * length <= capacity:
            bins.fit(length, histogram[length])
    return bins.runs


class _SequenceBins:
    """Bin packing state: id ranges of identically packed sequences, indexed by free space."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.runs: list[PlacementRun] = []
        self._by_gap: dict[int, list[range]] = defaultdict(list)
        self._opened = 0

    def open(self, count: int, length_counts: Mapping[int, int]) -> None:
        self._put(
            range(self._opened, self._opened + count), self.capacity, length_counts
        )
        self._opened += count

    def fit(self, length: int, count: int) -> None:
        """Place pieces by best fit, in bulk: a sequence stays the best fit until no more fit."""
        for free_space in range(length, self.capacity + 1):
            max_per_sequence = free_space // length
            if free_space == self.capacity:
                self.open(-(-count // max_per_sequence), {})
            while count and self._by_gap[free_space]:
                sequence_ids = self._by_gap[free_space].pop()
                per_sequence = min(max_per_sequence, count)
                filled_ids = sequence_ids[: count // per_sequence]
                self._put(sequence_ids[len(filled_ids) :], free_space, {})
                self._put(filled_ids, free_space, {length: per_sequence})
                count -= len(filled_ids) * per_sequence

    def _put(
        self, sequence_ids: range, free_space: int, length_counts: Mapping[int, int]
    ) -> None:
        if not sequence_ids:
            return
        for length, per_sequence in length_counts.items():
            self.runs.append(
                PlacementRun(
                    length,
                    len(sequence_ids) * per_sequence,
                    per_sequence,
                    sequence_ids.start,
                    self.capacity - free_space,
                )
            )
            free_space -= length * per_sequence
        self._by_gap[free_space].append(sequence_ids)


def _tokenize_batches(
    batches: Batches, tokenizer_file: str, capacity: int, end_id: int
) -> Batches:
    for chunk in iter_chunks(batches):
        tokens = encoder(tokenizer_file).encode(chunk["text"])
        token_ids = np.insert(tokens.values, tokens.bounds[1:], end_id)
        piece_counts = tokens.sizes // capacity + 1
        doc_indices = np.repeat(np.arange(len(tokens)), piece_counts)
        piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = tokens.sizes[doc_indices] % capacity + 1 + piece_indices * capacity
        starts = np.maximum(ends - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": Ragged(token_ids, sizes_to_bounds(ends - starts)).to_binary(),
            }
        )
    encoder(tokenizer_file).forget_words()

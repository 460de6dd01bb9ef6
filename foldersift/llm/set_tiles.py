"""Verify candidates of high-frequency signatures in tiles, without materializing pairs as rows.

Sets are partitioned into tiles of bounded size, with similar sets co-located. Each set is
replicated once to every tile that contains one of its candidates. A bitmap filter then prunes
most pairs, and the rest are verified exactly.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.llm.arrays import Ragged, sizes_to_bounds, expand_ranges
from foldersift.operators.joins import skew_join
from foldersift.sources.scratch import stage

TILE_TOKENS = 1 << 19

# Fixed overhead per set, in tokens, so that the number of sets in a tile is also bounded.
_SET_WEIGHT = 64


def find_links_by_tile(
    postings: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    spanning_only: bool,
    tile_tokens: int,
) -> DataFrame:
    """Return ``(src, dst, similarity)`` links between similar nodes that share a signature.

    ``postings`` has ``signature``, ``node``, its ``component`` and a flag for whether that is the
    signature's ``major`` component. ``sets`` has ``node``, ``size`` and the ``shared`` tokens.

    Pairs within a component are skipped, and similar nodes with no common signature may also be
    linked. With ``spanning_only``, only enough links to connect the components are searched for.
    """
    members = sets.join(postings.select("node", "component").distinct(), "node")
    members = stage(members.withColumn("lowest", F.array_min("shared")))
    total_weight = F.sum(F.size("shared") + _SET_WEIGHT)
    tile_counts = members.groupBy("lowest").agg(
        F.ceil(total_weight / tile_tokens).alias("n_tiles")
    )
    tiled_sets = skew_join(members, tile_counts, "lowest").selectExpr(
        "node",
        "component",
        "size",
        "shared",
        "xxhash64(lowest, pmod(hash(node), n_tiles)) AS tile",
    )
    tiled_postings = stage(
        skew_join(postings, tiled_sets.select("node", "tile"), "node")
    )
    host_tiles = tiled_postings.groupBy("signature", F.col("tile").alias("host")).agg(
        F.expr("any(NOT major) AS has_minor")
    )
    probes = skew_join(tiled_postings, host_tiles, "signature").where(
        "has_minor OR NOT major"
    )
    cells = skew_join(
        probes.select("node", "host").distinct(), tiled_sets, "node"
    ).selectExpr("*", "least(tile, host) AS first", "greatest(tile, host) AS second")

    def verify_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("tile")
        links = [
            np.empty((0, 3), np.int64),
            *_find_cell_links(cell, threshold, spanning_only),
        ]
        src_rows, dst_rows, overlaps = np.concatenate(links).T
        nodes = cell["node"].to_numpy()
        sizes = cell["size"].to_numpy()
        similarity = overlaps / (sizes[src_rows] + sizes[dst_rows] - overlaps)
        return pa.table(
            {"src": nodes[src_rows], "dst": nodes[dst_rows], "similarity": similarity}
        )

    n_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = cells.repartition(n_partitions, "first", "second").groupBy(
        "first", "second"
    )
    return grouped.applyInArrow(verify_cell, "src long, dst long, similarity double")


def _find_cell_links(
    cell: pa.Table, threshold: Fraction, spanning_only: bool
) -> Iterator[np.ndarray]:
    """Yield ``(src_row, dst_row, overlap)`` links for a cell: a tile pair or a self-joined tile."""
    sets = Ragged.from_lists(cell["shared"].combine_chunks())
    codes, tokens = pd.factorize(sets.values)
    tiles = cell["tile"].to_numpy()
    sizes = cell["size"].to_numpy()
    counts = sets.sizes
    labels = cell["component"].to_numpy().copy()
    bitmaps = _build_bitmaps(Ragged(codes, sets.bounds))
    in_probe_set = np.zeros(len(tokens), bool)

    def meets_threshold(
        overlaps: np.ndarray, probe: int, candidates: np.ndarray | slice
    ) -> np.ndarray:
        numerator, denominator = threshold.as_integer_ratio()
        return (
            overlaps * (numerator + denominator)
            >= (sizes[probe] + sizes[candidates]) * numerator
        )

    second_start = np.searchsorted(tiles, cell["second"][0].as_py())
    for probe in np.flatnonzero(tiles == cell["first"][0].as_py()):
        rest = slice(max(probe + 1, second_start), None)
        # Each differing bit implies a token that is in only one of the two sets.
        hamming = np.bitwise_count(bitmaps[:, rest] ^ bitmaps[:, [probe]]).sum(
            0, np.int32
        )
        passes_filter = meets_threshold(
            (counts[probe] + counts[rest] - hamming) // 2, probe, rest
        )
        candidates = rest.start + np.flatnonzero(
            passes_filter & (labels[rest] != labels[probe])
        )
        if not len(candidates):
            continue
        probe_codes = codes[sets.bounds[probe] : sets.bounds[probe + 1]]
        in_probe_set[probe_codes] = True
        hits = in_probe_set[
            codes[expand_ranges(sets.bounds[candidates], counts[candidates])]
        ]
        in_probe_set[probe_codes] = False
        overlaps = Ragged(hits, sizes_to_bounds(counts[candidates])).sums(hits)
        matches = np.flatnonzero(meets_threshold(overlaps, probe, candidates))
        if spanning_only:
            merged_labels, first_indices = np.unique(
                labels[candidates[matches]], return_index=True
            )
            labels[np.isin(labels, merged_labels)], matches = (
                labels[probe],
                matches[first_indices],
            )
        yield np.column_stack(
            [np.full(len(matches), probe), candidates[matches], overlaps[matches]]
        )


def _build_bitmaps(sets: Ragged) -> np.ndarray:
    """Build an XOR bitmap per set: a column of 64-bit words in which each token flips one bit."""
    n_words = len(sets.values) // (32 * len(sets)) + 1
    bitmaps = np.zeros((n_words, len(sets)), np.uint64)
    for row in range(len(sets)):
        parity = np.bincount(sets[row] % (64 * n_words), minlength=64 * n_words) & 1
        bitmaps[:, row] = np.packbits(parity).view(np.uint64)
    return bitmaps

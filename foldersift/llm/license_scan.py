"""Detect license notices with an exact set containment join between text blocks and templates.

Tokens are word bigrams, so matching is sensitive to word order but ignores line breaks and comment
markers. Tokens are sorted by ascending frequency across the corpus blocks that enter the join.
A block that meets the containment threshold must contain one of the template's first few tokens
(prefix filter), have enough tokens (length filter), and have enough tokens remaining from that
position on (positional filter; Xiao et al., 2008). Only these candidate pairs are verified. The
texts are read once and never shuffled.

Templates of similar length are grouped into size classes, each with its own blocks and tokens. This
lets a full license fit in one block while still requiring the words of a short statement to appear
close together.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.llm import arrays
from foldersift.llm.arrays import Ragged
from foldersift.llm.license_texts import NAMES, NOTICES
from foldersift.llm.tasks import Batches, map_batches, select_texts
from foldersift.sources.scratch import stage

LabelledTexts = Sequence[tuple[str, str]]

# Cap the total template size, since the templates are shipped to every task.
MAX_TEMPLATE_CHARS = 16 << 20

_WORD_CHARACTERS = string.ascii_letters + string.digits
_SYMBOL_FOLDING = arrays.build_fold_table(
    "".join(c for c in map(chr, range(128)) if c not in _WORD_CHARACTERS)
)

_SCAN_SCHEMA = """doc_id long, n_words long, mentions array<struct<word: long, label: string>>,
    blocks array<struct<start: long, end: long, tokens: array<int>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = NOTICES,
    names: LabelledTexts = NAMES,
    threshold: float = 0.8,
    stride: int = 64,
) -> DataFrame:
    """Scan for licenses and return ``(doc_id, n_words, mentions, matches)`` for each input row.

    Text is split on non-alphanumeric ASCII characters, A-Z is lowercased, and words are compared by
    64-bit hash. Positions are zero-based word offsets. ``mentions`` lists the ``word`` offset and
    ``label`` of each occurrence of one of the ``names``. ``matches`` lists the ``start``, ``end``,
    ``template`` index, ``label`` and ``containment`` of each block that contains at least a
    ``threshold`` fraction of a template's tokens.

    For each template, ``stride`` is doubled until it is at least the template's word count. Blocks
    start at every stride and span two strides, so a notice always fits entirely within some block,
    regardless of its position or the text length. Null or empty texts have no words, mentions or
    matches. Duplicate rows and rows with a null ID each produce a result. Other columns are
    ignored, and empty input is supported.
    """
    if not 0 < threshold <= 1 or stride < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and stride at least 1"
        )
    license_index = _Wordings.of(templates, names, threshold, stride)
    scanned = map_batches(
        select_texts(docs), partial(_scan_batches, known=license_index), _SCAN_SCHEMA
    )
    scanned = stage(scanned.withColumn("row_id", F.monotonically_increasing_id()))
    blocks = scanned.selectExpr("row_id", "inline(blocks)")

    # Safe to collect: there is at most one row per template token.
    token_counts = (
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .toArrow()
    )
    frequencies = np.zeros(license_index.templates.values.max() + 1, np.int64)
    frequencies[token_counts["token"].to_numpy()] = token_counts["count"].to_numpy()
    ranks = np.argsort(np.argsort(frequencies, kind="stable")).astype(np.int32)

    template_table = pa.table(
        {
            "template": np.arange(len(templates), dtype=np.int32),
            "label": [label for label, _ in templates],
            "wanted": _to_rank_lists(license_index.templates, ranks),
            "needed": license_index.needed,
        }
    )

    @F.arrow_udf("array<int>")
    def rank_by_frequency(tokens: pa.Array) -> pa.Array:
        return _to_rank_lists(Ragged.from_lists(tokens), ranks)

    ranked_blocks = blocks.withColumn(
        "held", rank_by_frequency.asNondeterministic()("tokens")
    )
    match = F.struct("start", "end", "template", "label", "containment")
    matches = (
        containment_join(
            ranked_blocks, docs.sparkSession.createDataFrame(template_table)
        )
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )
    return scanned.join(matches, "row_id", "left").selectExpr(
        "doc_id", "n_words", "mentions", "coalesce(matches, array()) AS matches"
    )


def containment_join(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the :func:`candidates` pairs sharing at least ``needed`` tokens, with ``containment``."""
    shared_tokens = F.array_intersect("held", "wanted")
    return (
        candidates(blocks, templates)
        .where(
            (F.size(shared_tokens) >= F.col("needed"))
            & (F.array_min(shared_tokens) == F.col("token"))
        )
        .withColumn("containment", F.size(shared_tokens) / F.size("wanted"))
    )


def candidates(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the block-template pairs that pass the filters, one row per qualifying ``token``.

    Block tokens (``held``) and template tokens (``wanted``) must be sorted in ascending order.
    ``templates`` must be small enough to broadcast.
    """
    prefixes = templates.selectExpr(
        "template",
        "needed",
        "explode(slice(wanted, 1, int(size(wanted) - needed + 1))) AS token",
    )
    probes = blocks.selectExpr("*", "posexplode(held) AS (position, token)")
    return (
        probes.join(F.broadcast(prefixes), "token")
        .where("size(held) >= needed")
        .where("size(held) - position >= needed")
        .join(F.broadcast(templates.drop("needed")), "template")
    )


@dataclass(frozen=True)
class _SizeClass:
    """Templates sharing a stride. ``tokens`` maps bigram IDs to token IDs, or -1 if not in the class."""

    stride: int
    tokens: np.ndarray
    least_needed: int

    def blocks(
        self, words: Ragged, positions: np.ndarray, bigram_ids: np.ndarray
    ) -> pa.Table:
        """Build blocks from ``bigram_ids`` at ``positions``, dropping any with too few tokens to match."""
        tokens = self.tokens[bigram_ids]
        positions = positions[tokens >= 0]
        tokens = tokens[tokens >= 0]
        offsets = positions - words.bounds[words.rows_at(positions)]
        block_starts = positions - offsets % self.stride
        in_previous_block = (offsets >= self.stride) & (
            offsets % self.stride < self.stride - 1
        )
        starts = np.append(block_starts, block_starts[in_previous_block] - self.stride)
        tokens = np.append(tokens, tokens[in_previous_block])
        n_tokens = self.tokens.max() + 1
        starts, tokens = np.divmod(np.unique(starts * n_tokens + tokens), n_tokens)
        token_sets = Ragged(tokens.astype(np.int32), arrays.run_bounds(starts))
        starts = starts[token_sets.bounds[:-1]]
        rows = words.rows_at(starts)
        starts = starts - words.bounds[rows]
        ends = np.minimum(starts + 2 * self.stride, words.sizes[rows])
        blocks = pa.table(
            {"row": rows, "start": starts, "end": ends, "tokens": token_sets.to_lists()}
        )
        return blocks.filter(token_sets.sizes >= self.least_needed)


@dataclass(frozen=True)
class _Wordings:
    """Index of license names (as words) and templates (as token sets).

    ``needed`` is the minimum token overlap required for a block to match each template.
    """

    name_labels: list[str]
    names: Ragged
    vocabulary: pd.Index
    templates: Ragged
    needed: np.ndarray
    classes: list[_SizeClass]

    @classmethod
    def of(
        cls,
        templates: LabelledTexts,
        names: LabelledTexts,
        threshold: float,
        stride: int,
    ) -> "_Wordings":
        if sum(len(text) for _, text in [*templates, *names]) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"The templates have more than {MAX_TEMPLATE_CHARS:,} characters"
            )
        template_words, name_words = (
            arrays.word_hashes(
                pa.array([text for _, text in labelled_texts], pa.string()),
                _SYMBOL_FOLDING,
            )
            for labelled_texts in (templates, names)
        )
        if (
            not templates
            or template_words.sizes.min() < 2
            or not name_words.sizes.all()
        ):
            raise ValueError(
                "There must be a template; each needs two words, and a name one"
            )
        starts = arrays.expand_ranges(
            template_words.bounds[:-1], template_words.sizes - 1
        )
        bigram_ids, vocabulary = pd.factorize(
            arrays.window_hashes(template_words.values, 2)[starts]
        )
        lengths = template_words.sizes.tolist()
        strides = np.array(
            [stride << ((length - 1) // stride).bit_length() for length in lengths]
        )
        bigram_strides = strides.repeat(template_words.sizes - 1)
        tokens, _ = pd.factorize(bigram_strides * len(vocabulary) + bigram_ids)
        token_sets = Ragged(
            tokens, arrays.sizes_to_bounds(template_words.sizes - 1)
        ).distinct()
        threshold_fraction = Fraction(threshold).limit_denominator(1_000_000)
        min_overlaps = np.array(
            [math.ceil(threshold_fraction * size) for size in token_sets.sizes.tolist()]
        )

        def build_size_class(class_stride: int) -> _SizeClass:
            token_ids = np.full(len(vocabulary), -1)
            token_ids[bigram_ids[bigram_strides == class_stride]] = tokens[
                bigram_strides == class_stride
            ]
            return _SizeClass(
                class_stride, token_ids, min_overlaps[strides == class_stride].min()
            )

        labels = [label for label, _ in names]
        classes = list(map(build_size_class, np.unique(strides)))
        return cls(
            labels, name_words, pd.Index(vocabulary), token_sets, min_overlaps, classes
        )

    def mentions(self, words: Ragged) -> pa.Array:
        positions = [
            _find_name_positions(self.names[i], words) for i in range(len(self.names))
        ]
        label_indices = np.arange(len(positions)).repeat(
            [len(name_positions) for name_positions in positions]
        )
        positions = np.concatenate([np.empty(0, np.int64), *positions])
        order = np.argsort(positions, kind="stable")
        rows = words.rows_at(positions[order])
        return _group_by_row(
            rows,
            len(words),
            word=positions[order] - words.bounds[rows],
            label=pa.array(self.name_labels, pa.string()).take(label_indices[order]),
        )

    def blocks(self, words: Ragged) -> pa.Array:
        """Return each text's blocks, keeping only template tokens since no others affect the overlap."""
        bigram_ids = self.vocabulary.get_indexer(arrays.window_hashes(words.values, 2))
        positions = np.flatnonzero(bigram_ids >= 0)
        positions = positions[words.rows_at(positions) == words.rows_at(positions + 1)]
        blocks = pa.concat_tables(
            c.blocks(words, positions, bigram_ids[positions]) for c in self.classes
        )
        rows, start, end, tokens = (
            column.combine_chunks() for column in blocks.sort_by("row").columns
        )
        return _group_by_row(
            rows.to_numpy(), len(words), start=start, end=end, tokens=tokens
        )


def _find_name_positions(name: np.ndarray, words: Ragged) -> np.ndarray:
    positions = np.flatnonzero(words.values == name[0])
    positions = positions[
        positions + len(name) <= words.bounds[words.rows_at(positions) + 1]
    ]
    for offset, word in enumerate(name):
        positions = positions[words.values[positions + offset] == word]
    return positions


def _group_by_row(
    rows: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group ``fields`` into one list of structs per row. ``rows`` must be sorted in ascending order."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, structs)


def _to_rank_lists(token_sets: Ragged, ranks: np.ndarray) -> pa.Array:
    return Ragged(ranks[token_sets.values], token_sets.bounds).distinct().to_lists()


def _scan_batches(batches: Batches, known: _Wordings) -> Batches:
    for chunk in arrays.iter_chunks(batches):
        words = arrays.word_hashes(chunk["text"], _SYMBOL_FOLDING)
        scan_columns = {
            "mentions": known.mentions(words),
            "blocks": known.blocks(words),
        }
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_words": words.sizes} | scan_columns
        )

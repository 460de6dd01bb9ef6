"""Generate candidate text-item pairs by joining on seeds (hashed word n-grams)."""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldersift.llm import arrays
from foldersift.llm.arrays import Ragged
from foldersift.llm.tasks import Batches, map_batches
from foldersift.operators.joins import skew_join
from foldersift.sources.scratch import stage

# A seed is common if it occurs more often than this across items, e.g. in a shared instruction.
COMMON_SEED_THRESHOLD = 4

_PUNCTUATION_FOLDING = arrays.build_fold_table(string.whitespace + string.punctuation)
# The Latin-1, general and CJK blocks of punctuation and spaces.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


def words_of(texts: pa.Array) -> Ragged:
    """Return the word hashes of each text, ignoring case and punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    return arrays.word_hashes(normalized, _PUNCTUATION_FOLDING)


def seed_starts(words: Ragged, width: int) -> Ragged:
    """Return the start offsets of each text's seeds in the flattened ``words`` array."""
    counts = np.maximum(words.sizes - width + 1, 0)
    return Ragged(
        arrays.expand_ranges(words.bounds[:-1], counts), arrays.sizes_to_bounds(counts)
    )


def find_candidate_pairs(
    texts: DataFrame, items: DataFrame, width: int, min_coverage: float
) -> DataFrame:
    """Return the ``(text_key, item_key)`` pairs whose shared seeds may reach ``min_coverage``.

    Coverage is the fraction of the item's words that are matched. Both inputs need their key
    column and a non-null ``text``. There are no false negatives, and a text that contains only an
    item's boilerplate is never joined to it.
    """
    text_seeds = _extract_seeds(texts, "text_key", width).selectExpr(
        "text_key", "explode(array_distinct(seeds)) AS seed"
    )
    covered_sql = f"array_distinct(flatten(transform(starts, at -> sequence(at, at + {width - 1}))))"
    return (
        skew_join(
            text_seeds, stage(select_index_seeds(items, width, min_coverage)), "seed"
        )
        .groupBy("text_key", "item_key", "n_words", "granted")
        .agg(F.collect_set("at").alias("starts"))
        .where(F.expr(f"(granted + size({covered_sql})) / n_words") >= min_coverage)
        .select("text_key", "item_key")
    )


def select_index_seeds(items: DataFrame, width: int, min_coverage: float) -> DataFrame:
    """Return the seeds that index each item, as ``(seed, item_key, at, n_words, granted)``.

    Common seeds are pruned while their cumulative coverage of the item is below ``min_coverage``,
    so any text that reaches it must contain an indexed seed. ``granted`` counts the words covered
    by pruned seeds, which are assumed to match.
    """
    postings = stage(
        _extract_seeds(items, "item_key", width).selectExpr(
            "item_key",
            f"size(seeds) + {width - 1} AS n_words",
            "posexplode(seeds) AS (at, seed)",
        )
    )
    seed_flags = postings.groupBy("seed").agg(
        (F.count("*") > COMMON_SEED_THRESHOLD).alias("common")
    )
    item_window = Window.partitionBy("item_key")
    position_window = Window.partitionBy("item_key", "common").orderBy("at")
    new_words = F.least(
        F.col("at") - F.lag("at", 1, -width).over(position_window), F.lit(width)
    )
    is_pruned = F.col("common") & (
        F.sum("new_words").over(position_window) / F.col("n_words") < min_coverage
    )
    return (
        skew_join(postings, seed_flags, "seed")
        .withColumn("new_words", new_words)
        .withColumn("spared", is_pruned)
        .withColumn(
            "granted", F.expr("sum(IF(spared, new_words, 0))").over(item_window)
        )
        .where("NOT spared")
        .select("seed", "item_key", "at", "n_words", "granted")
    )


def _extract_seeds(df: DataFrame, key_col: str, width: int) -> DataFrame:
    hash_batches = partial(_hash_seeds, width=width)
    return map_batches(
        df.select(key_col, "text"), hash_batches, f"{key_col} long, seeds array<long>"
    )


def _hash_seeds(batches: Batches, width: int) -> Batches:
    for chunk in arrays.iter_chunks(batches):
        words = words_of(chunk["text"])
        starts = seed_starts(words, width)
        hashes = arrays.window_hashes(words.values, width)[starts.values]
        seeds = Ragged(hashes.view(np.int64), starts.bounds)
        yield chunk.drop_columns("text").append_column("seeds", seeds.to_lists())

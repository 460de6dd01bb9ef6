"""Exact set overlap and similarity joins that avoid enumerating all pairs in each basket.

The input is distinct ``(member, basket)`` rows. Both joins use prefix filtering: baskets are
ordered globally by ascending size, so two members with enough overlap must share a basket in their
prefixes. The largest baskets sort last, so they are only probed to verify candidate pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldersift.operators.joins import skew_join
from foldersift.operators.ordered import running
from foldersift.sources.scratch import checkpoint

# Keeps floating-point error from shortening a prefix.
_EPSILON = 1e-9

_PAIR_KEY = ("member", "partner")
_ORDERED_PAIR_EXPRS = (
    "least(member, partner) AS low",
    "greatest(member, partner) AS high",
)


def frequent_sets(memberships: DataFrame, min_support: int) -> DataFrame:
    """Return frequent pairs and triples as ``(first, second, third, shared_count)``.

    Baskets with identical members are merged into one weighted basket, so repeated member sets
    add no cost. Triples are mined as frequent pairs among the partners of their first member.
    """
    frequent_members = (
        memberships.groupBy("member").count().where(F.col("count") >= min_support)
    )
    baskets = checkpoint(
        _merge_identical_baskets(
            skew_join(memberships, frequent_members, "member", "left_semi")
        )
    )
    pair_baskets = checkpoint(frequent_pairs(baskets, min_support))
    partners = skew_join(
        pair_baskets.selectExpr("low AS first", "high AS member", "basket"),
        baskets.select("basket", "weight").distinct(),
        "basket",
    )
    triples = _pair_counts(
        _merge_identical_baskets(partners, ["first"]), min_support, ["first"]
    )
    pairs = pair_baskets.selectExpr("low", "high", "NULL", "shared_count").distinct()
    return triples.union(pairs).toDF("first", "second", "third", "shared_count")


def frequent_pairs(memberships: DataFrame, min_support: int) -> DataFrame:
    """Find pairs that share at least ``min_support`` baskets, with one row per shared basket.

    Returns ``(low, high, basket, shared_count)`` with ``low < high``. Baskets are weighted by the
    ``weight`` column, if present.
    """
    if "weight" not in memberships.columns:
        memberships = memberships.withColumn("weight", F.lit(1))
    prefixes = _Prefixes(memberships, min_support)
    prefix_matches = checkpoint(prefixes.meetings())
    matches = checkpoint(
        prefix_matches.unionByName(
            prefixes.in_tails(prefix_matches.select(*_PAIR_KEY).distinct())
        )
    )
    counts = matches.groupBy(*_PAIR_KEY).agg(F.sum("weight").alias("shared_count"))
    frequent = skew_join(
        matches, counts.where(f"shared_count >= {min_support}"), _PAIR_KEY
    )
    return frequent.selectExpr(*_ORDERED_PAIR_EXPRS, "basket", "shared_count")


def _pair_counts(
    memberships: DataFrame, min_support: int, scope: Sequence[str]
) -> DataFrame:
    """Find frequent pairs in each ``scope`` group, aggregating matches before checkpointing."""
    prefixes = _Prefixes(memberships, min_support, scope)
    pair_key = [*scope, *_PAIR_KEY]
    weight_sum = F.sum("weight")
    candidates = checkpoint(
        prefixes.meetings().groupBy(*pair_key).agg(weight_sum.alias("weight"))
    )
    return (
        candidates.unionByName(
            prefixes.in_tails(candidates.select(*pair_key)).drop("basket")
        )
        .groupBy(*pair_key)
        .agg(weight_sum.alias("shared_count"))
        .where(f"shared_count >= {min_support}")
        .selectExpr(*scope, *_ORDERED_PAIR_EXPRS, "shared_count")
    )


class _Prefixes:
    """Splits each member's baskets by size into a prefix and a tail below the minimum support."""

    def __init__(
        self, memberships: DataFrame, min_support: int, scope: Sequence[str] = ()
    ):
        if min_support < 1:
            raise ValueError("The support must be at least 1")
        self._member = [*scope, "member"]
        self._basket = [*scope, "basket"]
        self._placed = checkpoint(
            _shared_baskets(memberships, scope).withColumn(
                "place", F.struct("width", "basket")
            )
        )
        # Spark applies the rank limit before the shuffle, so a hot key shuffles few rows.
        largest_first = Window.partitionBy(*self._member).orderBy(F.desc("place"))
        largest_baskets = (
            self._placed.withColumn("n", F.row_number().over(largest_first))
            .where(f"n <= {min_support}")
            .withColumn("is_tail", F.sum("weight").over(largest_first) < min_support)
        )
        self._tails = largest_baskets.where("is_tail").select(
            *self._member, "basket", "weight"
        )
        prefix_by_member = largest_baskets.where("NOT is_tail").groupBy(*self._member)
        self._cuts = prefix_by_member.agg(F.max("place").alias("cut"))

    def meetings(self) -> DataFrame:
        """Return the baskets in both prefixes of a pair; ``member`` has the earlier cutoff."""
        prefixes = skew_join(self._placed, self._cuts, self._member).where(
            "place <= cut"
        )
        partners = prefixes.selectExpr(
            *self._basket, "member AS partner", "cut AS partner_cut"
        )
        return (
            prefixes.join(partners, self._basket)
            .where("cut < partner_cut OR (cut = partner_cut AND member < partner)")
            .select(*self._member, "partner", "basket", "weight")
        )

    def in_tails(self, pairs: DataFrame) -> DataFrame:
        """Return each candidate pair's remaining shared baskets, all in the tail of ``member``."""
        partner_baskets = self._placed.selectExpr(*self._basket, "member AS partner")
        probes = skew_join(pairs, self._tails, self._member)
        return probes.join(partner_baskets, [*self._basket, "partner"], "left_semi")


def _merge_identical_baskets(
    memberships: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate baskets by a 192-bit digest of their members, summing their ``weight``."""
    memberships = checkpoint(memberships)
    basket_key = [*scope, "basket"]
    hash_exprs = ", ".join(f"bit_xor(xxhash64({salt}, member))" for salt in range(3))
    weight = F.min("weight") if "weight" in memberships.columns else F.lit(1)
    unique_baskets = (
        memberships.groupBy(*basket_key)
        .agg(F.expr(f"array({hash_exprs}) AS digest"), weight.alias("weight"))
        .groupBy(*scope, "digest")
        .agg(F.min("basket").alias("basket"), F.sum("weight").alias("weight"))
    )
    return skew_join(
        memberships.drop("weight"), unique_baskets.drop("digest"), basket_key
    )


def similar_pairs(memberships: DataFrame, threshold: float) -> DataFrame:
    """Find all pairs whose basket sets have a Jaccard similarity of at least ``threshold``.

    Returns ``(low, high, shared_count, similarity)``. Uses the prefix, size and positional filters
    from PPJoin (Xiao, Wang, Lin and Yu, 2008).
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    memberships = checkpoint(memberships)
    sizes = memberships.groupBy("member").agg(F.count("*").alias("size"))
    # `ahead` counts a member's baskets from this one to the largest, bounding remaining overlap.
    ranked = running(
        skew_join(_shared_baskets(memberships), sizes, "member"),
        by=["member"],
        order=[F.desc("width"), F.desc("basket")],
        sums={"ahead": F.lit(1)},
    )

    def can_meet_threshold(max_overlap: Column, combined_size: Column) -> Column:
        return max_overlap >= (threshold / (1 + threshold) - _EPSILON) * combined_size

    max_overlap, size = F.col("ahead"), F.col("size")
    smaller = ranked.where(can_meet_threshold(max_overlap, 2 * size))
    larger = ranked.where(
        can_meet_threshold(max_overlap, (1 + threshold) * size)
    ).selectExpr(
        "basket", "member AS partner", "size AS partner_size", "ahead AS partner_ahead"
    )
    candidates = (
        smaller.join(larger, "basket")
        .where("size < partner_size OR (size = partner_size AND member < partner)")
        .where(
            can_meet_threshold(
                F.least(max_overlap, "partner_ahead"), size + F.col("partner_size")
            )
        )
        .selectExpr("member", "partner", "size + partner_size AS together")
        .distinct()
    )
    return (
        skew_join(candidates, memberships, "member")
        .join(
            memberships.selectExpr("member AS partner", "basket"),
            ["partner", "basket"],
            "left_semi",
        )
        .groupBy("member", "partner", "together")
        .agg(F.count("*").alias("shared_count"))
        .selectExpr(
            "least(member, partner) AS low",
            "greatest(member, partner) AS high",
            "shared_count",
            "shared_count / (together - shared_count) AS similarity",
        )
        .where(F.col("similarity") >= threshold)
    )


def _shared_baskets(memberships: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Filter to baskets with multiple members and add the member count as ``width``."""
    basket_key = [*scope, "basket"]
    basket_sizes = memberships.groupBy(*basket_key).agg(F.count("*").alias("width"))
    return skew_join(memberships, basket_sizes.where("width > 1"), basket_key)

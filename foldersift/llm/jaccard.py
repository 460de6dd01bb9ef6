"""An exact join of documents on the Jaccard similarity of their word shingles."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldersift.llm.set_tiles import TILE_TOKENS, find_links_by_tile
from foldersift.llm.signatures import CLASS_LIMITS, build_signature_sets
from foldersift.operators.components import connected_components
from foldersift.operators.joins import prefilter, skew_join, union_by_name
from foldersift.sources.scratch import checkpoint, save_with_metrics, stage

_MAX_PAIRS_PER_POSTING = 16


class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lower-cased, and shingles are compared by
    64-bit hash. Documents with identical sets form one node. Nodes that share a prefix signature
    are candidate pairs, and each pair is verified against its sets. Hot signatures are verified
    in tiles of about ``tile_tokens`` tokens, which does not affect the result.

    A text shorter than ``width`` words is one shingle. Very long texts are hashed in slices and
    compared in full. Null, empty or blank texts have no shingles and match nothing. Rows with a
    null id are dropped, duplicate rows count once, and an id with different texts is reported for
    each text. Other columns are ignored, and the input may be empty.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        class_limits: Sequence[int] = CLASS_LIMITS,
        tile_tokens: int = TILE_TOKENS,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._tile_tokens = tile_tokens
        self._sets = build_signature_sets(docs, width, self._threshold, class_limits)
        self._nodes = checkpoint(
            self._sets.where("fingerprint IS NOT NULL")
            .groupBy("fingerprint", "size")
            .agg(
                F.min("row_id").alias("node"), F.first("signatures").alias("signatures")
            )
        )
        self._postings = checkpoint(self._useful_postings())

    def components(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)``, labelling components by their lowest id.

        Nodes that share a signature are first compared with a single pivot, which connects a
        cluster of near-duplicates in linear time. Only candidates that are still in different
        components then need verifying, so no link that affects connectivity is missed.
        """
        components = connected_components(self._verified(self._pivot_pairs()))
        non_pivots = self._postings.where("members > 2 AND node != pivot.node")
        labelled = non_pivots.join(components, "node", "left").selectExpr(
            "signature",
            "node",
            "size",
            "reach",
            "coalesce(component, node) AS component",
        )
        cross_links = self._links_across(checkpoint(labelled), spanning=True)
        cross_links, metrics = save_with_metrics(cross_links, count="count(*)")
        if metrics["count"]:
            components = connected_components(
                union_by_name([components.toDF("src", "dst"), cross_links])
            )
        return self._named_by_lowest_id(components).selectExpr(
            "doc_id", "size AS n_shingles", "lowest_id AS component_id"
        )

    def copies(self) -> DataFrame:
        """Return ``(doc_id, representative_id)``, using the lowest id with the same shingle set."""
        singletons = self._nodes.selectExpr("node", "node AS component")
        labelled = self._named_by_lowest_id(singletons)
        return labelled.selectExpr("doc_id", "lowest_id AS representative_id")

    def links(self) -> DataFrame:
        """Return ``(first_id, second_id, similarity)`` for every link between two representatives.

        A cluster of distinct near-duplicates has quadratically many links; :meth:`components`
        avoids enumerating them.
        """
        links = self._links_across(
            self._postings.selectExpr("*", "node component"), spanning=False
        )
        representatives = self._members().groupBy("node").agg(F.min("doc_id"))
        for side in ("src", "dst"):
            links = skew_join(links, representatives.toDF(side, f"{side}_id"), side)
        return links.selectExpr(
            "least(src_id, dst_id) AS first_id",
            "greatest(src_id, dst_id) AS second_id",
            "similarity",
        ).distinct()

    def _suffices(self, overlap: str, size_sum: str) -> Column:
        """Check if ``overlap`` meets the threshold for two sets whose sizes total ``size_sum``."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            F.expr(overlap) * (numerator + denominator) >= F.expr(size_sum) * numerator
        )

    def _useful_postings(self) -> DataFrame:
        """Return the postings that can still produce a link, each with its signature's pivot."""
        postings = self._nodes.selectExpr("node", "size", "inline(signatures)")
        buckets = postings.groupBy("signature").agg(
            F.count("*").alias("members"),
            F.min("size").alias("smallest"),
            F.expr("max(struct(reach / size AS promise, node, size, reach)) AS pivot"),
        )
        shared = skew_join(postings, buckets.where("members > 1"), "signature")
        return shared.where(self._suffices("reach", "size + smallest")).drop("smallest")

    def _pivot_pairs(self) -> DataFrame:
        can_match = self._suffices("least(reach, pivot.reach)", "size + pivot.size")
        pairs = self._postings.where("node != pivot.node").where(can_match)
        return pairs.selectExpr("node AS src", "pivot.node AS dst").distinct()

    def _links_across(self, postings: DataFrame, spanning: bool) -> DataFrame:
        """Return all cross-component links or, if ``spanning``, enough to preserve connectivity.

        A signature's largest component is not compared with itself. If few nodes lie outside it,
        candidate pairs are enumerated directly. The remaining hot signatures are verified in tiles,
        along with their nodes' other signatures, since those nodes are shuffled to tiles anyway.
        """
        mixed_signatures = (
            postings.groupBy("signature", "component")
            .count()
            .groupBy("signature")
            .agg(
                F.expr("max(struct(count, component)).component AS largest"),
                F.expr("sum(count) - max(count) AS n_minor"),
            )
            .where("n_minor > 0")
        )
        flags = (
            "component = largest AS major",
            f"n_minor > {_MAX_PAIRS_PER_POSTING} AS is_crowded",
        )
        candidates = skew_join(postings, mixed_signatures, "signature").selectExpr(
            "signature", "component", "node", "size", "reach", *flags
        )
        candidates, metrics = save_with_metrics(
            candidates, stage, crowded="count_if(is_crowded)"
        )
        if not metrics["crowded"]:
            return self._verified(self._pairs(candidates))
        hot_nodes = candidates.where("is_crowded").select("node").distinct()
        tiled_signatures = stage(
            candidates.join(hot_nodes, "node").select("signature").distinct()
        )
        dense, sparse = (
            skew_join(candidates, tiled_signatures, "signature", how)
            for how in ("left_semi", "left_anti")
        )
        sets = self._sets.selectExpr("row_id AS node", "size", "shared").where(
            "size(shared) > 0"
        )
        tiled_links = find_links_by_tile(
            dense, sets, self._threshold, spanning, self._tile_tokens
        )
        return self._verified(self._pairs(sparse)).union(tiled_links)

    def _pairs(self, postings: DataFrame) -> DataFrame:
        sides = postings.selectExpr(
            "signature", "struct(major, component, node, size, reach) AS a"
        )
        return (
            skew_join(
                sides.toDF("signature", "b"), sides.where("NOT a.major"), "signature"
            )
            .where("b.major OR a.component < b.component")
            .where(self._suffices("least(a.reach, b.reach)", "a.size + b.size"))
            .selectExpr(
                "greatest(a.node, b.node) AS src", "least(a.node, b.node) AS dst"
            )
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        sets = self._sets.where("fingerprint IS NOT NULL").select(
            "row_id", "size", "shared"
        )
        candidates, metrics = save_with_metrics(pairs, count="count(*)")
        pairs = candidates
        for side in ("src", "dst"):
            side_sets = prefilter(
                sets, "row_id", candidates.select(side), metrics["count"]
            )
            pairs = skew_join(
                pairs, side_sets.toDF(side, f"{side}_size", f"{side}_shared"), side
            )
        overlap = F.size(F.array_intersect("src_shared", "dst_shared")).cast("long")
        return (
            pairs.withColumn("overlap", overlap)
            .where(self._suffices("overlap", "src_size + dst_size"))
            .selectExpr(
                "src", "dst", "overlap / (src_size + dst_size - overlap) AS similarity"
            )
        )

    def _members(self) -> DataFrame:
        sets = self._sets.select("doc_id", "size", "fingerprint")
        return skew_join(sets, self._nodes.select("fingerprint", "node"), "fingerprint")

    def _named_by_lowest_id(self, components: DataFrame) -> DataFrame:
        members = skew_join(self._members(), components, "node", "left").selectExpr(
            "doc_id", "size", "coalesce(component, node) AS component"
        )
        members = checkpoint(members)
        min_ids = members.groupBy("component").agg(F.min("doc_id").alias("lowest_id"))
        singletons = self._sets.where("fingerprint IS NULL").selectExpr(
            "*", "doc_id AS lowest_id"
        )
        labelled = union_by_name([skew_join(members, min_ids, "component"), singletons])
        return labelled.select("doc_id", "size", "lowest_id").distinct()

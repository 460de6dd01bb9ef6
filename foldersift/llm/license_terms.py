"""Classify each document's license terms from its license scan matches.

Some notices differ by only a word or two, so a text that contains one also matches the others.
Scanning the templates against each other identifies these near-duplicates, and only the best match
among them is kept.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.llm.license_scan import LabelledTexts, scan_licenses
from foldersift.llm.license_texts import NOTICES, FULL_NOTICES
from foldersift.sources.scratch import stage

# The standard LGPL and AGPL headers are the GPL header with one word added to the license name.
TEMPLATES = NOTICES + tuple(
    (label, dict(FULL_NOTICES)["gpl"].replace("GNU General", f"GNU {word} General"))
    for label, word in (("lgpl", "Lesser"), ("agpl", "Affero"))
)

# License categories and their labels, from lowest to highest precedence. "reserved" comes first
# because many headers reserve all rights and then grant a license.
TERMS = {
    "reserved": ("all-rights-reserved",),
    "public-domain": ("cc0", "unlicense"),
    "permissive": ("apache", "bsd", "cc-by", "isc", "mit", "zlib"),
    "weak-copyleft": ("epl", "lgpl", "mpl"),
    "copyleft": ("agpl", "cc-by-sa", "gfdl", "gpl"),
    "restricted": ("cc-by-nc", "cc-by-nd"),
}


def classify_license_terms(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    terms: Mapping[str, Sequence[str]] = TERMS,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``(doc_id, licenses, terms)``: the sorted labels and their highest-precedence category.

    A matched template is suppressed if the document has a higher containment score for another
    template whose own text also matches it. Ties are kept. Texts can be any length; null or empty
    texts get no licenses and null terms. Rows with the same ID are aggregated, and rows with a null
    ID are dropped. Other columns are ignored, and empty input is supported.
    """
    precedence = {
        label: rank for rank, labels in enumerate(terms.values()) for label in labels
    }
    if unknown_labels := {label for label, _ in templates} - precedence.keys():
        raise ValueError(f"No terms are given for {sorted(unknown_labels)}")
    rows = [
        {
            "template": template_id,
            "label": label,
            "text": text,
            "order": precedence[label],
        }
        for template_id, (label, text) in enumerate(templates)
    ]
    templates_df = docs.sparkSession.createDataFrame(pa.Table.from_pylist(rows))

    def find_best_matches(texts: DataFrame) -> DataFrame:
        scanned = scan_licenses(texts, templates, threshold=threshold)
        matches = scanned.selectExpr("doc_id", "inline(matches)").groupBy(
            "doc_id", "template"
        )
        return stage(matches.agg(F.max("containment").alias("containment")))

    docs_with_id = docs.where("doc_id IS NOT NULL")
    best_matches = find_best_matches(docs_with_id)
    similar_templates = find_best_matches(
        templates_df.selectExpr("template AS doc_id", "text")
    )
    competing_matches = best_matches.toDF("doc_id", "rival", "rival_containment").join(
        similar_templates.selectExpr("doc_id AS rival", "template"), "rival"
    )
    suppressed = best_matches.join(competing_matches, ["doc_id", "template"]).where(
        "rival_containment > containment"
    )
    top_category = F.get(F.lit(list(terms)), F.max("order").cast("int"))
    classifications = (
        best_matches.join(suppressed, ["doc_id", "template"], "left_anti")
        .join(templates_df.drop("text"), "template")
        .groupBy("doc_id")
        .agg(F.collect_set("label").alias("labels"), top_category.alias("terms"))
    )
    doc_ids = docs_with_id.selectExpr("bigint(doc_id) AS doc_id").distinct()
    return doc_ids.join(classifications, "doc_id", "left").selectExpr(
        "doc_id", "sort_array(coalesce(labels, array())) AS licenses", "terms"
    )

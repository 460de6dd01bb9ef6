"""Detect and redact text spans: ``[start, end)`` ranges of code points with a kind and a score."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldersift.llm.tasks import add_library_to_worker_path


class Span(NamedTuple):
    """A detected span. ``base`` marks a rule-based match, which is reported regardless of score."""

    start: int
    end: int
    kind: str
    score: float
    base: bool


_SPANS_DDL = (
    "array<struct<start: int, end: int, kind: string, score: double, base: boolean>>"
)
_FIELD_TYPES = (pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.bool_())
_ARROW_TYPE = pa.list_(pa.struct(list(zip(Span._fields, _FIELD_TYPES, strict=True))))


def with_spans(
    docs: DataFrame, detector: Callable[[str], Iterable[Span]], trigger: str
) -> DataFrame:
    """Add a ``spans`` column with the results of ``detector`` for each ``text``, sorted by start.

    ``trigger`` is an RE2 prefilter that must match every text containing a span. It runs on the
    Arrow batch, so the many non-matching texts are never converted to Python strings.
    """
    add_library_to_worker_path(docs.sparkSession)

    @F.arrow_udf(_SPANS_DDL)
    def scan(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, trigger).to_pylist()
        spans = [
            sorted(detector(texts[row].as_py())) if is_candidate else []
            for row, is_candidate in enumerate(candidate_mask)
        ]
        return pa.array(spans, _ARROW_TYPE)

    return docs.withColumn(
        "spans", scan(F.make_valid_utf8(F.col("text").cast("string")))
    )


def redacted_text() -> Column:
    """Return ``text`` with each of its ``spans`` replaced by ``[KIND]``, merging overlaps."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(_redact, texts.to_pylist(), spans.to_pylist()), pa.string())

    return redact(F.make_valid_utf8("text"), "spans")


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    labels = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(labels, ",")


def _redact(text: str | None, spans: list[dict]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]]) if spans else text

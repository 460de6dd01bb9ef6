"""Extract the main text of web pages by wrapper induction, with one wrapper per host and template."""

import json
import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import count, groupby, islice
from operator import add, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.llm import wrappers
from foldersift.llm.article_slots import WITNESSES, Slot, mark_article
from foldersift.llm.html_tokens import Page, Shape, parse_page
from foldersift.llm.tasks import Batches, map_batches
from foldersift.llm.wrappers import Node
from foldersift.operators.joins import skew_join
from foldersift.sources.scratch import save_with_metrics, stage

MAX_BROADCAST_BYTES = 32 << 20

# A template whose pages have more distinct nodes than this is split into parts.
MAX_WRAPPER_NODES = 5000
# Minimum average shapes per part, regardless of shape size, so each part can detect fixed text.
_SHAPES_PER_PART = 64

_HOST = r"lower(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)'))"

# A template's partial wrappers are merged in this many salt buckets before the final single-task merge.
_FAN_IN = 64
_MAX_BUFFERED_SHAPES = 2000
_ROWS_PER_BATCH = 500

_TEMPLATE_KEY = ["host", "template"]
_PART_KEY = [*_TEMPLATE_KEY, "n_parts", "part"]
_PART_KEY_SCHEMA = "host string, template string, n_parts long, part long"
_PARTIAL_WRAPPER_SCHEMA = f"{_PART_KEY_SCHEMA}, wrapper string, ways array<long>"


class _PartialWrapper(NamedTuple):
    """A wrapper expression and its node path hashes. Both are dropped once the node limit is exceeded."""

    wrapper: Node | None
    ways: Collection[int] = ()


def infer_wrappers(pages: DataFrame, max_nodes: int = MAX_WRAPPER_NODES) -> DataFrame:
    """Infer wrappers and return ``(host, template, n_parts, part, wrapper, pattern)``.

    ``wrapper`` is the expression with its article slots marked, and ``pattern`` is its text form.

    A union-free expression can't represent alternative layouts, so a host's pages are first grouped
    by headline location. Each task pre-aggregates its pages, so a hot host shuffles one wrapper per
    template and task. If a template's pages have more than ``max_nodes`` distinct nodes, they are
    re-read and split into parts by shape hash. Fixed text is still detected across the whole
    template, and part assignment depends only on the pages, not on the input partitioning.
    """
    host_pages = _with_hosts(pages).where("host != ''").select("host", "html")
    aggregated, metrics = save_with_metrics(
        _aggregate_pages(host_pages.withColumn("n_parts", F.lit(1)), max_nodes),
        stage,
        outgrown="count_if(wrapper = '')",
    )
    unmarked = aggregated.where("wrapper != ''").withColumn(
        "fixed", F.lit(None).cast("array<long>")
    )
    if metrics["outgrown"]:
        oversized_templates = aggregated.where("wrapper = ''").select(*_TEMPLATE_KEY)
        parts = stage(
            _aggregate_pages(
                _pages_to_split(host_pages, oversized_templates, max_nodes), math.inf
            )
        )
        unmarked = unmarked.unionByName(
            parts.join(_find_fixed_texts(parts), _PART_KEY, "left")
        )
    return map_batches(
        unmarked, _mark_wrappers, f"{_PART_KEY_SCHEMA}, wrapper string, pattern string"
    )


def extract_main_text(
    pages: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    max_nodes: int = MAX_WRAPPER_NODES,
) -> DataFrame:
    """Return ``(page_id, url, text)`` with each page's article blocks in order, one per line.

    The wrappers are broadcast if they total at most ``max_broadcast_bytes``, and joined otherwise.
    If a page has no host, or its template's wrapper finds no article in it, extraction falls back
    to a wrapper inferred from that page alone.

    Null or empty ``html`` and boilerplate-only pages produce empty text. Very long pages are parsed
    whole, in a single pass. Every row produces a result, including duplicates and rows with a null
    ID or URL. Other columns are ignored, and empty input gives an empty result.
    """
    wrappers_df, metrics = save_with_metrics(
        infer_wrappers(pages, max_nodes).drop("pattern"),
        stage,
        size="coalesce(sum(octet_length(concat(host, template, wrapper))), 0)",
        split="count_if(n_parts > 1)",
    )
    host_pages = _with_hosts(pages)
    wrappers_by_template = {}
    if metrics["size"] <= max_broadcast_bytes:
        for host, template, n_parts, part, wrapper in wrappers_df.collect():
            wrappers_by_template.setdefault((host, template), [""] * n_parts)[
                part
            ] = wrapper
        rows = host_pages.withColumn("wrapper", F.lit(""))
    else:
        part_counts = (
            wrappers_df.where("n_parts > 1")
            .select(*_TEMPLATE_KEY, "n_parts")
            .distinct()
        )
        rows = _with_templates(host_pages).drop("ways")
        if metrics["split"]:
            rows = skew_join(rows, part_counts, _TEMPLATE_KEY, "left").fillna(
                1, "n_parts"
            )
        else:
            rows = rows.withColumn("n_parts", F.lit(1).cast("long"))
        rows = skew_join(
            rows.withColumn("part", F.expr("digest % n_parts")),
            wrappers_df,
            _PART_KEY,
            "left",
        )
    extract = partial(
        _extract_batches,
        sent=pages.sparkSession.sparkContext.broadcast(wrappers_by_template),
    )
    output_schema = host_pages.selectExpr("page_id", "url", "html AS text").schema
    return map_batches(rows, extract, output_schema.toDDL())


def extract_article_text(html: str, wrapper: str | None = None) -> str:
    """Extract one page's article using ``wrapper``, falling back to one inferred from the page."""
    return _apply_wrapper(parse_page(html), wrapper)


def _apply_wrapper(page: Page, wrapper: str | None) -> str:
    shape, slots = page
    indices = wrapper and _article_slot_indices(wrapper, shape)
    if not indices:
        indices = _match_article_slots(
            mark_article(_fill_slots(shape, _measure_slots(shape, slots, 0))), shape
        )
    return "\n".join(
        block.text for block in sorted(b for i in indices for b in slots[i])
    )


def _with_hosts(pages: DataFrame) -> DataFrame:
    html_sql = "make_valid_utf8(coalesce(string(html), '')) AS html"
    return pages.selectExpr(
        "page_id", "url", f"coalesce({_HOST}, '') AS host", html_sql
    )


def _aggregate_pages(pages: DataFrame, max_nodes: float) -> DataFrame:
    """Aggregate ``(host, html, n_parts)`` rows into one wrapper row per template part."""
    partials = map_batches(
        pages,
        partial(_build_partial_wrappers, max_nodes=max_nodes),
        _PARTIAL_WRAPPER_SCHEMA,
    )
    for salts in ([F.pmod(F.hash("wrapper"), F.lit(_FAN_IN))], []):
        shuffled = partials.repartition(*_PART_KEY, *salts).sortWithinPartitions(
            *_PART_KEY, "wrapper"
        )
        partials = map_batches(
            shuffled,
            partial(_align_by_part, max_nodes=max_nodes),
            _PARTIAL_WRAPPER_SCHEMA,
        )
    return partials.drop("ways")


def _pages_to_split(
    host_pages: DataFrame, oversized_templates: DataFrame, max_nodes: int
) -> DataFrame:
    """Return ``(host, html, n_parts)`` for pages whose template exceeds the node limit."""
    candidate_pages = skew_join(
        host_pages, oversized_templates.select("host"), "host", "left_semi"
    )
    pages = stage(
        skew_join(
            _with_templates(candidate_pages),
            oversized_templates,
            _TEMPLATE_KEY,
            "left_semi",
        )
    )
    shapes = stage(pages.select(*_TEMPLATE_KEY, "digest", "ways").distinct())
    nodes = shapes.select(*_TEMPLATE_KEY, F.explode("ways")).distinct()
    part_counts = (
        nodes.groupBy(*_TEMPLATE_KEY)
        .agg(F.ceil(F.count("*") / max_nodes).alias("needed"))
        .join(shapes.groupBy(*_TEMPLATE_KEY).count(), _TEMPLATE_KEY)
        .selectExpr(
            *_TEMPLATE_KEY,
            f"greatest(least(needed, count DIV {_SHAPES_PER_PART}), 1) n_parts",
        )
    )
    return skew_join(pages, stage(part_counts), _TEMPLATE_KEY).select(
        "host", "html", "n_parts"
    )


def _find_fixed_texts(parts: DataFrame) -> DataFrame:
    """Return each part's ``fixed`` text keys: those on at least ``WITNESSES`` pages of its template."""
    text_pages = stage(
        map_batches(
            parts, _emit_text_pages, f"{_PART_KEY_SCHEMA}, text long, pages array<long>"
        )
    )
    fixed_texts = (
        text_pages.select(*_TEMPLATE_KEY, "text", F.explode("pages"))
        .distinct()
        .groupBy(*_TEMPLATE_KEY, "text")
        .count()
        .where(F.col("count") >= WITNESSES)
    )
    part_fixed_texts = skew_join(
        text_pages, fixed_texts, [*_TEMPLATE_KEY, "text"], "left_semi"
    )
    return part_fixed_texts.groupBy(*_PART_KEY).agg(
        F.collect_list("text").alias("fixed")
    )


def _rows(batches: Batches, *columns: str) -> Iterator[tuple]:
    for batch in _split_batches(batches):
        yield from zip(*(batch[name].to_pylist() for name in columns), strict=True)


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield batch.slice(start, _ROWS_PER_BATCH)


@lru_cache(maxsize=256)
def _build_expression(shape: Shape) -> tuple[Node, list[tuple[int, ...]]]:
    """Return a shape's expression and the page slot indices stored in each of its slots."""
    expression = wrappers.build_expression(shape, count())
    return expression, [node.content for node in expression.walk() if node.content]


@lru_cache(maxsize=256)
def _template_key(shape: Shape) -> str:
    return wrappers.get_template_key(_build_expression(shape)[0])


@lru_cache(maxsize=256)
def _hash_shape(shape: Shape) -> int:
    return xxhash.xxh32_intdigest(json.dumps(shape).encode())


def _assign_part(shape: Shape, n_parts: int) -> int:
    return _hash_shape(shape) % n_parts if n_parts > 1 else 0


@lru_cache(maxsize=256)
def _node_path_hashes(shape: Shape) -> list[int]:
    return sorted(
        {path_hash for path_hash, _ in wrappers.ways(_build_expression(shape)[0])}
    )


def _with_templates(pages: DataFrame) -> DataFrame:
    """Add each page's ``template`` key, shape hash (``digest``) and node path hashes (``ways``)."""

    @F.arrow_udf("template string, digest long, ways array<long>")
    def compute_keys(html_array: pa.Array) -> pa.Array:
        shapes = (parse_page(html.as_py()).shape for html in html_array)
        fields = {
            "template": pa.string(),
            "digest": pa.int64(),
            "ways": pa.list_(pa.int64()),
        }
        rows = [
            (_template_key(shape), _hash_shape(shape), _node_path_hashes(shape))
            for shape in shapes
        ]
        return pa.array(rows, pa.struct(fields))

    keyed_pages = pages.withColumn("keys", compute_keys.asNondeterministic()("html"))
    return keyed_pages.select(*pages.columns, "keys.*")


def _measure_slots(shape: Shape, slots: list, page_hash: int) -> list[Slot]:
    slot_groups = _build_expression(shape)[1]
    return [
        Slot.of([block for i in indices for block in slots[i]], page_hash)
        for indices in slot_groups
    ]


def _fill_slots(shape: Shape, slot_stats: list[Slot]) -> Node:
    expression, slot_groups = _build_expression(shape)
    return expression.with_contents(dict(zip(slot_groups, slot_stats, strict=True)).get)


def _match_article_slots(wrapper: Node, shape: Shape) -> list[int]:
    matches = wrappers.match(wrapper, _build_expression(shape)[0])
    return [index for in_article, indices in matches if in_article for index in indices]


@lru_cache(maxsize=512)
def _article_slot_indices(wrapper: str, shape: Shape) -> list[int]:
    return _match_article_slots(wrappers.from_json(wrapper), shape)


def _build_partial_wrappers(batches: Batches, max_nodes: float) -> Batches:
    """Pre-aggregate pages into partial wrappers.

    Pages with the same shape need no alignment, so their slot statistics are simply summed.
    """
    buffer: dict[tuple[str, int, Shape], list[Slot]] = {}
    for host, html, n_parts in _rows(batches, "host", "html", "n_parts"):
        shape, slots = parse_page(html)
        slot_stats = _measure_slots(shape, slots, xxhash.xxh32_intdigest(html.encode()))
        previous_stats = buffer.get((host, n_parts, shape))
        buffer[host, n_parts, shape] = (
            list(map(add, previous_stats, slot_stats)) if previous_stats else slot_stats
        )
        if len(buffer) >= _MAX_BUFFERED_SHAPES:
            yield from _merge_buffered_shapes(buffer, max_nodes)
            buffer = {}
    yield from _merge_buffered_shapes(buffer, max_nodes)


def _merge_buffered_shapes(
    buffer: dict[tuple[str, int, Shape], list[Slot]], max_nodes: float
) -> Batches:
    partials_by_key = defaultdict(list)
    for (host, n_parts, shape), slot_stats in buffer.items():
        key = host, _template_key(shape), n_parts, _assign_part(shape, n_parts)
        partials_by_key[key].append(
            _PartialWrapper(_fill_slots(shape, slot_stats), _node_path_hashes(shape))
        )
    return _to_batches(
        _row(key, _merge_wrappers(partials, max_nodes))
        for key, partials in partials_by_key.items()
    )


def _merge_wrappers(
    partials: Iterable[_PartialWrapper], max_nodes: float
) -> _PartialWrapper:
    """Merge partial wrappers into one that matches them all. The node limit check is order-independent."""
    merged, path_hashes = None, set()
    for partial_wrapper in partials:
        path_hashes.update(partial_wrapper.ways)
        if not partial_wrapper.wrapper or len(path_hashes) > max_nodes:
            return _PartialWrapper(None)
        merged = (
            wrappers.generalise(merged, partial_wrapper.wrapper)
            if merged
            else partial_wrapper.wrapper
        )
    return _PartialWrapper(merged, path_hashes)


def _row(key: Sequence, partial_wrapper: _PartialWrapper) -> dict:
    wrapper = json.dumps(partial_wrapper.wrapper) if partial_wrapper.wrapper else ""
    return _make_keyed_row(
        key, wrapper=wrapper, ways=np.fromiter(partial_wrapper.ways, np.int64)
    )


def _make_keyed_row(key: Sequence, **values: object) -> dict:
    return dict(zip(_PART_KEY, key, strict=True)) | values


def _to_batches(rows: Iterator[dict]) -> Batches:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows)


def _parse_wrapper(wrapper_json: str) -> Node | None:
    return (
        wrappers.from_json(wrapper_json).with_contents(Slot._make)
        if wrapper_json
        else None
    )


def _align_by_part(batches: Batches, max_nodes: float) -> Batches:
    parts = groupby(
        _rows(batches, *_PART_KEY, "wrapper", "ways"), itemgetter(slice(-2))
    )
    return _to_batches(
        _row(
            key,
            _merge_wrappers(
                (
                    _PartialWrapper(_parse_wrapper(raw), paths)
                    for *_, raw, paths in rows
                ),
                max_nodes,
            ),
        )
        for key, rows in parts
    )


def _keyed_slots(wrapper: Node) -> list[tuple[int | None, Slot]]:
    """Return ``(text_key, slot)`` pairs in order, keyed by path and text, or ``None`` if the text varies."""
    slots = (
        (path_hash, node.content)
        for path_hash, node in wrappers.ways(wrapper)
        if node.content
    )
    return [
        (slot.literal and path_hash ^ (slot.literal >> 1), slot)
        for path_hash, slot in slots
    ]


def _pages_by_text(wrapper: Node) -> dict[int, set[int]]:
    pages = defaultdict(set)
    for text_key, slot in _keyed_slots(wrapper):
        if text_key is not None:
            pages[text_key].update(slot.pages)
    return pages


def _emit_text_pages(batches: Batches) -> Batches:
    return _to_batches(
        _make_keyed_row(key, text=text_key, pages=list(pages))
        for *key, wrapper in _rows(batches, *_PART_KEY, "wrapper")
        for text_key, pages in _pages_by_text(_parse_wrapper(wrapper)).items()
    )


def _mark_wrappers(batches: Batches) -> Batches:
    def mark_wrapper(wrapper: Node, fixed_keys: set[int]) -> dict[str, str]:
        fixed_keys |= {
            text_key
            for text_key, pages in _pages_by_text(wrapper).items()
            if len(pages) >= WITNESSES
        }
        slots = (
            slot.as_fixed() if text_key in fixed_keys else slot
            for text_key, slot in _keyed_slots(wrapper)
        )
        marked_wrapper = mark_article(wrapper.with_contents(lambda _: next(slots)))
        return {
            "wrapper": json.dumps(marked_wrapper),
            "pattern": wrappers.pattern(wrapper),
        }

    return _to_batches(
        _make_keyed_row(
            key, **mark_wrapper(_parse_wrapper(wrapper), set(fixed_keys or ()))
        )
        for *key, wrapper, fixed_keys in _rows(batches, *_PART_KEY, "wrapper", "fixed")
    )


def _extract_batches(batches: Batches, sent: Broadcast) -> Batches:
    """Extract each page's text using the wrapper from the ``sent`` broadcast or joined to its row."""
    for batch in _split_batches(batches):
        texts = []
        for host, html, joined_wrapper in _rows([batch], "host", "html", "wrapper"):
            page = parse_page(html)
            part_wrappers = sent.value.get(
                (host, _template_key(page.shape)), [joined_wrapper]
            )
            texts.append(
                _apply_wrapper(
                    page, part_wrappers[_assign_part(page.shape, len(part_wrappers))]
                )
            )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )

"""Classify a wrapper's text slots as article content or boilerplate."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import xxhash

from foldersift.llm.html_tokens import (
    FLOW_TAGS,
    HEADING_TAGS,
    TEXT,
    Block,
    is_boilerplate,
)
from foldersift.llm.wrappers import Node

# Minimum number of distinct pages with identical text for it to count as fixed template text.
WITNESSES = 4

_PROSE_TAGS = HEADING_TAGS | {TEXT, "p", "pre", "blockquote"}
_BYLINE_PATTERN = re.compile("author|byline|credit|date|meta")


class Slot(NamedTuple):
    """Text statistics for a slot. ``literal`` is the text's hash, or ``None`` if pages differ."""

    chars: int
    link_chars: int
    literal: int | None
    pages: Sequence[int]
    n_pages: int = 1

    @classmethod
    def of(cls, blocks: Sequence[Block], page: int) -> "Slot":
        text = "\n".join(block.text for block in blocks)
        link_chars = sum(block.link_chars for block in blocks)
        return cls(
            len(text), link_chars, xxhash.xxh3_64_intdigest(text.encode()), [page]
        )

    def __add__(self, other: "Slot") -> "Slot":
        literal = self.literal if self.literal == other.literal else None
        pages = (
            [] if literal is None else sorted({*self.pages, *other.pages})[:WITNESSES]
        )
        char_counts = self.chars + other.chars, self.link_chars + other.link_chars
        return Slot(*char_counts, literal, pages, self.n_pages + other.n_pages)

    @property
    def is_fixed(self) -> bool:
        return len(self.pages) >= WITNESSES

    def as_fixed(self) -> "Slot":
        """Return a copy marked as fixed, for text that occurs on enough pages elsewhere."""
        return self._replace(pages=range(WITNESSES))


def mark_article(wrapper: Node) -> Node:
    """Return the wrapper with each slot's content replaced by an is-article flag.

    Descend into the container with most of the text that varies between pages, stopping at an
    ``article`` or when no child dominates. That subtree is included, except for boilerplate, link
    lists, template text and comment threads after the last paragraph. Headlines preceding the
    subtree are also included, along with the lead and body continuations that follow them.
    """
    main_index = _find_main_child(wrapper)
    if main_index is None:
        has_variable_text = any(
            not slot.is_fixed for slot in _collect_content_slots(wrapper)
        )
        return _mark_region(wrapper, keep_fixed=not has_variable_text)
    article_indices = {
        main_index,
        *_find_lead_and_continuations(wrapper.children, main_index),
    }
    children = (
        (
            mark_article(child)
            if i in article_indices
            else _mark_headlines(child, i < main_index)
        )
        for i, child in enumerate(wrapper.children)
    )
    return wrapper._replace(children=tuple(children))


def _find_main_child(node: Node) -> int | None:
    """Return the index of the child containing the article, or ``None`` if it is ``node``."""
    weights = [_content_weight(child) for child in node.children]
    pairs = list(zip(node.children, weights, strict=True))
    prose_weight = sum(
        weight for child, weight in pairs if child.tag in _PROSE_TAGS - HEADING_TAGS
    )
    if node.tag == "article" or not any(weights):
        return None
    declared = [
        i for i, pair in enumerate(pairs) if _is_declared_article(*pair, weights)
    ]
    with_headline = [i for i in declared if _has_headline(node.children[i])]
    main_index = max(
        with_headline or declared or range(len(weights)), key=weights.__getitem__
    )
    is_dominant = (
        weights[main_index] > sum(weights) / 2 and prose_weight < sum(weights) / 10
    )
    child = node.children[main_index]
    is_container = not child.repeats and child.tag not in FLOW_TAGS
    return main_index if is_container and (declared or is_dominant) else None


def _find_lead_and_continuations(
    siblings: Sequence[Node], main_index: int
) -> list[int]:
    """Return indices of siblings after a headline that are a lead or share the body's label."""
    body = siblings[main_index]
    headlines = [i for i in range(main_index) if siblings[i].tag == "h1"]
    if (
        not headlines
        or not _has_headline(siblings[headlines[-1]])
        or _has_headline(body)
    ):
        return []
    has_specific_label = " " in body.label or body.tag == "section"

    def is_article_part(i: int) -> bool:
        tags = {child.tag for child in siblings[i].children}
        if not tags <= FLOW_TAGS or not (weight := _content_weight(siblings[i])):
            return False
        is_lead = i < main_index and "p" in tags and weight > _content_weight(body) / 10
        return is_lead or (has_specific_label and siblings[i].label == body.label)

    return list(filter(is_article_part, range(headlines[-1] + 1, len(siblings))))


def _has_headline(node: Node) -> bool:
    headings = (elem for elem in node.walk() if elem.tag == "h1")
    return any(
        not slot.is_fixed
        for heading in headings
        for slot in _collect_content_slots(heading)
    )


def _is_declared_article(
    node: Node, weight: float, sibling_weights: Sequence[float]
) -> bool:
    """Return whether the node has article markup and over a fifth of the total content weight."""
    tags = {elem.tag for elem in node.walk()}
    has_article_markup = not tags.isdisjoint(("article", "main")) or {"h1", "p"} <= tags
    return has_article_markup and weight > sum(sibling_weights) / 5


def _content_weight(node: Node) -> float:
    """Count non-link characters, down-weighting fixed text and repeated records like comments."""
    if node.label == TEXT:
        slot = node.content
        return (slot.chars - slot.link_chars) * (0.01 if slot.is_fixed else 1)
    if _is_boilerplate(node):
        return 0
    is_record = node.repeats and len(node.children) > 1 and node.tag not in _PROSE_TAGS
    return sum(map(_content_weight, node.children)) * (0.25 if is_record else 1)


def _is_boilerplate(node: Node) -> bool:
    """Check for boilerplate, ignoring class names and forms that wrap the main content."""
    if not is_boilerplate(node.label):
        return False
    tags = {elem.tag for elem in node.walk()}
    has_repeated_paragraphs = any(
        elem.tag == "p" and elem.repeats for elem in node.walk()
    )
    contains_article = {"h1", "p"} <= tags and (
        has_repeated_paragraphs or node.tag == "form" or "article" in tags
    )
    return not ("main" in tags or contains_article)


def _is_comment_thread(node: Node) -> bool:
    """Return whether a container has repeated records without headings, typical of comments."""
    records = (
        elem for elem in node.walk() if elem.repeats and elem.tag in ("div", "article")
    )
    return node.tag not in FLOW_TAGS and any(
        len(record.children) > 1
        and HEADING_TAGS.isdisjoint(elem.tag for elem in record.walk())
        for record in records
    )


def _collect_content_slots(node: Node) -> list[Slot]:
    if node.label == TEXT:
        return [node.content]
    return [
        slot
        for child in node.children
        if not _is_boilerplate(child)
        for slot in _collect_content_slots(child)
    ]


def _mark_region(node: Node, keep_fixed: bool, in_body: bool = False) -> Node:
    """Mark the article slots in a subtree.

    Within the body of an ``article`` element, headings and plain prose are kept even if fixed.
    """
    if node.label == TEXT:
        return node._replace(content=keep_fixed or not node.content.is_fixed)
    in_body = in_body or node.tag == "article"
    node_slots = _collect_content_slots(node)
    is_aside = _flag_asides(node)
    n_pages = max((slot.n_pages for slot in node_slots), default=0)
    n_chars = sum(slot.chars for slot in node_slots)
    children = []
    for i, child in enumerate(node.children):
        slots, is_header = (
            _collect_content_slots(child),
            node.tag != "html" and "header" in child.label,
        )
        if is_aside[i] and is_header and in_body:
            children.append(_mark_article_header(child))
        elif is_aside[i]:
            children.append(_mark_headlines(child, is_header, even_in_furniture=True))
        else:
            introduces_content = (
                child.tag == "h1"
                or child.loop is not None
                or not all(is_aside[i + 1 :])
            )
            is_plain = child.label in FLOW_TAGS and child.label != TEXT
            is_prose = introduces_content if child.tag in HEADING_TAGS else is_plain
            # Plain prose found on a minority of pages is fixed only because they are duplicates.
            is_duplicate = child.label in FLOW_TAGS and all(
                2 * slot.n_pages < n_pages for slot in slots
            )
            has_variable_text = not all(slot.is_fixed for slot in slots)
            contains_body = in_body and (
                has_variable_text or 2 * sum(slot.chars for slot in slots) > n_chars
            )
            child_keep_fixed = keep_fixed or is_duplicate or (in_body and is_prose)
            children.append(_mark_region(child, child_keep_fixed, contains_body))
    return node._replace(children=tuple(children))


def _flag_asides(node: Node) -> list[bool]:
    """Flag each child that is boilerplate, a link list or a trailing comment thread."""
    paragraphs = [
        i for i, elem in enumerate(node.children) if elem.tag == "p" and elem.repeats
    ]
    return [
        _is_boilerplate(child)
        or (bool(paragraphs) and i > paragraphs[-1] and _is_comment_thread(child))
        or (
            child.tag not in _PROSE_TAGS
            and _is_link_heavy(_collect_content_slots(child))
        )
        for i, child in enumerate(node.children)
    ]


def _is_link_heavy(slots: Sequence[Slot]) -> bool:
    return sum(slot.link_chars for slot in slots) > 0.6 * sum(
        slot.chars for slot in slots
    )


def _mark_article_header(header: Node) -> Node:
    """Mark an article header's titles (even if linked) and lead as content, excluding bylines."""

    def mark(node: Node) -> Node:
        if (
            node.label == TEXT
            or _is_boilerplate(node)
            or _BYLINE_PATTERN.search(node.label)
        ):
            return node.with_contents(lambda slot: False)
        if node.tag in HEADING_TAGS or node.tag == "p":
            return node.with_contents(
                lambda slot: node.tag == "h1"
                or not (slot.is_fixed or _is_link_heavy([slot]))
            )
        return _mark_article_header(node)

    return header._replace(children=tuple(map(mark, header.children)))


def _mark_headlines(
    node: Node, keep_headlines: bool, even_in_furniture: bool = False
) -> Node:
    if (
        not keep_headlines
        or node.label == TEXT
        or (_is_boilerplate(node) and not even_in_furniture)
    ):
        return node.with_contents(lambda slot: False)
    if node.tag == "h1":
        return node.with_contents(
            lambda slot: not slot.is_fixed and not slot.link_chars
        )
    return node._replace(
        children=tuple(_mark_headlines(child, True) for child in node.children)
    )

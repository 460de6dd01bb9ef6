"""Union-free regular expressions over tags and text slots, inferred by aligning pages.

Each page starts as an expression that matches only that page. Aligning two expressions produces
one that matches the pages of both: a node found on only one side becomes a repeat of a similar
nearby node, or is marked optional (Crescenzi, Mecca and Merialdo, 2001). The result can be aligned
again, so the pages of a host can be merged in any grouping.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import Any, NamedTuple

import xxhash

from foldersift.llm.html_tokens import FLOW_TAGS, HEADING_TAGS, TEXT, Shape, tag_of

# Above this count, siblings are treated as a list: similar nodes collapse even without a mismatch.
_CROWD = 16

_SUFFIXES = re.compile(r"[-_0-9]\S*")
_SLUGS = re.compile(r"[-_]\S*")


class Node(NamedTuple):
    """An HTML element or a text slot, whose ``content`` can be any value that supports ``+``.

    Siblings with the same ``loop`` number form a repeated group. ``repeats`` is true if the node
    itself occurred more than once among its siblings.
    """

    label: str
    children: tuple["Node", ...] = ()
    content: Any = None
    optional: bool = False
    repeats: bool = False
    loop: int | None = None

    @property
    def tag(self) -> str:
        return tag_of(self.label)

    def walk(self) -> Iterator["Node"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def with_contents(self, transform: Callable[[Any], Any]) -> "Node":
        if self.label == TEXT:
            return self._replace(content=transform(self.content))
        return self._replace(
            children=tuple(child.with_contents(transform) for child in self.children)
        )


def build_expression(shape: Shape, slot_ids: Iterator[int]) -> Node:
    """Build the expression for one page. Each slot holds the IDs of the page slots it matches."""
    if shape.label == TEXT:
        node = Node(TEXT, content=(next(slot_ids),))
    else:
        children = [build_expression(child, slot_ids) for child in shape.children]
        node = Node(shape.label, _collapse_repeats([(child, ()) for child in children]))
    return node._replace(repeats=shape.repeats)


def generalise(ours: Node, theirs: Node) -> Node:
    """Merge two expressions into one that matches whatever either does, keeping the first label."""
    siblings = []
    for pair in _align(ours.children, theirs.children):
        node = (
            generalise(*pair)
            if all(pair)
            else (pair[0] or pair[1])._replace(optional=True)
        )
        loops = [
            (side, n.loop) for side, n in enumerate(pair) if n and n.loop is not None
        ]
        siblings.append((node, loops))
    return Node(
        ours.label,
        _collapse_repeats(siblings),
        ours.content + theirs.content if ours.label == TEXT else None,
        ours.optional or theirs.optional,
        ours.repeats or theirs.repeats,
    )


def match(wrapper: Node, page: Node) -> Iterator[tuple[Any, Any]]:
    """Yield ``(wrapper content, page content)`` for each page slot that matches a wrapper slot."""
    if page.label == TEXT:
        yield wrapper.content, page.content
    for wrapper_node, page_node in _align(wrapper.children, page.children):
        if page_node and not wrapper_node:
            candidates = (
                child
                for child in wrapper.children
                if _stem_key(child) == _stem_key(page_node)
            )
            wrapper_node = max(
                candidates, key=partial(_similarity, page_node), default=None
            )
        if page_node and wrapper_node:
            yield from match(wrapper_node, page_node)


def get_template_key(page: Node) -> str:
    """Return the path to the page's main heading, which identifies its template within a host.

    The main heading is the last ``h1`` or, if there is none, the first heading of the highest rank.
    """
    headings = list(_heading_paths(page))
    top_tag = min((tag for tag, _ in headings), default=None)
    top_paths = [path for tag, path in headings if tag == top_tag] or [""]
    return top_paths[-1 if top_tag == "h1" else 0]


def ways(node: Node, parent_hash: int = 0) -> Iterator[tuple[int, Node]]:
    """Yield ``(path hash, node)`` in pre-order. Path hashes are stable across wrappers."""
    tag, names = _stem_key(node)
    path_hash = (
        xxhash.xxh3_64_intdigest(" ".join([tag, *sorted(names)]).encode(), parent_hash)
        >> 1
    )
    yield path_hash, node
    for child in node.children:
        yield from ways(child, path_hash)


def pattern(node: Node) -> str:
    """Render the expression as a string, such as ``<ul>(<li>#text</li>)+</ul>``."""
    parts = []
    for loop, members in groupby(node.children, key=attrgetter("loop")):
        rendered = "".join(map(pattern, members))
        parts.append(rendered if loop is None else f"({rendered})+")
    rendered = (
        TEXT if node.label == TEXT else f"<{node.label}>{''.join(parts)}</{node.tag}>"
    )
    return f"({rendered})?" if node.optional else rendered


def from_json(text: str) -> Node:
    def build_node(label: str, children: list, *rest: Any) -> Node:
        return Node(label, tuple(build_node(*child) for child in children), *rest)

    return build_node(*json.loads(text))


def _heading_paths(node: Node, path: str = "") -> Iterator[tuple[str, str]]:
    name_counts = Counter()
    for child in node.children:
        if child.tag in HEADING_TAGS:
            yield child.tag, path
        elif child.children:
            name = ".".join(dict.fromkeys(_SLUGS.sub("", child.label).split()))
            name_counts[name] += 1
            yield from _heading_paths(child, f"{path}/{name}[{name_counts[name]}]")


def _structure_key(node: Node, depth: int = 2) -> Hashable:
    """Return a key made of the node's label and, for containers, the set of its children's keys."""
    if not depth or node.tag in FLOW_TAGS:
        return node.label
    return node.label, frozenset(
        _structure_key(child, depth - 1) for child in node.children
    )


def _first_child_key(node: Node) -> Hashable:
    return node.label, node.children and node.children[0].label


def _stem_key(node: Node) -> Hashable:
    """Return a key without page-specific suffixes, so ``post-first`` matches ``post-next``."""
    return node.tag, frozenset(_SUFFIXES.sub("", node.label).split()[1:])


def _similarity(part: Node, known: Node) -> tuple[bool, ...]:
    return (
        known.label == part.label,
        known.repeats,
        _structure_key(known) == _structure_key(part),
    )


def _align(
    ours: Sequence[Node],
    theirs: Sequence[Node],
    keys: Sequence[Callable[[Node], Hashable]] = (
        _structure_key,
        _first_child_key,
        attrgetter("label"),
        _stem_key,
    ),
) -> Iterator[tuple[Node | None, Node | None]]:
    """Align siblings in order by the strictest key, falling back to looser keys in the gaps."""
    if not (ours and theirs and keys):
        yield from ((node, None) for node in ours)
        yield from ((None, node) for node in theirs)
        return
    matcher = SequenceMatcher(
        None, [*map(keys[0], ours)], [*map(keys[0], theirs)], autojunk=False
    )
    for opcode, our_start, our_end, their_start, their_end in matcher.get_opcodes():
        segments = ours[our_start:our_end], theirs[their_start:their_end]
        yield from (
            zip(*segments, strict=True)
            if opcode == "equal"
            else _align(*segments, keys[1:])
        )


def _collapse_repeats(
    siblings: Sequence[tuple[Node, Sequence[Hashable]]],
) -> tuple[Node, ...]:
    """Merge each repeat into its first occurrence, given ``(node, previous loop IDs)`` pairs."""
    nodes: list[Node] = []
    last_index_by_key: dict[Hashable, int] = {}
    loop_starts: dict[Hashable, int] = {}
    loops: list[range] = []
    for node, old_loops in siblings:
        key = _structure_key(node)
        start = last_index_by_key.get(key)
        if start is not None and (
            len(siblings) > _CROWD or _starts_repeat(nodes[start:], node)
        ):
            optional = nodes[start].optional and node.optional
            nodes[start] = generalise(nodes[start], node)._replace(
                optional=optional, repeats=True
            )
        else:
            start = last_index_by_key[key] = len(nodes)
            nodes.append(node._replace(loop=None))
        if nodes[start].repeats or old_loops:
            start = min(
                [start, *(loop_starts.setdefault(loop, start) for loop in old_loops)]
            )
            while loops and loops[-1].stop > start:
                start = min(start, loops.pop().start)
            loops.append(range(start, len(nodes)))
    for loop in loops:
        for index in loop:
            optional = nodes[index].optional or len(loop) > 1
            nodes[index] = nodes[index]._replace(loop=loop.start, optional=optional)
    return tuple(nodes)


def _starts_repeat(preceding: Sequence[Node], node: Node) -> bool:
    """Check whether ``node``, which matches ``preceding[0]``, starts a repeat of ``preceding``."""
    mismatched = preceding[0].optional or node.optional
    return node.tag in FLOW_TAGS or (
        mismatched and all(n.optional for n in preceding[1:])
    )

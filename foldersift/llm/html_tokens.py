"""Parse HTML into a balanced stream of block tags and text, tolerating malformed markup."""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

TEXT = "#text"

# Elements that do not interrupt a text block.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label link
    mark meta nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var
    wbr""".split()
)
# Elements that end a block and are either void or wrap the whole page.
BREAK_TAGS = frozenset("area base body br col embed head hr html param track".split())
# Elements that always end a block. Unknown elements do so only outside running text.
BLOCK_TAGS = BREAK_TAGS | frozenset(
    """address article aside audio blockquote button canvas caption center dd details dialog dir div
    dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu
    nav object ol optgroup option p pre search section select summary table tbody td tfoot th thead
    tr ul video""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that make up running text, in any number and order.
FLOW_TAGS = HEADING_TAGS | {
    TEXT,
    *"blockquote dd dl dt figcaption figure li ol p pre ul".split(),
}

# Tags that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)

# Words in class names, ids and roles that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer header hidden masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    search share sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)

# Boilerplate words that can also name a section's topic, and those that mark an advert.
_TOPICAL_WORDS = frozenset(
    "alert copyright header menu modal navigation related search share social widget".split()
)
_ADVERT_WORDS = frozenset("ad ads advert advertisement promo sponsor sponsored".split())

# Inline void elements, and inline elements whose content is kept verbatim.
_VOID_TAGS = frozenset("img input link meta source wbr".split())
_CODE_TAGS = frozenset("code kbd samp".split())

# Inline elements that can also act as boilerplate containers between blocks.
_BOX_TAGS = frozenset("a ins label small span".split())

# The open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# To bound the depth of a shape, a container with this many levels both above and below it is
# flattened into its parent, unless it adds a new landmark hint.
_MAX_DEPTH = 60
_MAX_HEIGHT = 30
_LANDMARK_TAGS = BOILERPLATE_TAGS | {"article", "h1", "main"}

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|svg|iframe)(?=[\s>])[^>]*+(?<!/)
        .*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")
_NUMERIC_ID = re.compile(r"[-_]\d+|\d{3,}")
_STATE_CLASS = re.compile(r" (?:has|with|no|is|category|tag)-\S+")
_BYLINE = re.compile(
    r"(?i)(?:by|von|par|por|written|posted|published|updated)\b.{0,99}(?<![.!?])"
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Shape(NamedTuple):
    """An element's structure without text. ``label`` is its tag, then its classes, id and role."""

    label: str
    children: tuple["Shape", ...] = ()
    repeats: bool = False


class Block(NamedTuple):
    position: int
    text: str
    link_chars: int


class Page(NamedTuple):
    """A parsed page. ``slots`` holds the blocks for each text node of ``shape``, in order."""

    shape: Shape
    slots: list[list[Block]]


_TEXT_SHAPE = Shape(TEXT)


def tag_of(label: str) -> str:
    return label.partition(" ")[0]


@lru_cache(maxsize=4096)
def names_furniture(label: str) -> bool:
    return bool(_boilerplate_words(label))


def is_boilerplate(label: str) -> bool:
    return tag_of(label) in BOILERPLATE_TAGS or names_furniture(label)


def parse_page(source: str) -> Page:
    """Parse HTML, decoding character references, collapsing whitespace and dropping empty elements.

    Boilerplate without an ``h1`` or a ``main`` has no article content, so it collapses to one slot.
    """
    parser = _PageParser()
    parts = _MARKUP.split(source)
    for i in range(0, len(parts) - 1, 5):
        text, _, closing, tag, attributes = parts[i : i + 5]
        if text:
            parser.text(text)
        if tag:
            parser.tag(tag.lower(), attributes, bool(closing))
    parser.text(parts[-1])
    return parser.page()


class _Element:
    """A parsed element. ``height`` is the number of element levels nested inside it."""

    def __init__(self, tag: str, label: str):
        self.tag, self.label = tag, label
        self.parts: list[_Element | Block] = []
        self.height = 0
        self.may_hold_article = tag in ("h1", "main")
        self.is_one_slot = False


class _Siblings:
    """Collects a shape's children, merging consecutive identical ones into one repeating child."""

    def __init__(self):
        self.children: list[Shape] = []
        self.slots: list[list[Block]] = []

    def add(self, shape: Shape, slots: list[list[Block]]) -> None:
        is_repeat = self.children and self.children[-1][:2] == shape[:2]
        # Unnamed containers may be distinguishable only by position, so they are not merged.
        if is_repeat and (shape.label in FLOW_TAGS or " " in shape.label):
            self.children[-1] = Shape(shape.label, shape.children, True)
            for slot, new_blocks in zip(self.slots[-len(slots) :], slots, strict=True):
                slot += new_blocks
        else:
            self.children.append(shape)
            self.slots += slots


class _PageParser:
    def __init__(self):
        self._open = [_Element("", "html")]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._n_blocks = 0
        self._in_link = self._in_code = False
        self._muting: list[str] = []

    def text(self, text: str) -> None:
        if self._muting:
            return
        self._pieces.append(
            html.unescape(_LONG_REFERENCE.sub(_truncate_char_reference, text))
        )
        if self._in_link:
            self._link_chars += len(self._pieces[-1].strip())

    def tag(self, tag: str, attributes: str, closing: bool) -> None:
        if tag not in BLOCK_TAGS and self._runs_on(tag, attributes, closing):
            self._inline_tag(tag, attributes, closing)
            return
        self._end_block()
        if closing:
            self._close(tag)
        elif tag not in BREAK_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_element()
            if not attributes.endswith("/"):
                self._n_open[tag] += 1
                self._open.append(
                    _Element(tag, _label(tag, attributes) if attributes else tag)
                )

    def page(self) -> Page:
        self._end_block()
        while len(self._open) > 1:
            self._end_element()
        return _build_page(self._open[0])

    def _runs_on(self, tag: str, attributes: str, closing: bool) -> bool:
        if tag in INLINE_TAGS:
            return not (tag in _BOX_TAGS and self._is_box(tag, attributes, closing))
        if closing:
            return not self._n_open[tag]
        return self._open[-1].tag in FLOW_TAGS or self._has_text()

    def _inline_tag(self, tag: str, attributes: str, closing: bool) -> None:
        """Track link state, and skip adverts and hidden text until the element or block ends."""
        if self._muting:
            if tag == self._muting[0]:
                self._muting = self._muting[1:] if closing else [*self._muting, tag]
        elif attributes and not closing and self._intrudes(tag, attributes):
            self._muting = [tag]
        elif tag == "a":
            self._in_link = not closing and "href" in attributes.lower()
        elif tag in _CODE_TAGS:
            self._in_code = not closing

    def _intrudes(self, tag: str, attributes: str) -> bool:
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            or self._in_code
            or self._n_open["pre"]
        ):
            return False
        return _is_advert_or_hidden(_label(tag, attributes))

    def _has_text(self) -> bool:
        return any(fragment.strip() for fragment in reversed(self._pieces))

    def _is_box(self, tag: str, attributes: str, closing: bool) -> bool:
        """Return whether an inline tag opens or closes boilerplate outside running text."""
        if closing:
            return self._open[-1].tag == tag and not self._muting
        if self._open[-1].tag in FLOW_TAGS or not names_furniture(
            _label(tag, attributes)
        ):
            return False
        return not self._has_text()

    def _close(self, tag: str) -> None:
        self._in_link = False
        if n_open := self._n_open[tag]:
            while self._n_open[tag] == n_open:
                self._end_element()

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block = Block(self._n_blocks, text, min(self._link_chars, len(text)))
            self._open[-1].parts.append(block)
            self._n_blocks += 1
        self._pieces, self._link_chars, self._muting = [], 0, []

    def _end_element(self) -> None:
        element = self._open.pop()
        self._n_open[element.tag] -= 1
        if element.parts:
            parent = self._open[-1]
            if self._n_open["article"]:
                element.label = _label_in_article(element, parent)
            if is_boilerplate(element.label) and not element.may_hold_article:
                element.is_one_slot, element.height = True, 0
            parent.parts.append(element)
            parent.height = max(parent.height, element.height + 1)
            parent.may_hold_article |= element.may_hold_article


def _build_page(
    element: _Element, depth: int = 1, seen_hints: frozenset[str] = frozenset()
) -> Page:
    """Convert an element tree to a page, flattening deeply nested containers.

    ``seen_hints`` holds the landmark hints that already exempted an ancestor from flattening.
    """
    siblings, stack = _Siblings(), element.parts[::-1]
    while stack:
        part = stack.pop()
        if isinstance(part, Block):
            siblings.add(_TEXT_SHAPE, [[part]])
        elif element.is_one_slot:
            stack += reversed(part.parts)
        elif depth < _MAX_DEPTH or part.height < _MAX_HEIGHT:
            siblings.add(*_build_page(part, depth + 1, seen_hints))
        elif new_hints := _landmark_hints(part) - seen_hints:
            siblings.add(*_build_page(part, depth + 1, seen_hints | new_hints))
        else:
            stack += reversed(part.parts)
    return Page(Shape(element.label, tuple(siblings.children)), siblings.slots)


def _label_in_article(element: _Element, parent: _Element) -> str:
    """Return the label, marking header bylines and dropping boilerplate names used as topics."""
    first = element.parts[0]
    if (
        "header" in parent.label
        and isinstance(first, Block)
        and element.tag not in HEADING_TAGS
    ):
        return element.label + " byline" * bool(_BYLINE.fullmatch(first.text))
    if (
        not names_furniture(element.label)
        or _boilerplate_words(element.label) - _TOPICAL_WORDS
    ):
        return element.label
    if element.tag in BOILERPLATE_TAGS or not _looks_like_section(element):
        return element.label
    names = (
        name for name in element.label.split()[1:] if not names_furniture(f"div {name}")
    )
    return " ".join([element.tag, *names])


def _looks_like_section(element: _Element) -> bool:
    """Check for a heading, or a subheading with paragraphs, with no link-only blocks."""
    tags = [part.tag if isinstance(part, _Element) else TEXT for part in element.parts]
    has_body = "p" in tags or (len(tags) == 1 and "header" in element.label)
    if element.tag not in HEADING_TAGS and not (
        tags[0] in HEADING_TAGS - {"h1"} and has_body
    ):
        return False
    stack = element.parts[1:]
    while stack:
        part = stack.pop()
        if isinstance(part, _Element):
            stack += part.parts
        elif part.link_chars > 0.8 * len(part.text):
            return False
    return True


@lru_cache(maxsize=4096)
def _is_advert_or_hidden(label: str) -> bool:
    return "hidden" in label.split() or not _ADVERT_WORDS.isdisjoint(
        _boilerplate_words(label)
    )


def _landmark_hints(element: _Element) -> set[str]:
    """Return the tag and label words that mark an element as an article or boilerplate."""
    return {f".{word}" for word in _boilerplate_words(element.label)} | {
        element.tag
    } & _LANDMARK_TAGS


def _boilerplate_words(label: str) -> frozenset[str]:
    return BOILERPLATE_WORDS.intersection(
        re.findall("[a-z]+", _STATE_CLASS.sub("", label))[1:]
    )


def _truncate_char_reference(reference: re.Match) -> str:
    """Truncate a numeric character reference to eight significant digits.

    Python rejects integer strings with thousands of digits, and eight are already out of range.
    """
    return f"&#0{reference[1].lstrip('0')[:8]}"


@lru_cache(maxsize=4096)
def _label(tag: str, attributes: str) -> str:
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    label_attrs = (
        ("class", "role")
        if tag in HEADING_TAGS or tag == "p"
        else ("class", "id", "role")
    )
    names = _NUMERIC_ID.sub(
        "", " ".join(values.get(name, "") for name in label_attrs)
    ).split()
    if "hidden" in values or _INVISIBLE.search(values.get("style", "")):
        names.append("hidden")
    return " ".join([tag, *sorted(set(names))])

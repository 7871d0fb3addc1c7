"""A lenient HTML tree builder that infers the tags the HTML standard allows authors to omit."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape


def tag_set(names: str) -> frozenset[str]:
    """Build a set of tag names from a whitespace-separated string."""
    return frozenset(names.split())


# Element categories, based on the HTML standard.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("dir menu ol ul")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("thead tbody tfoot")
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption tr")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _TABLE_PART_TAGS
    | tag_set(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main nav p pre search section summary table xmp"""
    )
)
_VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_FOREIGN_TAGS = tag_set("math svg")
_SCOPE_TAGS = tag_set("applet caption marquee object table td template th")
_CELL_CONTAINER_TAGS = ROW_GROUP_TAGS | tag_set("table tr")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (tag_set("li"), _SCOPE_TAGS | LIST_TAGS),
    "tr": (tag_set("caption tr"), tag_set("table template")),
    "option": (tag_set("option"), tag_set("select")),
    "optgroup": (tag_set("optgroup option"), tag_set("select")),
    "a": (tag_set("a"), _SCOPE_TAGS | BLOCK_TAGS),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _SCOPE_TAGS | tag_set("dl"))),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), tag_set("ruby"))),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | tag_set("caption"), tag_set("table template"))
    ),
    **dict.fromkeys(
        ROW_GROUP_TAGS, (ROW_GROUP_TAGS | tag_set("caption"), tag_set("table template"))
    ),
}
_PARAGRAPH_SCOPE_TAGS = _SCOPE_TAGS | tag_set("button")

# Each alternative matches to the end of the input if unterminated, so no position is scanned twice.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_LONG_NUMERIC_ENTITY = re.compile(r"&#([0-9]{9,})")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}


@dataclass(slots=True, eq=False)
class Element:
    """An element of the HTML tree. Text nodes are stored in ``children`` as strings, with entities decoded."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def _unescape_entities(text: str) -> str:
    """Decode HTML entities. Long decimal ones are truncated, as eight significant digits are already out of range."""
    if "&#" in text:
        text = _LONG_NUMERIC_ENTITY.sub(
            lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", text
        )
    return unescape(text)


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of a duplicate name."""
    return {
        name.lower(): _unescape_entities("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


class _OpenElementStack:
    """The stack of open elements, from the body to the current one. Amortized cost is independent of its depth."""

    def __init__(self, body: Element) -> None:
        # An inline element closed while a block inside it is still open leaves a None placeholder.
        self._path: list[Element | None] = [body]
        self._depths: dict[str, list[int]] = {}
        self._inline_depths: list[int] = []

    @property
    def current(self) -> Element:
        """The innermost open element."""
        return self._path[-1]

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            [0, *(depths[-1] for depths in map(self._depths.get, tags) if depths)]
        )

    def _find(
        self, target_tags: Collection[str], boundary_tags: Collection[str]
    ) -> int:
        """Return the depth of the innermost target element in scope, or 0 if there is none."""
        if self.current.tag in target_tags:
            return len(self._path) - 1
        depth = self._innermost(target_tags)
        return depth if depth and depth >= self._innermost(boundary_tags) else 0

    def _end_inline_from(self, depth: int) -> None:
        while self._inline_depths and self._inline_depths[-1] >= depth:
            inline_depth = self._inline_depths.pop()
            self._depths[self._path[inline_depth].tag].pop()
            self._path[inline_depth] = None
        while self._path[-1] is None:
            self._path.pop()

    def _end_from(self, depth: int) -> None:
        self._end_inline_from(depth)
        while len(self._path) > depth or self._path[-1] is None:
            if block := self._path.pop():
                self._depths[block.tag].pop()

    def _close(
        self, target_tags: Collection[str], boundary_tags: Collection[str]
    ) -> bool:
        """Close the element located by ``_find`` and its descendants. Return False if there is none."""
        depth = self._find(target_tags, boundary_tags)
        if depth:
            self._end_from(depth)
        return depth > 0

    def start(self, element: Element, self_closing: bool = False) -> None:
        """Insert an element after applying any end and start tags it implies."""
        tag = element.tag
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _PARAGRAPH_SCOPE_TAGS)
        if tag in HEADING_TAGS and self.current.tag in HEADING_TAGS:
            self._close(HEADING_TAGS, ())
        if tag in _TABLE_PART_TAGS and (
            depth := self._find(_CELL_CONTAINER_TAGS, _SCOPE_TAGS)
        ):
            self._end_from(depth + 1)
            if tag in CELL_TAGS and self.current.tag != "tr":
                self.start(Element("tr"))
            elif tag == "tr" and self.current.tag == "table":
                self.start(Element("tbody"))
        self.current.children.append(element)
        if tag not in _VOID_TAGS and not (
            self_closing and (tag in _FOREIGN_TAGS or self._innermost(_FOREIGN_TAGS))
        ):
            self._depths.setdefault(tag, []).append(len(self._path))
            if tag not in BLOCK_TAGS:
                self._inline_depths.append(len(self._path))
            self._path.append(element)

    def end(self, tag: str) -> None:
        """Apply an end tag. Unmatched end tags are ignored, except for ``</p>`` and ``</br>``."""
        if tag in ("p", "br"):
            if not self._close((tag,), _PARAGRAPH_SCOPE_TAGS):
                self.current.children.append(Element(tag))
        elif tag in _TABLE_PART_TAGS or tag in _SCOPE_TAGS:
            self._close((tag,), () if tag == "template" else ("table", "template"))
        elif tag in BLOCK_TAGS:
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                _IMPLIED_END_TAGS[tag][1] if tag == "li" else _SCOPE_TAGS,
            )
        elif depth := self._find((tag,), _SCOPE_TAGS):
            self._end_inline_from(depth)


def parse(html: str) -> tuple[Element, list[Element]]:
    """Parse a page and return its root and its ``style`` elements. Accepts any string and any nesting depth."""
    # These elements exist even when their tags are omitted. Head content is invisible wherever it appears.
    implied_elements = {tag: Element(tag) for tag in ("html", "head", "body")}
    implied_elements["html"].children.append(implied_elements["body"])
    stack = _OpenElementStack(implied_elements["body"])
    stylesheets = []
    pos = 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            stack.current.children.append(
                _unescape_entities(html[pos : markup.start()])
            )
        (slash, tag, attribute_text), pos = markup.groups(""), markup.end()
        tag = tag.lower()
        if tag in implied_elements:
            for name, value in _parse_attributes(
                "" if slash else attribute_text
            ).items():
                implied_elements[tag].attributes.setdefault(name, value)
        elif slash:
            stack.end(tag)
        elif tag:
            element = Element(
                tag, _parse_attributes(attribute_text) if attribute_text else {}
            )
            stack.start(element, attribute_text.endswith("/"))
            if tag in _RAW_TEXT_TAGS and stack.current is element:
                end = _RAW_TEXT_ENDS[tag].search(html, pos).start()
                content, pos = html[pos:end], end
                element.children.append(
                    _unescape_entities(content) if tag == "textarea" else content
                )
                stylesheets += [element] if tag == "style" else []
    stack.current.children.append(_unescape_entities(html[pos:]))
    return implied_elements["html"], stylesheets

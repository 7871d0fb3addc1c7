"""Remove content that a browser with scripting enabled would hide, based only on the page's own markup and CSS."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from cardmart.llm.html_tree import Element, tag_set

# Elements that are never rendered, or that only hold fallback content for unsupported features.
_HIDDEN_TAGS = tag_set(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript object rp script style template
    title video"""
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([a-z-]+)\s*+(!\s*+important)?"
)

# Media queries are evaluated against a desktop viewport of this width, in pixels.
SCREEN_WIDTH = 1280
_WIDTH_CONDITION = re.compile(
    r"\(\s*(min|max)-width\s*:\s*([0-9]*\.?[0-9]+)(px|r?em)\s*\)"
)
_PIXELS_PER_EM = 16

# Input types that display no text, and the default labels of button inputs.
_TEXTLESS_INPUTS = tag_set("checkbox color file hidden image radio range")
_BUTTON_LABELS = {"button": "", "reset": "Reset", "submit": "Submit"}

# Selector -> (property, is important) -> (source order, value) of the last such declaration.
_CssRules = dict[str, dict[tuple[str, bool], tuple[int, str]]]


def _matches_media_condition(condition: str) -> bool:
    if not (width_match := _WIDTH_CONDITION.fullmatch(condition)):
        return condition in ("", "all", "screen", "not print")
    pixels = float(width_match[2]) * (1 if width_match[3] == "px" else _PIXELS_PER_EM)
    return pixels <= SCREEN_WIDTH if width_match[1] == "min" else pixels >= SCREEN_WIDTH


def _matches_screen_media(media: str) -> bool:
    """Return whether a media query list matches the screen. Unsupported conditions count as not matching."""
    queries = (
        " ".join(query.split()).removeprefix("only ")
        for query in media.lower().split(",")
    )
    return any(
        all(map(_matches_media_condition, query.split(" and "))) for query in queries
    )


def _iter_screen_rules(stylesheets: Iterable[Element]) -> Iterator[tuple[str, str]]:
    """Yield the selectors and declarations of rules that are top-level or nested only in matching ``@media`` blocks."""
    for sheet in (
        sheet
        for sheet in stylesheets
        if _matches_screen_media(sheet.attributes.get("media", ""))
    ):
        depth, selectors = 0, ""
        for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub(" ", sheet.children[0])):
            if brace == "{" and not depth:
                selectors = text.rpartition(";")[2].strip()
                if selectors[:6].lower() == "@media" and _matches_screen_media(
                    selectors[6:]
                ):
                    continue
            elif brace == "}" and depth == 1 and not selectors.startswith("@"):
                yield selectors, text
            depth = depth + 1 if brace == "{" else max(depth - 1, 0)


def _parse_css_rules(stylesheets: Iterable[Element]) -> _CssRules:
    rules: _CssRules = {}
    for source_order, (selectors, declarations) in enumerate(
        _iter_screen_rules(stylesheets)
    ):
        matches = _DECLARATION.findall(declarations.lower())
        properties = {
            (name, bool(important)): (source_order, value)
            for name, value, important in matches
        }
        for selector in selectors.split(",") if properties else ():
            rules.setdefault(selector.strip(), {}).update(properties)
    return rules


def _compute_style(element: Element, rules: _CssRules) -> dict[str, str]:
    """Resolve an element's own ``display`` and ``visibility`` by importance, inline style, specificity, then order."""
    tag, attributes, declarations = element.tag, element.attributes, []
    if rules:
        class_selectors, id_selector = [
            f".{name}" for name in attributes.get("class", "").split()
        ], f"#{attributes.get('id', '')}"
        for selectors in (
            [tag],
            class_selectors,
            [tag + name for name in class_selectors],
            [id_selector],
            [tag + id_selector],
        ):
            sorted_entries = sorted(
                (entry, key)
                for selector in selectors
                for key, entry in rules.get(selector, {}).items()
            )
            declarations += [
                (name, value, important)
                for (_, value), (name, important) in sorted_entries
            ]
    if "style" in attributes:
        declarations += _DECLARATION.findall(attributes["style"].lower())
    style = (
        {"display": "none"}
        if "hidden" in attributes or tag == "dialog" and "open" not in attributes
        else {}
    )
    return style | {
        name: value
        for name, value, _ in sorted(
            declarations, key=lambda declaration: bool(declaration[2])
        )
    }


def _iter_options(select: Element) -> Iterator[Element]:
    stack = select.children[::-1]
    while stack:
        if isinstance(node := stack.pop(), Element):
            if node.tag == "option":
                yield node
            else:
                stack += reversed(node.children)


def _get_input_text(attributes: dict[str, str]) -> str:
    input_type = attributes.get("type", "").lower()
    if input_type in _BUTTON_LABELS:
        return attributes.get("value", _BUTTON_LABELS[input_type])
    if (
        input_type in _TEXTLESS_INPUTS
        or input_type == "password"
        and attributes.get("value")
    ):
        return ""
    return attributes.get("value") or attributes.get("placeholder", "")


def _get_rendered_children(element: Element) -> list[Element | str]:
    """Return the rendered children. A closed ``details`` shows only its summary, and a form control its value."""
    if element.tag == "details" and "open" not in element.attributes:
        return [
            child
            for child in element.children
            if isinstance(child, Element) and child.tag == "summary"
        ][:1]
    if element.tag == "select" and "multiple" not in element.attributes:
        options = list(_iter_options(element))
        return [option for option in options if "selected" in option.attributes][
            -1:
        ] or options[:1]
    return (
        [_get_input_text(element.attributes)]
        if element.tag == "input"
        else element.children
    )


def prune_hidden_nodes(
    root: Element, stylesheets: Iterable[Element]
) -> list[Element | str]:
    """Remove nodes hidden by tags, attributes or stylesheets and return the rest. Modifies the tree in place.

    The supported CSS selectors are ``tag``, ``.class``, ``#id``, ``tag.class`` and ``tag#id``.
    Text hidden only by an unsupported selector is kept.
    """
    rules = _parse_css_rules(stylesheets)
    document = Element("", children=[root])
    stack = [(document, True)]
    while stack:
        (element, is_visible), rendered_children = stack.pop(), []
        for child in _get_rendered_children(element):
            if isinstance(child, str):
                rendered_children.append(child if is_visible else " ")
            elif (
                child.tag not in _HIDDEN_TAGS
                and (style := _compute_style(child, rules)).get("display") != "none"
            ):
                visibility = style.get("visibility")
                stack.append(
                    (
                        child,
                        visibility == "visible"
                        or is_visible
                        and visibility not in ("hidden", "collapse"),
                    )
                )
                rendered_children.append(child)
        element.children = rendered_children
    return document.children

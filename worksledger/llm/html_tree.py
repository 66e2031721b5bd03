"""A lenient HTML tree builder that handles implied tags and the CSS rules that hide content.

It follows the HTML standard wherever that affects the visibility or position of text, and runs in
linear time on any input.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

# As in browsers, elements nested beyond the depth limit become siblings. Their text is kept.
MAX_DEPTH = 128


def _make_tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = _make_tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _make_tag_set("dir menu ol ul")
CELL_TAGS = _make_tag_set("td th")
ROW_GROUP_TAGS = _make_tag_set("tbody tfoot thead")
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _make_tag_set("caption tr")
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    _make_tag_set(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main nav p pre search section summary table xmp"""
    ),
)
VOID_TAGS = _make_tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _make_tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
NON_RENDERED_TAGS = _make_tag_set(
    "audio canvas datalist iframe noembed noframes noscript rp script style svg template title video"
)
# These tags affect neither the text nor its layout, so they can be skipped.
IGNORED_TAGS = _make_tag_set("body colgroup head html")

SCOPE_TAGS = CELL_TAGS | _make_tag_set("button caption object table template")
# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, SCOPE_TAGS | LIST_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, SCOPE_TAGS | BLOCK_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, {"table"})),
    "tr": ({"tr", "caption"}, {"table"}),
    **dict.fromkeys(ROW_GROUP_TAGS, (ROW_GROUP_TAGS | {"caption"}, {"table"})),
    "option": ({"option"}, {"select"}),
    "a": ({"a"}, SCOPE_TAGS | BLOCK_TAGS),
}

MARKUP_PATTERN = re.compile(
    r"""<(?: (?P<closing>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+ (?:"[^"]*+"? | '[^']*+'?)? )*+) >?
           | !-- (?: -?> | .*? (?:--!?> | \Z) )
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
CSS_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|opacity|white-space)\s*+:\s*+([\w.-]+)"
)
CSS_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
# Decimal character references this long are invalid, and Python raises an error when parsing very long ones.
OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{20,};?")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


class Page:
    """A parsed HTML page with its ``root`` element, ``title`` and the CSS rules that control visibility."""

    def __init__(self, html: str):
        self.root, self.title = Element("body"), None
        self._open, self._rules = [self.root], {}
        position = 0
        while match := MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            tag = (match["tag"] or "").lower()
            if match["closing"]:
                self._end(tag)
            elif tag and tag not in IGNORED_TAGS:
                self._start(tag, match["attributes"])
                if tag in RAW_TEXT_TAGS:
                    start = position
                    position = RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                    self._add_raw_text(tag, html[start:position])
        self._add_text(html[position:])

    def style(self, element: Element) -> dict[str, str]:
        """Resolve an element's style by applying defaults, then tag, class and id rules, then inline styles."""
        tag, attributes = element.tag, element.attributes
        is_hidden = (
            tag in NON_RENDERED_TAGS
            or "hidden" in attributes
            or (tag == "dialog" and "open" not in attributes)
        )
        style = {"display": "none"} if is_hidden else {}
        if tag in NON_RENDERED_TAGS:
            return style
        if self._rules:
            class_selectors = (
                f".{name}" for name in attributes.get("class", "").split()
            )
            for selector in (tag, *class_selectors, f"#{attributes.get('id', '')}"):
                style.update(self._rules.get(selector, ()))
        if "style" in attributes:
            style.update(CSS_DECLARATION_PATTERN.findall(attributes["style"].lower()))
        return style

    def _start(self, tag: str, attributes: str = "") -> None:
        if tag in TABLE_PART_TAGS and not any(
            element.tag == "table" for element in self._open
        ):
            return
        if tag in BLOCK_TAGS:
            self._close({"p"}, SCOPE_TAGS)
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        parent_tag = self._open[-1].tag
        if tag == "tr" and parent_tag == "table":
            self._start("tbody")
        elif tag in CELL_TAGS and (
            parent_tag == "table" or parent_tag in ROW_GROUP_TAGS
        ):
            self._start("tr")
        # Iterate in reverse so the first occurrence of a duplicate attribute takes precedence.
        parsed_attributes = {
            name.lower(): "".join(value)
            for name, *value in reversed(ATTRIBUTE_PATTERN.findall(attributes))
        }
        element = Element(tag, parsed_attributes)
        del self._open[MAX_DEPTH:]
        self._open[-1].children.append(element)
        if tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._open.append(element)

    def _end(self, tag: str) -> None:
        if tag == self._open[-1].tag and len(self._open) > 1:
            self._open.pop()
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._close({tag}, {"table"})
        elif tag in BLOCK_TAGS or tag in SCOPE_TAGS or tag in NON_RENDERED_TAGS:
            if not self._close({tag}, SCOPE_TAGS) and tag == "p":
                self._open[-1].children.append(Element("p"))
        elif tag == "br":
            self._start("br")
        else:
            self._close({tag}, SCOPE_TAGS | BLOCK_TAGS)

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        """Close the innermost open element in ``tags`` and its descendants, unless a scope boundary comes first."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].tag
            if tag in tags:
                del self._open[depth:]
                return True
            if tag in boundary_tags:
                break
        return False

    def _add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(_decode_entities(text))

    def _add_raw_text(self, tag: str, text: str) -> None:
        if tag == "style":
            self._add_rules(text)
        elif (
            tag == "title"
            and self.title is None
            and not any(element.tag == "svg" for element in self._open)
        ):
            self.title = " ".join(_decode_entities(text).split())
        elif tag not in NON_RENDERED_TAGS:
            self._open[-1].children.append(
                text if tag == "xmp" else _decode_entities(text)
            )

    def _add_rules(self, stylesheet: str) -> None:
        """Record a stylesheet's rules, skipping print stylesheets and rules nested in conditional at-rules."""
        if self._open[-1].attributes.get("media", "").lower() == "print":
            return
        tokens = re.split("([{}])", CSS_COMMENT_PATTERN.sub("", stylesheet))
        depth = 0
        for selectors, brace, body in zip(tokens[::2], tokens[1::2], tokens[2::2]):
            depth = depth + 1 if brace == "{" else max(depth - 1, 0)
            if (
                brace == "{"
                and depth == 1
                and (
                    declarations := dict(CSS_DECLARATION_PATTERN.findall(body.lower()))
                )
            ):
                for selector in selectors.rpartition(";")[2].split(","):
                    self._rules.setdefault(selector.strip(), {}).update(declarations)


def _decode_entities(text: str) -> str:
    return (
        unescape(OVERSIZED_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )

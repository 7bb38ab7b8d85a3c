"""A lenient HTML parser that infers the tags the HTML standard allows authors to omit."""

import html
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field

# Elements nested beyond this depth become siblings, as in browsers, to prevent stack overflow.
MAX_DEPTH = 160


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard's parsing rules.
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("dir menu ol ul")
ROW_GROUP_TAGS = tag_set("tbody tfoot thead")
CELL_TAGS = tag_set("td th")
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption"
    ),
    tag_set(
        "figure footer form header hgroup hr li listing main nav p plaintext pre search section"
    ),
    tag_set("summary table xmp"),
)
_VOID_TAGS = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set("iframe noembed noframes noscript script style xmp")
_RCDATA_TAGS = tag_set("textarea title")
_FOREIGN_TAGS = tag_set("math svg")
_ROOT_TAGS = tag_set("body html")
_TABLE_CONTAINER_TAGS = ROW_GROUP_TAGS | tag_set("table tr")
_TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | tag_set("caption col colgroup tr")
_TABLE_SCOPE = tag_set("table template")
_DEFAULT_SCOPE = (
    CELL_TAGS | _TABLE_SCOPE | tag_set("applet button caption marquee object")
)
_SPECIAL_TAGS = BLOCK_TAGS | _DEFAULT_SCOPE | _TABLE_PART_TAGS
_LIST_ITEM_SCOPE = _SPECIAL_TAGS - tag_set("address div p")
# Start tag -> (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": (tag_set("a"), _SPECIAL_TAGS),
    "button": (tag_set("button"), _DEFAULT_SCOPE),
    "dd": (tag_set("dd dt"), _LIST_ITEM_SCOPE),
    "dt": (tag_set("dd dt"), _LIST_ITEM_SCOPE),
    "li": (tag_set("li"), _LIST_ITEM_SCOPE),
    "optgroup": (tag_set("optgroup option"), _SPECIAL_TAGS),
    "option": (tag_set("option"), _SPECIAL_TAGS),
    "rp": (tag_set("rp rt"), _SPECIAL_TAGS),
    "rt": (tag_set("rp rt"), _SPECIAL_TAGS),
    "table": (tag_set("table"), _DEFAULT_SCOPE),
}
# Required ancestors of a row or cell within its table, as (tag to insert if missing, accepted tags).
_IMPLIED_START_TAGS = {"tr": [("tbody", ROW_GROUP_TAGS)]} | dict.fromkeys(
    CELL_TAGS, [("tbody", ROW_GROUP_TAGS), ("tr", tag_set("tr"))]
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*(?:"[^"]*"|'[^']*')? )*) (?:>|\Z)
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]* (?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_TEXT_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS | _RCDATA_TAGS
} | {"plaintext": re.compile(r"\Z")}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    ancestors: int = 0

    def elements(self, tags: Collection[str]) -> Iterator["Element"]:
        """Iterate over the direct child elements whose tag is in ``tags``."""
        return (
            child
            for child in self.children
            if isinstance(child, Element) and child.tag in tags
        )


def parse(markup: str) -> tuple[Element, str | None]:
    """Parse any string as HTML and return its ``body`` root and page title (None if absent)."""
    builder, title, position = _TreeBuilder(), None, 0
    while match := _MARKUP_PATTERN.search(markup, position):
        if match.start() > position:
            builder.add_text(_decode_entities(markup[position : match.start()]))
        position = match.end()
        closing_slash, name, raw_attributes = match.groups()
        if not name:
            continue
        tag = name.lower()
        if closing_slash:
            builder.end(tag)
        elif raw_attributes.endswith("/") and (
            tag in _FOREIGN_TAGS or builder.is_inside(_FOREIGN_TAGS)
        ):
            continue
        else:
            builder.start(
                tag, _parse_attributes(raw_attributes) if raw_attributes else {}
            )
            if tag in _TEXT_END_TAG_PATTERNS:
                end = _TEXT_END_TAG_PATTERNS[tag].search(markup, position).start()
                text, position = markup[position:end], end
                text = _decode_entities(text) if tag in _RCDATA_TAGS else text
                builder.add_text(text)
                if (
                    tag == "title"
                    and title is None
                    and not builder.is_inside(_FOREIGN_TAGS)
                ):
                    title = " ".join(text.split())
    builder.add_text(_decode_entities(markup[position:]))
    return builder.root, title


class _TreeBuilder:
    """Builds the element tree using a stack of open elements."""

    def __init__(self) -> None:
        self.root = Element("body")
        self._open = [self.root]

    def is_inside(self, tags: Collection[str]) -> bool:
        return bool(self._depth_of(tags, ()))

    def add_text(self, text: str) -> None:
        if text and not (
            self._open[-1].tag in _TABLE_CONTAINER_TAGS and text.isspace()
        ):
            self._attach(text)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        # Skip <head>: its valid children are hidden anywhere, and any other content would close it.
        if tag == "head":
            return
        if tag in _ROOT_TAGS:
            self.root.attributes = attributes | self.root.attributes
            return
        if tag in _TABLE_PART_TAGS:
            self._start_in_table(Element(tag, attributes))
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _DEFAULT_SCOPE)
            if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
                self._open.pop()
        while self._open[-1].ancestors >= MAX_DEPTH:
            self._open.pop()
        element = Element(tag, attributes, ancestors=self._open[-1].ancestors + 1)
        self._attach(element)
        if tag not in _VOID_TAGS:
            self._open.append(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, {})
        elif tag == "p":
            if not self._close((tag,), _DEFAULT_SCOPE):
                self._attach(Element(tag))
        elif tag == "template":
            self._close((tag,), ())
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close((tag,), _TABLE_SCOPE)
        elif tag == "li":
            self._close((tag,), _DEFAULT_SCOPE | LIST_TAGS)
        elif tag in _SPECIAL_TAGS:
            self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,), _DEFAULT_SCOPE)
        elif not self._close((tag,), _SPECIAL_TAGS) and (
            depth := self._depth_of((tag,), _DEFAULT_SCOPE)
        ):
            # Misnested tags: close this inline element but leave the block inside it open.
            del self._open[depth]

    def _depth_of(self, tags: Collection[str], boundary_tags: Collection[str]) -> int:
        """Return the stack index of the innermost matching element, or 0 if none is in scope."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].tag
            if tag in tags:
                return depth
            if tag in boundary_tags:
                break
        return 0

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        if depth := self._depth_of(tags, boundary_tags):
            del self._open[depth:]
        return depth > 0

    def _attach(self, node: Element | str) -> None:
        """Append to the current element. Invalid table content is foster-parented before the table."""
        if self._open[-1].tag in _TABLE_CONTAINER_TAGS:
            self._open[self._depth_of(("table",), ()) - 1].children.insert(-1, node)
        else:
            self._open[-1].children.append(node)

    def _start_in_table(self, element: Element) -> None:
        """Open a table part, closing conflicting elements and adding any implied row group or row."""
        depth = self._depth_of(("table",), _TABLE_SCOPE)
        if not depth or element.tag in ("col", "colgroup"):
            return
        for implied_tag, accepted_tags in _IMPLIED_START_TAGS.get(element.tag, ()):
            depth += 1
            if depth == len(self._open) or self._open[depth].tag not in accepted_tags:
                self._open_at(depth, Element(implied_tag))
        self._open_at(depth + 1, element)

    def _open_at(self, depth: int, element: Element) -> None:
        parent = self._open[depth - 1]
        parent.children.append(element)
        element.ancestors = parent.ancestors + 1
        self._open[depth:] = [element]


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of each name."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
    return {name.lower(): _decode_entities("".join(value)) for name, *value in matches}


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate long numeric references to stay within Python's integer conversion limit.
    # Eight significant digits already exceed the Unicode range.
    return html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))

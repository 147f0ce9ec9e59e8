"""A lenient HTML parser that produces an element tree and text blocks in document order.

It never recurses or scans the stack of open elements, so it runs in linear time at any depth.
"""

from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Element categories from the HTML standard: block-level elements, void elements, and elements
# that are never rendered as body text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg template
    textarea title video""".split()
)

# Optional end tags: start tag -> (tags it implicitly closes, ancestor tags that limit the scope).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``number`` is its index in document order, always above its parent's."""

    number: int
    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None" = field(repr=False)


@dataclass(slots=True)
class TextBlock:
    """Whitespace-normalized text between two block boundaries, with its link character count."""

    owner: Element
    text: str
    link_chars: int


def parse_html(
    html: str, should_exclude=lambda element: False
) -> tuple[list[Element], list[TextBlock]]:
    """Parse a page into its elements, starting with a synthetic root, and its visible text blocks.

    Text in inline elements that match ``should_exclude`` is omitted from the blocks.
    """
    parser = _TreeBuilder(should_exclude)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


@dataclass(slots=True)
class _OpenElement:
    element: Element
    block_owner: Element
    is_unread: bool
    is_link: bool


class _TreeBuilder(HTMLParser):
    def __init__(self, should_exclude):
        super().__init__()
        root = Element(0, "", {}, None)
        self.elements, self.blocks = [root], []
        self._is_unwanted = should_exclude
        self._open = [_OpenElement(root, root, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].is_unread:
            self.end_block()
        if tag in _BLOCK_TAGS:
            self._end_innermost(("p",), _SKIPPED_TAGS)
        self._end_innermost(*_IMPLIED_END_TAGS.get(tag, ((), ())))
        if tag == "br" and not self._open[-1].is_unread:
            self._break_line()
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        element = Element(len(self.elements), tag, attributes, parent.element)
        is_skipped = parent.is_unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        if tag not in _BLOCK_TAGS:
            is_skipped = is_skipped or self._is_unwanted(element)
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        block_owner = (
            element if tag in _BLOCK_TAGS and not is_skipped else parent.block_owner
        )
        self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(_OpenElement(element, block_owner, is_skipped, is_link))

    def handle_endtag(self, tag: str) -> None:
        self._end_innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,), ())

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._parts.append(data)
            self._link_chars += len(data.strip()) * self._open[-1].is_link
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; some versions of the base class raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        """Flush the buffered text, if any, to a new block."""
        if text := " ".join("".join(self._parts).split()):
            block_owner = self._open[-1].block_owner
            self.blocks.append(
                TextBlock(block_owner, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self.end_block()
        self._parts.append(" ")
        self._after_break = True

    def _innermost(self, tags) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _end_innermost(self, tags, scope_tags) -> None:
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(scope_tags):
            return
        while len(self._open) > depth:
            if self._open[-1].block_owner is self._open[-1].element:
                self.end_block()
            self._depths[self._open.pop().element.tag].pop()


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    is_hidden_by_style = "display:none" in style or "visibility:hidden" in style
    return (
        is_hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )

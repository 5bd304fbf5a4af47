"""Parse a stored HTML page into an element tree, repairing malformed tables the way a browser does.

Spark's XPath functions require well-formed XML, and ``html.parser`` is too slow and does no repair. Pages
repeat the same few tags thousands of times, so this parser caches each distinct tag and parses it only once.
"""

import re
from collections import defaultdict
from html import unescape
from html.entities import html5

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])))*+"""
_MARKUP_RE = re.compile(
    rf"""(<(?:
        (script|style|title|textarea|template|noscript)(?=[\s/>])(?:[^<]++|<(?!/\2[\s/>]))*+(?:<[^>]*+>?)?  # unshown
      | /?[a-z][^>=]*+(?:>|="[^"]*+">|{_ATTRIBUTES_PATTERN}>|.*)  # a tag, the simplest forms first and a cut-off one last
      | !--(?:-?>|.*?(?:-->|\Z))  # a comment
      | [!?/][^>]*+>?  # a doctype, or something that browsers skip like one
    ))""",
    re.IGNORECASE | re.DOTALL | re.ASCII | re.VERBOSE,
)
_TAG_RE = re.compile(
    rf"<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>", re.IGNORECASE | re.ASCII
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_CHAR_REFERENCE_RE = re.compile(r"&(?:#\w+;?|([A-Za-z0-9]+[;=]?))", re.ASCII)

CELL_TAGS = frozenset({"td", "th"})
_TABLE_SECTION_TAGS = frozenset({"thead", "tbody", "tfoot", "caption", "colgroup"})
_SIBLING_CLOSED_TAGS = frozenset({"li", "p"})
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Allowed parents of each table tag. Any elements still open inside that parent are closed first.
_ALLOWED_PARENT_TAGS = {
    **dict.fromkeys(_TABLE_SECTION_TAGS, frozenset({"table"})),
    "tr": frozenset({"table", "thead", "tbody", "tfoot"}),
    **dict.fromkeys(CELL_TAGS, frozenset({"table", "thead", "tbody", "tfoot", "tr"})),
}


class Element:
    """An HTML element whose contents are index ranges into the page's lists of elements and text nodes."""

    __slots__ = (
        "tag",
        "attrs",
        "classes",
        "children",
        "page",
        "start",
        "end",
        "text_start",
        "text_end",
    )

    def __init__(
        self,
        tag: str,
        attrs: dict[str, str],
        classes: frozenset[str],
        page: tuple[list, list],
    ):
        elements, text_nodes = self.page = page
        elements.append(self)
        self.tag = tag
        self.attrs = attrs
        self.classes = classes
        self.children = []
        self.start = len(elements)
        self.end = None
        self.text_start = len(text_nodes)
        self.text_end = None

    @property
    def text(self) -> str | None:
        """The unstripped text of this element and its descendants, or None if there is none."""
        return "".join(self.page[1][self.text_start : self.text_end]) or None

    def release(self) -> None:
        """Break the page's reference cycles so that it is freed without waiting for the garbage collector."""
        self.page[0].clear()

    def find_all(
        self, tag: str | None = None, css_class: str | None = None
    ) -> list["Element"]:
        """Return the descendants matching the given tag and class, in document order."""
        return [
            element
            for element in self.page[0][self.start : self.end]
            if (tag is None or element.tag == tag)
            and (css_class is None or css_class in element.classes)
        ]


def _unescape_attribute_value(text: str) -> str:
    """Decode the character references in an attribute value.

    Unlike in text, a named reference without ``;`` stays literal before ``=``, a letter or a digit: ``?a=1&copy=2``.
    """
    return _CHAR_REFERENCE_RE.sub(
        lambda match: html5.get(match[1], match[0]) if match[1] else unescape(match[0]),
        text,
    )


def _parse_tag(token: str) -> tuple[bool, str | None, dict[str, str], frozenset[str]]:
    """Return ``(is_end_tag, name, attrs, classes)`` for a token. Comments and truncated tags have no name."""
    if not (match := _TAG_RE.fullmatch(token)):
        return False, None, {}, frozenset()
    attrs = {
        name.lower(): _unescape_attribute_value("".join(values))
        for name, *values in reversed(_ATTRIBUTE_RE.findall(match[3]))
    }
    return (
        bool(match[1]),
        match[2].lower(),
        attrs,
        frozenset(attrs.get("class", "").split()),
    )


def parse_page(html: str) -> Element:
    """Parse ``html`` and return the root element. Scripts, styles and comments are dropped."""
    elements, text_nodes = page = [], []
    stack = [Element("", {}, frozenset(), page)]
    open_depths = defaultdict(list)
    table_depths = open_depths["table"]

    def pop_element() -> None:
        element = stack.pop()
        open_depths[element.tag].pop()
        element.end, element.text_end = len(elements), len(text_nodes)

    def close_element(name: str) -> None:
        """Close the innermost open ``name`` element, unless it contains a table that is still open."""
        if (depths := open_depths[name]) and not (
            table_depths and table_depths[-1] > depths[-1]
        ):
            for _ in range(len(stack) - depths[-1]):
                pop_element()

    def open_element(
        name: str, attrs: dict[str, str], classes: frozenset[str] = frozenset()
    ) -> None:
        if allowed_parents := _ALLOWED_PARENT_TAGS.get(name):
            if not table_depths:
                return
            while stack[-1].tag not in allowed_parents:
                pop_element()
            if name == "tr" and stack[-1].tag == "table":
                open_element("tbody", {})
            elif name in CELL_TAGS and stack[-1].tag != "tr":
                open_element("tr", {})
        elif name == "a" or (name in _SIBLING_CLOSED_TAGS and stack[-1].tag == name):
            close_element(name)
        element = Element(name, attrs, classes, page)
        stack[-1].children.append(element)
        if name in _VOID_TAGS:
            element.end, element.text_end = element.start, element.text_start
        else:
            open_depths[name].append(len(stack))
            stack.append(element)

    tag_cache = {}
    parts = _MARKUP_RE.split(html)
    for token, hidden_tag, text in zip(parts[1::3], parts[2::3], parts[3::3]):
        if not hidden_tag:
            is_end_tag, name, attrs, classes = tag_cache.get(
                token
            ) or tag_cache.setdefault(token, _parse_tag(token))
            if is_end_tag and stack[-1].tag == name:
                pop_element()
            elif is_end_tag:
                close_element(name)
            elif name:
                open_element(name, attrs, classes)
        if text:
            text_nodes.append(unescape(text) if "&" in text else text)
    stack.clear()
    return elements[0]

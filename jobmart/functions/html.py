"""A small element tree for job-site pages, built with the standard library's parser.

Pages are not well-formed: unclosed ``<p>``, void tags, entities, comments
and scripts holding markup.  The tree follows the usual lenient rules: an end
tag closes the nearest open element with that name (and everything opened
after it), an end tag with no open element of its name is ignored, void
elements never hold children, script and style text and comments are
dropped, and entities are decoded in text and attribute values.

Only what the extraction jobs need is supported: matching by tag and whole
class token, descendant matching, and the two text modes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser

# Elements that never have content or an end tag (HTML living standard).
VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
})
# Elements whose text is not document text.
SKIPPED_TEXT_TAGS = frozenset({"script", "style", "template"})


class Element:
    """An element with its tag, attributes, class tokens and children (elements or text)."""

    __slots__ = ("tag", "attrs", "classes", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag = tag
        self.attrs = attrs
        self.classes = frozenset((attrs.get("class") or "").split())
        self.children: list[Element | str] = []

    def has_class(self, token: str) -> bool:
        return token in self.classes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack: list[Element] = [self.root]
        self.in_text = False  # the parser may deliver one text in pieces, as around a stray "<"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.in_text = False
        element = Element(tag, dict(attrs))
        self.stack[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.stack.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.in_text = False
        self.stack[-1].children.append(Element(tag, dict(attrs)))

    def handle_comment(self, data: str) -> None:
        self.in_text = False

    def handle_endtag(self, tag: str) -> None:
        self.in_text = False
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                del self.stack[depth:]
                return

    def handle_data(self, data: str) -> None:
        if self.stack[-1].tag in SKIPPED_TEXT_TAGS:
            return
        texts = self.stack[-1].children
        if self.in_text:
            texts[-1] += data
        else:
            texts.append(data)
        self.in_text = True


def parse(html: str) -> Element:
    """The element tree of a page; never raises on malformed markup."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def iter_elements(node: Element) -> Iterator[Element]:
    """Descendant elements of ``node`` in document order (``node`` excluded)."""
    stack = [c for c in reversed(node.children) if isinstance(c, Element)]
    while stack:
        element = stack.pop()
        yield element
        stack.extend(c for c in reversed(element.children) if isinstance(c, Element))


def iter_texts(node: Element) -> Iterator[str]:
    """Text nodes below ``node`` in document order."""
    stack: list[Element | str] = list(reversed(node.children))
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            yield item
        else:
            stack.extend(reversed(item.children))


def first(node: Element, match: Callable[[Element], bool]) -> Element | None:
    """The first descendant in document order that matches."""
    return next((e for e in iter_elements(node) if match(e)), None)


def all_matching(node: Element, match: Callable[[Element], bool]) -> list[Element]:
    return [e for e in iter_elements(node) if match(e)]


def first_within(node: Element, outer: Callable[[Element], bool], inner: Callable[[Element], bool]) -> Element | None:
    """The first element matching ``inner`` that has an ancestor matching ``outer`` (a descendant selector)."""
    for element in iter_elements(node):
        if outer(element):
            found = first(element, inner)
            if found is not None:
                return found
    return None


def is_class(token: str, tag: str | None = None) -> Callable[[Element], bool]:
    """Matcher for an element carrying the whole class ``token`` (and of ``tag``, if given)."""
    if tag is None:
        return lambda e: token in e.classes
    return lambda e: e.tag == tag and token in e.classes


def is_tag(tag: str) -> Callable[[Element], bool]:
    return lambda e: e.tag == tag


def text_ends(node: Element | None) -> str | None:
    """All descendant text joined, then stripped at both ends; NULL for a missing element."""
    if node is None:
        return None
    return "".join(iter_texts(node)).strip()


def text_nodes(node: Element | None) -> str | None:
    """Each text node stripped, then joined with nothing; NULL for a missing element."""
    if node is None:
        return None
    return "".join(t.strip() for t in iter_texts(node))


def links_within(node: Element, outer_class: str) -> list[str]:
    """Non-empty ``href`` values of ``a`` elements below an element with class ``outer_class``, in order."""
    hrefs: list[str] = []
    # Each entry: an element and whether one of its ancestors carries the class.
    stack = [(c, False) for c in reversed(node.children) if isinstance(c, Element)]
    while stack:
        element, inside = stack.pop()
        if inside and element.tag == "a":
            href = element.attrs.get("href")
            if href:
                hrefs.append(href)
        below = inside or outer_class in element.classes
        stack.extend((c, below) for c in reversed(element.children) if isinstance(c, Element))
    return hrefs

"""Product cards of a stored listing page, read with the standard library's lenient HTML parser.

This is the per-page helper that runs inside Spark tasks (see
``sheenlab.operators.cards``).  It builds a light element tree: void elements
close themselves, an end tag closes the nearest open element of that name (a
stray end tag is ignored), unclosed elements end with the page, entities are
decoded, and script, style and comment text is never markup.  A start tag cut
off by the end of the page is not an element.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style"))

# Card element: div or li with class product-card, or div with class ProductCard.
CARD_CLASSES = {"div": ("product-card", "ProductCard"), "li": ("product-card",)}

# Card fields: the first descendant bearing either class.
FIELD_CLASSES = {
    "name": ("product-name", "ProductCard__name"),
    "brand": ("brand", "ProductCard__brand"),
    "price_text": ("prices", "ProductCard__price"),
    "label": ("labels", "ProductCard__badges"),
    "rating_style": ("stars", "Rating__fill"),
    "reviews_text": ("reviews-count", "Rating__count"),
}


class Element:
    __slots__ = ("tag", "attrs", "classes", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.classes = frozenset(attrs.get("class", "").split())
        self.children: list[Element | list[str]] = []  # a text node is a list of the pieces it was read in

    def iter_elements(self):
        """Descendant elements in document order (not including self)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            el = stack.pop()
            yield el
            stack.extend(reversed([c for c in el.children if isinstance(c, Element)]))

    def text_pieces(self) -> list[str]:
        """Stripped, non-empty text nodes of the subtree, skipping script and style text."""
        out: list[str] = []
        stack: list[Element | list[str]] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, list):
                piece = "".join(node).strip()
                if piece:
                    out.append(piece)
            elif node.tag not in RAW_TEXT_TAGS:
                stack.extend(reversed(node.children))
        return out


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]
        self.cards: list[Element] = []
        self.text: list[str] | None = None  # the text node being read

    def handle_starttag(self, tag, attrs):
        self.text = None
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(el)
        wanted = CARD_CLASSES.get(tag)
        if wanted and any(c in el.classes for c in wanted):
            self.cards.append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        self.text = None
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.text is None:
            self.text = []
            self.stack[-1].children.append(self.text)
        self.text.append(data)

    def handle_comment(self, data):
        self.text = None

    def parse_marked_section(self, i, report=1):
        """An unknown ``<![...`` is a comment, as in browsers, not an error."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)


def site_root(url: str | None) -> str | None:
    """``https://host/`` of a page URL; null if it is malformed."""
    try:
        host = urlsplit(url or "").netloc
    except ValueError:
        return None
    return f"https://{host}/" if host else None


def _first_with_class(card: Element, classes: tuple[str, ...]) -> Element | None:
    for el in card.iter_elements():
        if any(c in el.classes for c in classes):
            return el
    return None


def _first_tag(card: Element, tag: str) -> Element | None:
    for el in card.iter_elements():
        if el.tag == tag:
            return el
    return None


def card_fields(card: Element, root: str | None) -> dict:
    """Raw text fields of one card, with links resolved against the site root."""
    out: dict = {}
    for field, classes in FIELD_CLASSES.items():
        el = _first_with_class(card, classes)
        if el is None:
            out[field] = None
        elif field == "rating_style":
            out[field] = el.attrs.get("style")
        elif field in ("label", "price_text"):
            out[field] = " ".join(el.text_pieces())
        else:
            out[field] = "".join(el.text_pieces())
    anchor = _first_tag(card, "a")
    href = anchor.attrs.get("href") if anchor is not None else None
    image = _first_tag(card, "img")
    src = None
    if image is not None:
        src = image.attrs["src"] if "src" in image.attrs else image.attrs.get("data-src")
    out["product_url"] = _resolve(root, href)
    out["image_url"] = _resolve(root, src)
    return out


def _resolve(root: str | None, link: str | None) -> str | None:
    if link is None:
        return None
    try:
        return urljoin(root, link) if root else link
    except ValueError:  # a malformed link, such as http://[x
        return None


def card_elements(html: str | None) -> list[Element]:
    """The card elements of one page, in document order."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.cards


def page_cards(html: str | None, url: str | None) -> list[dict]:
    """The cards of one page, in document order, as dicts of raw fields."""
    root = site_root(url)
    return [card_fields(card, root) for card in card_elements(html)]

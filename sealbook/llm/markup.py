"""Lenient HTML parsing of a page into text blocks and their enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

# HTML tags, grouped by how they affect text extraction.
_CONTAINER_TAGS = frozenset(
    "article body center div form main section table td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer "
    "h1 h2 h3 h4 h5 h6 header hgroup hr legend li menu nav ol p pre summary th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
_IMPLIED_TAGS = frozenset("body head html".split())
_IMPLICIT_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
}
_IMPLICIT_END_TAGS |= {"th": ("td", "th"), "tr": ("td", "th", "tr"), "a": ("a",)}

# Keywords in a class, id or role that indicate boilerplate or article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply share sharing side sidebar social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_HEADER_WORDS = frozenset(("head", "header"))
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

# Keywords that only describe position or appearance, such as "buttons" in "share-buttons".
_LAYOUT_WORDS = (
    _HEADER_WORDS
    | _ARTICLE_WORDS
    | frozenset(
        "area articles bar block body bottom box btn button buttons col column container form global "
        "icons inline inner item items js left link links list media meta mobile outer page panel "
        "posts primary right secondary section signup site slot sticky stories text title tools top "
        "unit wrap wrapper".split()
    )
)

# Keywords that indicate ads or user comments regardless of the other words in the name.
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert comment comments disqus replies".split()
)

# The id of these elements is usually an anchor that repeats their heading.
_ANCHOR_TARGET_TAGS = frozenset("h1 h2 h3 h4 h5 h6 section span".split())

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d+|\d{3,}")
_IGNORED_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S+")
_PADDED_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and its boilerplate classification.

    ``label`` is the tag and its classes without serial numbers; ``path`` hashes the labels from the
    root down. ``is_furniture`` marks boilerplate, which is never part of an enclosing article.
    ``is_suspect`` marks possible boilerplate, such as a single keyword match in a name, which needs
    more evidence to be excluded.
    """

    tag: str
    label: str
    parent: Element | None
    path: int = 0
    is_furniture: bool = False
    is_suspect: bool = False
    is_hidden: bool = False
    is_header: bool = False
    names_article: bool = False
    in_article: bool = False

    @property
    def is_container(self) -> bool:
        return self.tag in _CONTAINER_TAGS

    def describe(self) -> str:
        labels, element = [], self
        while element:
            labels.append(element.label)
            element = element.parent
        return " > ".join(reversed(labels))


@dataclass(slots=True)
class TextBlock:
    """A run of text without a line break; ``linked`` counts its characters inside links."""

    element: Element
    text: str
    linked: int


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Parse HTML into elements (parents first) and blocks in document order. Accepts any string."""
    elements, blocks = [Element("body", "body", None)], []
    stack, open_tags = elements[:], Counter()
    fragments, link_chars, skip_root = [], 0, None

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(fragments).split()):
            blocks.append(
                TextBlock(
                    skip_root.parent if skip_root else stack[-1],
                    text,
                    min(link_chars, len(text)),
                )
            )
        fragments.clear()
        link_chars = 0

    def close_tag(tag: str) -> None:
        nonlocal skip_root
        while open_tags[tag]:
            closed = stack.pop()
            open_tags[closed.tag] -= 1
            skip_root = None if closed is skip_root else skip_root
            if closed.tag == tag:
                break

    for text, is_end, tag, attributes in _tokenize_html(html):
        if text and not skip_root:
            fragments.append(
                unescape(_PADDED_CHARREF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            link_chars += len(fragments[-1]) if open_tags["a"] else 0
        if not tag or tag in _IMPLIED_TAGS or tag in _RAW_TEXT_TAGS:
            continue
        if tag in _BLOCK_TAGS:
            flush_block()
        if is_end:
            close_tag(tag)
        elif tag not in _VOID_TAGS and not (
            attributes.endswith("/") and tag not in _BLOCK_TAGS | {"a"}
        ):
            if tag in _BLOCK_TAGS:
                close_tag("p")
            while stack[-1].tag in _IMPLICIT_END_TAGS.get(tag, ()):
                close_tag(stack[-1].tag)
            stack.append(element := _build_element(tag, attributes, stack[-1]))
            elements.append(element)
            open_tags[tag] += 1
            is_code = (open_tags["code"] or open_tags["pre"]) and not element.is_hidden
            if (
                element.is_furniture
                and tag not in _BLOCK_TAGS
                and not (tag == "span" and is_code)
            ):
                skip_root = skip_root or element
    flush_block()
    return elements, blocks


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield the preceding text, end-tag flag, tag name and attributes of each markup token."""
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        is_end, tag, attributes = match.groups("")
        yield html[pos : match.start()], bool(is_end), (tag := tag.lower()), attributes
        pos = match.end()
        if tag in _RAW_TEXT_TAGS and not is_end and not attributes.endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
    yield html[pos:], False, "", ""


def _words(name: str) -> set[str]:
    return set(map(str.lower, _NAME_WORD_PATTERN.findall(name)))


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = _IGNORED_CLASS_PATTERN.sub("", attrs.get("class", ""))
    element_id = attrs.get("id", "")
    label = ".".join(
        [tag, *sorted(_SERIAL_NUMBER_PATTERN.sub("", classes or element_id).split())]
    )
    element = Element(
        tag, label, parent, xxh3_64_intdigest(label.encode(), parent.path) >> 1
    )

    names = [_words(name) for name in f"{classes} {attrs.get('role', '')}".split()]
    words = {tag}.union(*names, _words(element_id))
    if element_id and (
        tag not in _ANCHOR_TARGET_TAGS
        or _words(element_id) <= _STRONG_BOILERPLATE_WORDS | _LAYOUT_WORDS
    ):
        names.append(_words(element_id))
    element.names_article = not words.isdisjoint(_ARTICLE_WORDS)
    element.in_article = parent.in_article or element.names_article
    element.is_header = not words.isdisjoint(_HEADER_WORDS)
    element.is_suspect = not words.isdisjoint(_BOILERPLATE_WORDS)
    element.is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    element.is_furniture = (
        tag in _BOILERPLATE_TAGS
        or element.is_hidden
        or (element.is_header and not parent.in_article)
        or (element.is_suspect and _has_boilerplate_name(tag, names))
    )
    return element


def _has_boilerplate_name(tag: str, names: list[set[str]]) -> bool:
    """Check whether a whole class, id or role indicates boilerplate and none marks the article."""
    if tag == "main" or any(name and name <= _ARTICLE_WORDS for name in names):
        return False
    keyword_sets = (name - _LAYOUT_WORDS for name in names)
    return any(
        words & _STRONG_BOILERPLATE_WORDS or (words and words <= _BOILERPLATE_WORDS)
        for words in keyword_sets
    )

"""Parse an HTML page into block elements and their text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import xxhash

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block elements delimit text blocks; void elements never have content.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu nav navbar
    navigation newsletter notice popup promo related replies share sidebar social sponsor sponsored
    subscribe""".split()
)

# Every alternative can terminate at the end of input, so unclosed markup never causes a rescan.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. Its ``token`` identifies its role by hashing its path of tags and names."""

    token: int
    tag: str
    parent: Element | None
    is_furniture: bool = False
    in_article: bool = False
    has_headline: bool = False
    # Character count of this subtree, excluding links and boilerplate.
    prose: int = 0
    num_unnamed_children: int = 0


class Block(NamedTuple):
    element: Element
    text: str
    is_link: bool

    @property
    def token(self) -> int:
        return _hash_token(self.element, f">{self.text}")


class Page(NamedTuple):
    """A parsed page with boilerplate removed. Elements are in document order, root first."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    parser, offset = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            parser.add_text(html[offset : match.start()])
        offset = match.end()
        _, is_end_tag, tag, raw_attrs = match.groups()
        if tag and is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), raw_attrs)
    parser.add_text(html[offset:])
    parser.end_block()
    return _remove_boilerplate(parser.elements, parser.blocks)


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    is_muted: bool


class _PageParser:
    def __init__(self):
        self.elements = [Element(0, "body", None)]
        self.blocks: list[Block] = []
        self._stack = [_OpenTag("body", self.elements[0], False)]
        self._open = Counter()
        self._parts: list[str] = []
        self._only_links = True

    def add_text(self, raw: str) -> None:
        if not self._stack[-1].is_muted:
            self._parts.append(unescape(raw))
            self._only_links &= self._open["a"] > 0 or not raw.strip(" \t\r\n|/·-")

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(Block(self._stack[-1].element, text, self._only_links))
        self._parts, self._only_links = [], True

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self.end_block()
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and raw_attrs.endswith("/")
        ):
            return
        name, is_boilerplate = _classify_element(tag, raw_attrs)
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._stack[-1].element.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(open_tag)
            element = self._add_element(tag, name, is_boilerplate)
            skip_text = False
        else:
            element = self._stack[-1].element
            skip_text = is_boilerplate
        self._stack.append(
            _OpenTag(tag, element, self._stack[-1].is_muted or skip_text)
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open[tag]:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _add_element(self, tag: str, name: str, is_boilerplate: bool) -> Element:
        parent = self._stack[-1].element
        if not name and tag in ("div", "td"):
            parent.num_unnamed_children += 1
            name = str(parent.num_unnamed_children)
        in_article = parent.in_article or tag in ("article", "main")
        is_boilerplate |= "header" in (tag, name) and not in_article
        element = Element(
            _hash_token(parent, f"{tag} {name}"),
            tag,
            parent,
            is_boilerplate,
            in_article,
        )
        self.elements.append(element)
        return element


def _hash_token(parent: Element, label: str) -> int:
    return xxhash.xxh3_64_intdigest(label.encode(errors="replace"), parent.token) >> 1


def _classify_element(tag: str, raw_attrs: str) -> tuple[str, bool]:
    """Return an element's name (first class or else id, without digits) and a boilerplate flag."""
    if not raw_attrs:
        return "", tag in _BOILERPLATE_TAGS
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs.lower())
    }
    # A heading's id is a slug of its text and does not indicate its role.
    keys = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    names = " ".join(attrs.get(key, "") for key in keys).split()
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(_NAME_PART.findall(" ".join(names)))
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", "")) is not None
    )
    return "-".join(_NAME_PART.findall(names[0])) if names else "", is_boilerplate


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> Page:
    """Remove boilerplate subtrees, except wrappers that contain the headline and most of the text.

    Examples of wrappers are a form around the whole page or an element with class ``with-sidebar``.
    """
    _accumulate_text_stats(elements, blocks)
    for element in elements[1:]:
        is_wrapper = element.has_headline and 2 * element.prose > elements[0].prose
        is_boilerplate = element.is_furniture and not is_wrapper
        element.is_furniture = is_boilerplate or element.parent.is_furniture
    elements = [element for element in elements if not element.is_furniture]
    blocks = [block for block in blocks if not block.element.is_furniture]
    _accumulate_text_stats(elements, blocks)
    return Page(elements, blocks)


def _accumulate_text_stats(elements: list[Element], blocks: list[Block]) -> None:
    for element in elements:
        element.prose, element.has_headline = 0, element.tag in ("h1", "main")
    for block in blocks:
        block.element.prose += 0 if block.is_link else len(block.text)
    for element in reversed(elements[1:]):
        element.parent.prose += element.prose
        element.parent.has_headline |= element.has_headline

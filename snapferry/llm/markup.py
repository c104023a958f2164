"""Lenient HTML parser that turns a possibly malformed page into a tree of elements and text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

from xxhash import xxh3_64_intdigest

# Block-level tags that structure prose, and container tags that divide a page into regions.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup pre blockquote ul ol li dl dt dd figure figcaption details summary address "
    "table caption thead tbody tfoot tr th".split()
)
_CONTAINER_TAGS = frozenset(
    "div section article main center td header footer nav aside menu dialog form fieldset".split()
)
# Tags treated as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "header footer nav aside menu dialog form button select label template svg canvas object video audio".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_ONLY = HEADING_TAGS | {"p"}
_TITLES = HEADING_TAGS | {"hgroup"}
# Class, id and role keywords that indicate boilerplate, then generic words to ignore, such as "bar" in `cookie-bar`.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget".split()
)
_GENERIC_NAMES = frozenset(
    "area articles bar block body bottom box buttons container form inline item left links list main page posts "
    "reader right section signup site slot stories top unit user wrap wrapper".split()
)
# On inline elements, class names usually describe the text itself, so only these keywords indicate boilerplate.
_ADVERT_NAMES = frozenset("ad ads advert advertisement sponsored".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</\1[^>]*+>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#0*+\d{9,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. `token` is a hash of its path from the root, which identifies its role across a site.

    The counts, including `headlines` (h1 elements), and the `main` and `article` flags cover its entire subtree.
    """

    tag: str
    name: str
    token: int
    parent: Element | None
    furniture: bool
    children: list[Element] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    headlines: int = 0
    main: bool = False
    article: bool = False


@dataclass(slots=True, eq=False)
class Block:
    """Unescaped, whitespace-normalized text between block-level tags. `token` is a hash of the text and parent path."""

    text: str
    token: int
    parent: Element
    link_chars: int


class Page:
    """A parsed HTML page. `nodes` holds all elements and text blocks in document order, starting with the root.

    An element is flagged as boilerplate (`furniture`) if it has a boilerplate tag, is hidden, or has a class, id or
    role whose non-generic words are all in `names`.
    """

    def __init__(self, source: str, names: frozenset[str] = BOILERPLATE_NAMES):
        self._names = names
        self._inline_names = names & _ADVERT_NAMES
        self.root = Element("body", "", 0, None, furniture=False)
        self.nodes: list[Element | Block] = [self.root]
        self._current, self._open = self.root, Counter()
        self._texts = []
        self._link_chars = 0
        self._in_link = False
        # Tag of the inline element whose content is being skipped, and the nesting depth of that tag.
        self._muted, self._muted_depth = "", 0

        parts = _MARKUP.split(source)
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        self.elements = [node for node in self.nodes if isinstance(node, Element)]
        self.blocks = [node for node in self.nodes if isinstance(node, Block)]
        self._mark_furniture()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in PROSE_TAGS or tag in _CONTAINER_TAGS:
            if self._muted in _BOILERPLATE_TAGS and self._muted != "label":
                return
            self._end_block()
            while (
                self._current.tag in _TEXT_ONLY
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            name, is_boilerplate = _parse_attributes(attributes, self._names)
            is_boilerplate |= tag in _BOILERPLATE_TAGS
            element = Element(
                tag,
                name,
                _hash_node(f"<{tag} {name}", self._current),
                self._current,
                is_boilerplate,
            )
            self._current.children.append(element)
            self.nodes.append(element)
            self._current = element
            self._open[tag] += 1
        elif self._muted:
            self._muted_depth += tag == self._muted
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
            self._current.links += self._in_link
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not attributes.endswith("/")
        ):
            if (
                tag in _BOILERPLATE_TAGS
                or _parse_attributes(attributes, self._inline_names)[1]
            ):
                self._muted, self._muted_depth = tag, 1

    def _end(self, tag: str) -> None:
        if tag == self._muted:
            self._muted_depth -= 1
            self._muted = tag if self._muted_depth else ""
        elif tag == "a":
            self._in_link = False
        elif (tag in PROSE_TAGS or tag in _CONTAINER_TAGS) and self._muted not in (
            "template",
            "object",
            "video",
            "audio",
            "svg",
        ):
            self._end_block()
            self._in_link = False
            while self._open[tag] and self._leave() != tag:
                pass

    def _leave(self) -> str:
        tag, self._current = self._current.tag, self._current.parent
        self._open[tag] -= 1
        return tag

    def _add_text(self, text: str) -> None:
        if not self._muted:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            self._texts.append(text)
            self._link_chars += len(text.strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Block(
                    text,
                    _hash_node(f" {text}", self._current),
                    self._current,
                    link_chars,
                )
            )
            self._current.chars += len(text)
            self._current.link_chars += link_chars
        self._texts, self._link_chars, self._muted = [], 0, ""

    def _mark_furniture(self) -> None:
        """Aggregate counts up the tree, then propagate the boilerplate flag (`furniture`) down to descendants.

        Known false positives are exempt: a wrapper around `main`, an article with an h1, a form or article wrapper
        that contains all of the page's h1 elements, and the headings inside an article's header.
        """
        for element in reversed(self.elements[1:]):
            element.headlines += element.tag == "h1"
            element.main |= element.tag == "main"
            element.article |= element.tag == "article"
            element.parent.headlines += element.headlines
            element.parent.main |= element.main
            element.parent.article |= element.article
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.links += element.links
        for element in self.elements[1:]:
            parent = element.parent
            wraps_all_headlines = element.headlines == self.root.headlines and (
                element.article or element.tag == "form"
            )
            is_wrapper = element.main or (
                element.headlines > 0
                and (wraps_all_headlines or element.tag == "article")
            )
            is_title = (
                parent.tag == "header"
                and parent.parent.tag in ("article", "main")
                and element.tag in _TITLES
            )
            element.furniture = (element.furniture and not is_wrapper) or (
                parent.parent if is_title else parent
            ).furniture


def _hash_node(text: str, parent: Element) -> int:
    return xxh3_64_intdigest(text.encode(errors="replace"), parent.token) >> 1


@lru_cache(maxsize=4096)
def _parse_attributes(
    attributes: str, boilerplate_names: frozenset[str]
) -> tuple[str, bool]:
    """Return the first class, id or role with digits removed, and whether the element is hidden or named as boilerplate."""
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    keyword_sets = (
        {word.lower() for word in _NAME_WORD.findall(name)} - _GENERIC_NAMES
        for name in names
    )
    has_boilerplate_name = any(
        keywords and keywords <= boilerplate_names for keywords in keyword_sets
    )
    return re.sub(r"\d+", "", "".join(names[:1])), is_hidden or has_boilerplate_name

"""Tokenize HTML into a well-nested sequence of block start tags, block end tags and text blocks.

A token's key includes its role (a hash of its DOM path), so identical tags or text at different paths get different keys.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Element categories, based on the HTML standard. Unlisted tags are inline: their text joins the enclosing block.
TEXT_LEVEL_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre address figure figcaption caption summary".split()
)
_CONTAINER_TAGS = frozenset(
    "main article section div center details fieldset table thead tbody tfoot tr td th".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select noscript template svg iframe".split()
)
_BLOCK_TAGS = TEXT_LEVEL_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_EMBEDDED_TAGS = frozenset("button select noscript template svg iframe".split())
_BREAK_TAGS = frozenset(["br", "hr"])
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCK_TAGS - _EMBEDDED_TAGS}

# Keywords in class names, ids and ARIA roles that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright feedback foot footer gdpr header login masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply responses
    share sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget""".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
          | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
          | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
          | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Browsers flatten deeper nesting too.
_MAX_DEPTH = 256


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``first`` and ``last`` are the indices of its start and end tokens in the page."""

    tag: str
    parent: "Element | None"
    role: int
    named: bool = True
    first: int = 0
    last: int = 0
    unnamed_children: int = 0
    has_children: bool = False

    def lineage(self) -> list["Element"]:
        """Return this element and its ancestors, innermost first."""
        elements = [self]
        while elements[-1].parent:
            elements.append(elements[-1].parent)
        return elements


class Token(NamedTuple):
    """A tag or text block. ``inside`` is the element open after the token; ``prose`` counts non-link characters."""

    key: int
    inside: Element
    text: str = ""
    prose: int = 0


@dataclass
class Page:
    """A tokenized page. ``furniture`` flags each token that the markup itself identifies as boilerplate."""

    tokens: list[Token] = field(default_factory=list)
    furniture: list[bool] = field(default_factory=list)


def is_text_key(key):
    """Check whether a key belongs to text (odd) rather than markup (even). Accepts an integer or a Column."""
    return key % 2 == 1


def read_page(html: str) -> Page:
    """Tokenize any string. Infers missing end tags, ignores unmatched ones, and drops scripts, styles and titles."""
    parser = _PageParser()
    parts = _MARKUP.split(html)
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5], strict=False
    ):
        if text:
            parser.add_text(text)
        if tag and closing:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
    parser.add_text(parts[-1])
    return parser.finish()


def _key(role: int, content: str) -> int:
    return xxh3_64_intdigest(content.encode(), role) >> 2 << 1


class _PageParser:
    def __init__(self):
        self._inside = Element("", None, 0)
        self._tokens = [Token(0, self._inside)]
        self._furniture: list[Element] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
        self._pieces.append(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag in _BLOCK_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._end_block()
            while (
                tag in _IMPLICITLY_CLOSED_BY.get(self._inside.tag, ())
                or self._open_tags.total() >= _MAX_DEPTH
            ):
                self._close()
            self._open(tag, attributes)

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()
            open_count = self._open_tags[tag]
            while open_count and self._open_tags[tag] == open_count:
                self._close()

    def finish(self) -> Page:
        self._end_block()
        while self._inside.parent:
            self._close()
        self._inside.last = len(self._tokens)
        self._tokens.append(Token(2, self._inside))
        return Page(self._tokens, self._furniture_flags())

    def _open(self, tag: str, attributes: str) -> None:
        parent = self._inside
        names, is_hidden = _parse_attributes(attributes) if attributes else ([], False)
        label = " ".join([tag, *names])
        # In layouts without class names, sibling position is what distinguishes elements.
        if not names and tag in ("div", "td"):
            parent.unnamed_children += 1
            label += str(parent.unnamed_children)
        boilerplate_markers = _BOILERPLATE_KEYWORDS.intersection(
            names
        ) | _BOILERPLATE_TAGS & {tag}
        is_article_header = (
            boilerplate_markers == {"header"} and self._open_tags["article"]
        )

        self._inside = Element(
            tag, parent, _key(parent.role, label), bool(names), len(self._tokens)
        )
        self._tokens.append(Token(self._inside.role, self._inside))
        self._open_tags[tag] += 1
        parent.has_children = True
        if is_hidden or boilerplate_markers and not is_article_header:
            self._furniture.append(self._inside)

    def _close(self) -> None:
        element, self._inside = self._inside, self._inside.parent
        element.last = len(self._tokens)
        self._tokens.append(Token(element.role ^ 2, self._inside))
        self._open_tags[element.tag] -= 1
        self._in_link = False

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            prose_chars = max(len(text) - self._link_chars, 0)
            self._tokens.append(
                Token(
                    _key(self._inside.role, text) | 1, self._inside, text, prose_chars
                )
            )
        self._pieces, self._link_chars = [], 0

    def _furniture_flags(self) -> list[bool]:
        """Flag boilerplate tokens, exempting wrappers: containers with an h1 and more prose than all unflagged text."""
        flags = self._covered(self._furniture)
        unflagged_chars = sum(
            token.prose
            for token, flagged in zip(self._tokens, flags, strict=True)
            if not flagged
        )
        h1_ancestors = {
            element
            for token in self._tokens
            if token.inside.tag == "h1"
            for element in token.inside.lineage()
        }
        wrappers = {
            element
            for element in h1_ancestors.intersection(self._furniture)
            if (element.tag in _CONTAINER_TAGS or element.tag == "form")
            and self._prose_below_title(element) > unflagged_chars
        }
        return (
            self._covered(
                [element for element in self._furniture if element not in wrappers]
            )
            if wrappers
            else flags
        )

    def _prose_below_title(self, element: Element) -> int:
        return sum(
            token.prose
            for token in self._tokens[element.first : element.last]
            if token.inside.tag != "h1"
        )

    def _covered(self, elements: list[Element]) -> list[bool]:
        flags = [False] * len(self._tokens)
        for element in elements:
            if not flags[element.first]:
                flags[element.first : element.last] = [True] * (
                    element.last - element.first
                )
        return flags


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the words in an element's class, id and role (digits removed), and whether the element is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = _NAME_WORD.findall(
        " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    return [name.lower() for name in names], "hidden" in values or bool(
        _HIDING_STYLE.search(values.get("style", ""))
    )

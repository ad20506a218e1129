"""Parse an HTML page into a tree of block-level elements and their text blocks.

Like a browser, the parser tolerates unclosed and stray tags, markup inside scripts and unquoted attribute values.
It runs in linear time in the page size, regardless of nesting depth.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape


class Role(IntEnum):
    """The semantic role of an element, inferred from its tag and attributes."""

    CONTAINER = 0
    SECTION = 1
    PROSE = 2
    NAMED_PROSE = 3
    HEADING = 4
    HEADLINE = 5
    ARTICLE = 6
    MAIN = 7
    HEADER = 8
    FURNITURE = 9
    HIDDEN = 10
    TABLE_PART = 11


# Default role of each block-level HTML element.
BLOCK_ROLES = {
    **dict.fromkeys("div center table hgroup".split(), Role.CONTAINER),
    **dict.fromkeys("thead tbody tfoot tr th td".split(), Role.TABLE_PART),
    **dict.fromkeys(
        "p pre blockquote ul ol li dl dt dd figure figcaption caption address".split(),
        Role.PROSE,
    ),
    **dict.fromkeys("details summary".split(), Role.PROSE),
    **dict.fromkeys("h2 h3 h4 h5 h6".split(), Role.HEADING),
    **dict.fromkeys(
        "nav footer aside form fieldset menu dialog search".split(), Role.FURNITURE
    ),
    "section": Role.SECTION,
    "h1": Role.HEADLINE,
    "article": Role.ARTICLE,
    "main": Role.MAIN,
    "header": Role.HEADER,
}
# Raw text elements are neither parsed nor displayed, void elements have no content, and ignored ones hold no prose.
RAW_TAGS = "script style title textarea iframe noscript noembed noframes".split()
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
IGNORED_TAGS = frozenset(
    "button select datalist svg canvas template object audio video".split()
)
# Start tag -> (open elements it implicitly closes, elements that limit the scope of that search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
# Words in a class, id or ARIA role that indicate site boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer gdpr login masthead menu menubar modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply search share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# A name such as "has-sidebar" or "tag-cookies" describes the page, not the element.
MODIFIER_WORDS = frozenset("has no with without category tag".split())
# A header with one of these words in its name belongs to the article, not the site.
STORY_WORDS = frozenset("article content entry post story".split())

_MARKUP = re.compile(
    r"""<(?:
        (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?:"[^"]*+"|'[^']*+')?+ )*+) >?  # a tag
        | !-- (?: -?> | .*? (?:--!?>|\Z) )                                            # a comment
        | [!?/] [^>]*+ >?                                                             # a declaration
    )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RELEVANT_ATTRIBUTE = re.compile(
    r"class|id\s*=|role|hidden|style|itemprop", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL = re.compile(r"\b(?=[a-f]*\d)[\da-f]{4,}\b|\d+")


@dataclass
class PageTree:
    """A page's elements (root first) and text blocks, both in document order.

    A signature is an element's tag, class and id with serial numbers removed. ``owners`` holds the index of each
    block's element, and ``linked`` holds the number of link text characters in each block.
    """

    parents: list[int] = field(default_factory=lambda: [-1])
    signatures: list[str] = field(default_factory=lambda: [""])
    roles: list[int] = field(default_factory=lambda: [Role.CONTAINER])
    texts: list[str] = field(default_factory=list)
    owners: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)


def parse_page(html: str) -> PageTree:
    """Parse a page, decoding character references, collapsing whitespace and splitting blocks at ``br``."""
    builder = _TreeBuilder()
    position = int(html.startswith("\ufeff"))
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag not in _RAW_END_PATTERNS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_END_PATTERNS[tag].search(html, position).end()
    builder.add_text(html[position:])
    builder.end_block()
    return builder.tree


def _classify_element(tag: str, attributes: str) -> tuple[str, Role]:
    """Return an element's signature and role. Results for short tags are cached, since sites repeat them."""
    attributes = attributes if _RELEVANT_ATTRIBUTE.search(attributes) else ""
    return (_parse_attributes_cached if len(attributes) <= 256 else _parse_attributes)(
        tag, attributes
    )


def _parse_attributes(tag: str, attributes: str) -> tuple[str, Role]:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    role = BLOCK_ROLES.get(tag, Role.CONTAINER)
    # A heading's id is generated from its text, so it does not indicate the element's role.
    name_attributes = (
        ("class", "role")
        if role in (Role.HEADING, Role.HEADLINE)
        else ("class", "id", "role")
    )
    names = _SERIAL.sub(
        "", " ".join(values.get(key, "") for key in name_attributes)
    ).split()
    word_sets = [{word.lower() for word in _NAME_WORD.findall(name)} for name in names]
    words = set().union(
        *(word_set for word_set in word_sets if word_set.isdisjoint(MODIFIER_WORDS))
    )
    if (
        tag in IGNORED_TAGS
        or "hidden" in values
        or _INVISIBLE.search(values.get("style", ""))
    ):
        role = Role.HIDDEN
    elif role == Role.MAIN or values.get("role") == "main":
        role = Role.MAIN
    elif role == Role.FURNITURE or not words.isdisjoint(BOILERPLATE_WORDS):
        role = Role.FURNITURE
    elif values.get("role") == "article":
        role = Role.ARTICLE
    elif tag == "div" and "header" in words and words.isdisjoint(STORY_WORDS):
        role = Role.HEADER
    elif role == Role.PROSE and names:
        role = Role.NAMED_PROSE
    return " ".join([tag, *sorted(names)]), role


_parse_attributes_cached = lru_cache(maxsize=4096)(_parse_attributes)


class _TreeBuilder:
    """Builds a ``PageTree`` by tracking the stack of open elements and buffering text until a block ends."""

    def __init__(self) -> None:
        self.tree = PageTree()
        # Stack of (tag, enclosing block element, whether text is suppressed, whether inside a link).
        self.open = [("", 0, False, False)]
        self.depths: dict[str, list[int]] = {}
        self.parts: list[str] = []
        self.link_characters = 0

    def add_text(self, text: str) -> None:
        _, _, suppressed, in_link = self.open[-1]
        if not suppressed:
            self.parts.append(_decode_references(text) if "&" in text else text)
            if in_link:
                self.link_characters += len(" ".join(self.parts[-1].split()))

    def end_block(self) -> None:
        if not self.parts:
            return
        if text := " ".join("".join(self.parts).split()):
            self.tree.texts.append(text)
            self.tree.owners.append(self.open[-1][1])
            self.tree.linked.append(min(self.link_characters, len(text)))
        self.parts, self.link_characters = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
            return
        if tag not in BLOCK_ROLES and f" {attributes}".endswith(('"/', "'/", " /")):
            return
        signature, role = _classify_element(tag, attributes)
        # A custom element with a boilerplate name may wrap the whole page, so it is scored like any other block.
        is_block = tag in BLOCK_ROLES or ("-" in tag and role == Role.FURNITURE)
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags), default=0) for tags in IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth and (
                is_block or self.open[close_depth][1] == self.open[-1][1]
            ):
                self._close(close_depth)
        if is_block:
            self.end_block()
            self._close(self._depth("p"))
        _, element, suppressed, in_link = self.open[-1]
        if is_block:
            self.tree.parents.append(element)
            self.tree.signatures.append(signature)
            self.tree.roles.append(role)
            element = len(self.tree.parents) - 1
        is_code = bool(self._depth("pre") or self._depth("code"))
        suppressed = (
            suppressed
            or role == Role.HIDDEN
            or (role == Role.FURNITURE and not is_block and not is_code)
        )
        self.depths.setdefault(tag, []).append(len(self.open))
        self.open.append(
            (
                tag,
                element,
                suppressed,
                in_link or (tag == "a" and "href" in attributes.lower()),
            )
        )

    def end(self, tag: str) -> None:
        depth = self._depth(tag)
        if tag in ("p", "br") or (depth and tag in BLOCK_ROLES):
            self.end_block()
        # A misnested formatting end tag must not close blocks opened after its start tag.
        if (
            tag in BLOCK_ROLES
            or tag in IGNORED_TAGS
            or tag == "a"
            or self.open[depth][1] == self.open[-1][1]
        ):
            self._close(depth)

    def _depth(self, tag: str) -> int:
        """Return the stack depth of the innermost open element with this tag, or 0 if none is open."""
        depths = self.depths.get(tag)
        return depths[-1] if depths else 0

    def _close(self, depth: int) -> None:
        """Close the element at ``depth`` and its descendants. The root stays open."""
        if not depth:
            return
        if self.open[depth - 1][1] != self.open[-1][1]:
            self.end_block()
        for tag, *_ in self.open[depth:]:
            self.depths[tag].pop()
        del self.open[depth:]


def _decode_references(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A reference with thousands of digits exceeds Python's int conversion limit, and is out of range anyway.
        return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text))

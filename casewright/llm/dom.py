"""Parse a web page into a tree of the block-level elements that contain text.

A node's id is a hash of the host and its path from the root, so the same position on two pages of
a site gets the same id. Sibling paragraphs, list items and rows with the same style share a node
because their count varies between pages; other siblings are distinguished by ordinal.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# Element roles derived from the markup. PROSE is a paragraph, heading or list without a class. A
# SECTION is either declared as one or repeats the class of an earlier sibling. FURNITURE is
# boilerplate identified by its tag, or by a name for per-page content that entropy cannot detect.
CONTAINER, PROSE, STYLED_PROSE, HEADLINE, TABLE, SECTION, ARTICLE, MAIN, FURNITURE = (
    range(9)
)
# Boilerplate suspicion levels derived from class, id and role: none, a weak hint such as
# ``social-impact``, static boilerplate such as ``cookie-bar``, or dynamic such as ``comment-list``.
UNSUSPECTED, HINTED, NAMED_FIXED, NAMED_VARYING = range(4)

_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption caption summary".split()
)
_TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BLOCK_TAGS = frozenset(
    "div section article main center details address hgroup fieldset".split()
)
_BLOCK_TAGS |= _PROSE_TAGS | _TABLE_TAGS | _BOILERPLATE_TAGS
_RAW_TEXT_TAGS = ("script", "style", "title", "textarea", "iframe", "noscript")
_IGNORED_TAGS = frozenset(
    "template svg button select label object audio video canvas".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TAGS_CLOSED_BY_BLOCK = _HEADING_TAGS | {"p"}
# Words in a class, id or role that indicate boilerplate rather than main content.
_DYNAMIC_BOILERPLATE_WORDS = frozenset(
    """ad adbox ads advert advertisement advertising adverts aside breadcrumb breadcrumbs comment
    comments complementary contentinfo footer mainmenu nav navbar navigation pagination promo
    recommended related replies reply sidebar sponsor sponsored subnav topnav trending""".split()
)
_BOILERPLATE_WORDS = _DYNAMIC_BOILERPLATE_WORDS | frozenset(
    """banner consent cookie cookiebar cookies copyright foot gdpr header login masthead menu modal
    newsletter notice popup share signup social subscribe toolbar topbar""".split()
)
# Words that only describe an element's position or structure and do not affect its classification.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box btn button buttons col column container
    content entry form global icon icons inline inner item items js left link links list main module
    outer page panel post posts primary reader right secondary section site slot stories text thread
    top unit user widget wrap wrapper""".split()
)
# Leading headings that mark a container as boilerplate even if its attributes do not.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?i)[\W\d]*(?:(?:readers?'? )?comments?|replies|leave a (?:reply|comment)|kommentare"
    r"|commentaires|comentarios|related (?:articles|posts|stories)|advertisement)[\W\d]*"
)
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER_PATTERN = re.compile("[0-9]{3,}")
# Eight digits already exceed the Unicode range, and thousands of digits would crash the decoder.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """A single element, or a group of sibling paragraphs with the same style.

    Attributes:
        style: The ids of the child nodes.
        link_chars: The number of characters of the node's own text that are inside links.
        prose_until: Children with an index below this start before the node's last paragraph.
    """

    id: int
    parent: int
    role: int
    suspicion: int = UNSUSPECTED
    style: list[int] = field(default_factory=list)
    link_chars: int = 0
    prose_until: int = 0
    is_heading: bool = False


@dataclass(slots=True)
class _OpenElement:
    tag: str
    id: int = 0
    role: int = CONTAINER
    suspicion: int = UNSUSPECTED
    unread: bool = False
    children: dict[str, int] = field(default_factory=dict)


def hash_to_long(text: str, seed: int = 0) -> int:
    """Return a hash of the text that fits in a signed 64-bit integer."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


class Page(HTMLParser):
    """An HTML parser that tolerates arbitrarily malformed input.

    Attributes:
        nodes: All nodes, parents before children; ``Node.parent`` is an index into this list.
        blocks: ``(node index, text)`` pairs in document order, with whitespace collapsed.
    """

    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self, host: str, html: str):
        super().__init__()
        self.nodes = [Node(hash_to_long(host), -1, CONTAINER)]
        self.blocks: list[tuple[int, str]] = []
        self._positions = {self.nodes[0].id: 0}
        self._open = [_OpenElement("", self.nodes[0].id)]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False
        self.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
        # Unparsed input starting with "<" is a truncated tag or comment; do not flush it as text.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()
        while len(self._open) > 1:
            self._pop()
        self._end_block()

    def parse_html_declaration(self, i: int) -> int:
        return self.parse_bogus_comment(i)

    def _suspicion(self, tag: str, attributes: dict[str, str | None]) -> int:
        """Return the highest boilerplate suspicion level among the class, role and id names."""
        # Skip the id of a heading or paragraph: it is an anchor, often generated from the text.
        keys = (
            ("class", "role")
            if tag in _TAGS_CLOSED_BY_BLOCK
            else ("class", "role", "id")
        )
        names = " ".join(attributes.get(key) or "" for key in keys)
        max_level = UNSUSPECTED
        for name in (
            ()
            if self._open_tags["pre"]
            else _STATE_CLASS_PATTERN.sub("", names).split()
        ):
            words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
            if self._open_tags["article"] or words & {
                "entry",
                "post",
                "article",
                "content",
            }:
                words.discard("header")
            if words & _BOILERPLATE_WORDS:
                level = (
                    NAMED_VARYING if words & _DYNAMIC_BOILERPLATE_WORDS else NAMED_FIXED
                )
                other_words = words - _BOILERPLATE_WORDS - _LAYOUT_WORDS
                max_level = max(max_level, HINTED if other_words else level)
        return max_level

    def _role(self, tag: str, attributes: dict[str, str | None], suspicion: int) -> int:
        if tag == "h1":
            return HEADLINE
        if tag == "main" or attributes.get("role") == "main":
            return MAIN
        if tag == "header" and self._open_tags["article"]:
            return SECTION
        if tag in _BOILERPLATE_TAGS or suspicion == NAMED_VARYING:
            return FURNITURE
        if tag in _PROSE_TAGS:
            return STYLED_PROSE if attributes.get("class") else PROSE
        return {"article": ARTICLE, "section": SECTION, "table": TABLE}.get(
            tag, CONTAINER
        )

    def _push_block(self, tag: str, attributes: dict[str, str | None]) -> None:
        suspicion = self._suspicion(tag, attributes) if attributes else UNSUSPECTED
        parent = self._open[-1]
        label = tag
        role = self._role(tag, attributes, suspicion)
        if (
            names := attributes.get("class")
            or tag not in _PROSE_TAGS
            and attributes.get("id")
        ):
            label += "." + _SERIAL_NUMBER_PATTERN.sub(
                "", names.strip().partition(" ")[0]
            )
        if tag not in _PROSE_TAGS:
            ordinal = parent.children[label] = parent.children.get(label, 0) + 1
            label += f"#{ordinal}"
            role = SECTION if role == CONTAINER and names and ordinal > 1 else role
        self._push(_OpenElement(tag, hash_to_long(label, parent.id), role, suspicion))

    def _push(self, element: _OpenElement) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> str:
        if not self._open[-1].unread:
            self._end_block()
            self._in_link = False
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _position_of_open_element(self) -> int:
        """Return the innermost open element's node index, creating it and ancestors if missing."""
        depth = len(self._open) - 1
        while self._open[depth].id not in self._positions:
            depth -= 1
        position = self._positions[self._open[depth].id]
        for element in self._open[depth + 1 :]:
            self.nodes[position].style.append(element.id)
            self.nodes.append(
                Node(element.id, position, element.role, element.suspicion)
            )
            position = self._positions[element.id] = len(self.nodes) - 1
        return position

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            parent = self._open[-2:][0]
            is_first_text = parent.id not in self._positions and parent.role in (
                CONTAINER,
                SECTION,
            )
            if is_first_text and _BOILERPLATE_HEADING_PATTERN.fullmatch(text):
                parent.role = FURNITURE
            position = self._position_of_open_element()
            node = self.nodes[position]
            node.link_chars += min(self._link_chars, len(text))
            node.is_heading = self._open[-1].tag in _HEADING_TAGS
            if node.role in (PROSE, STYLED_PROSE):
                self.nodes[node.parent].prose_until = len(self.nodes)
            self.blocks.append((position, text))
        self._parts, self._link_chars, self._after_break = [], 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        is_block = tag in _BLOCK_TAGS
        if is_block:
            implied_ends = _IMPLIED_END_TAGS.get(tag, ())
            while (
                self._open[-1].tag in _TAGS_CLOSED_BY_BLOCK
                or self._open[-1].tag in implied_ends
            ):
                self._pop()
        if tag in _VOID_TAGS:
            self._handle_void(tag)
        elif tag in ("html", "head", "body"):
            return
        elif self._is_unread(tag, attributes):
            self._push(_OpenElement(tag, unread=True))
        elif is_block:
            self._end_block()
            self._push_block(tag, attributes)
        elif tag == "a":
            self._in_link = "href" in attributes

    def _is_unread(self, tag: str, attributes: dict[str, str | None]) -> bool:
        """Return whether to skip an element: scripts, controls, hidden or inline boilerplate."""
        if self._open[-1].unread or tag in _IGNORED_TAGS or tag in _RAW_TEXT_TAGS:
            return True
        style = (attributes.get("style") or "").replace(" ", "").lower()
        if (
            "hidden" in attributes
            or "display:none" in style
            or "visibility:hidden" in style
        ):
            return True
        is_styled_inline = tag not in _BLOCK_TAGS and "class" in attributes
        return is_styled_inline and self._suspicion(tag, attributes) == NAMED_VARYING

    def _handle_void(self, tag: str) -> None:
        """Treat one ``<br>`` as a space; end the block at ``<hr>`` or a consecutive ``<br>``."""
        if self._open[-1].unread:
            return
        if tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        while self._open_tags.get(tag) and self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._parts.append(data)
            self._link_chars += len(data) * self._in_link
            self._after_break &= data.isspace()

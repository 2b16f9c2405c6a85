"""Parse a web page into a tree of block elements using the standard library's HTML parser.

As in browser layout, inline elements are merged into the surrounding text, and each run of text between two block
boundaries becomes a separate node.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_BREAK_TAGS = frozenset("br hr".split())
_VOID_TAGS = _BREAK_TAGS | frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())

# Maps a start tag to (elements it implicitly closes, elements that limit the search scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

# Tags, ARIA roles and class/ID keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe".split()
)
# Classes such as "has-sidebar" or "tag-cookies" do not describe the element's own role.
_QUALIFIERS = frozenset("category has no tag with without".split())
# Keywords that distinguish an article header, such as "post-header", from a site header.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NAME_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERSIZED_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Node:
    """A block element, or a text node if ``tag`` is empty. Counts exclude child nodes."""

    tag: str
    parent: int
    furniture: bool = False
    text: str = ""
    link_characters: int = 0
    tags: int = 0
    links: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, starting with the body. Malformed input still yields a tree."""
    builder = _TreeBuilder()
    builder.feed(
        _OVERSIZED_CHAR_REF_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", -1)]
        self._open, self._open_tags = [0], Counter()
        self._pieces = []
        self._link_characters = 0
        self._in_link = False
        # State of the inline element being skipped: its tag, nesting depth and number of enclosing blocks.
        self._muted_tag = ""
        self._muted_depth = 0
        self._muted_blocks = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS:
            self._end_run()
            self._close_implied(tag)
            self.nodes.append(
                Node(tag, self._open[-1], self._is_furniture(tag, attributes))
            )
            self._open.append(len(self.nodes) - 1)
            self._open_tags[tag] += 1
        elif tag in _BREAK_TAGS:
            self._end_run()
        elif tag not in _DOCUMENT_TAGS:
            block = self.nodes[self._open[-1]]
            block.tags += 1
            if tag == "a":
                self._in_link = "href" in attributes
                block.links += self._in_link
            if self._muted_depth:
                self._muted_depth += tag == self._muted_tag
            elif tag in _NON_TEXT_TAGS or (
                tag not in _VOID_TAGS and self._is_inline_furniture(tag, attributes)
            ):
                self._muted_tag, self._muted_depth, self._muted_blocks = (
                    tag,
                    1,
                    len(self._open),
                )

    def handle_endtag(self, tag: str) -> None:
        if self._muted_depth and tag == self._muted_tag:
            self._muted_depth -= 1
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_run()
            if self._open_tags[tag]:
                self._close_through({tag})

    def handle_data(self, data: str) -> None:
        if not self._muted_depth:
            self._pieces.append(data)
            if self._in_link:
                self._link_characters += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base parser raises an error for most such sections."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        """Drop any unterminated tag or comment, as browsers do. The base parser's recovery takes quadratic time."""
        if self.rawdata.startswith("<") and self.rawdata != "<":
            self.rawdata = ""
        super().close()
        self._end_run()

    def _end_run(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.nodes.append(
                Node(
                    "", self._open[-1], text=text, link_characters=self._link_characters
                )
            )
        self._pieces, self._link_characters = [], 0

    def _close_implied(self, tag: str) -> None:
        if self._open_tags["p"]:
            self._close_through({"p"})
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_tags[name] for name in tags_to_close):
            ancestor_tags = (self.nodes[index].tag for index in reversed(self._open))
            if (
                next(
                    name
                    for name in ancestor_tags
                    if name in tags_to_close or name in scope_tags
                )
                in tags_to_close
            ):
                self._close_through(tags_to_close)

    def _close_through(self, tags: set[str]) -> None:
        """Close the innermost open block matching ``tags``, along with any unclosed blocks inside it."""
        closed_tag = None
        while closed_tag not in tags:
            block = self.nodes[self._open.pop()]
            closed_tag = block.tag
            self._open_tags[closed_tag] -= 1
            self._in_link &= not block.links
        if (
            len(self._open) < self._muted_blocks
            and self._muted_tag not in _NON_TEXT_TAGS
        ):
            self._muted_depth = 0

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        words = {tag} if tag == "header" else set()
        for (
            name
        ) in f"{attributes.get('class', '')} {attributes.get('id', '') if tag not in HEADING_TAGS else ''}".split():
            parts = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
            words |= set() if parts & _QUALIFIERS else parts
        in_article = (
            self._open_tags["article"]
            or self._open_tags["main"]
            or words & _ARTICLE_WORDS
        )
        return bool(
            tag in _BOILERPLATE_TAGS
            or attributes.get("role", "").lower() in _BOILERPLATE_ROLES
            or words & _BOILERPLATE_WORDS
            or ("header" in words and not in_article)
            or _is_hidden(attributes)
        )

    def _is_inline_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        """Check for inline boilerplate. Inside ``pre``, classes such as "comment" are just syntax highlighting."""
        if not attributes:
            return False
        return (
            _is_hidden(attributes)
            if self._open_tags["pre"]
            else self._is_furniture(tag, attributes)
        )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )

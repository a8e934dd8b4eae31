"""Parse a web page into a stream of tag and word tokens, along with its visible text blocks."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories: void, inline, excluded from the text, and site boilerplate.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike
    strong sub sup time tt u var wbr""".split()
)
HIDDEN_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Elements that are implicitly closed by the next start tag of the same name.
NON_NESTING_TAGS = frozenset("a dd dt li p td th tr".split())
# Common class names, ids and roles of ads, notices, menus and reader comments.
BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|top|user|reader)[-_])?(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary"
    r"|consent|contentinfo|cookies?|footer|masthead|menu|nav|navbar|navigation|newsletter|notice|promo|related|share"
    r"|sidebar|sponsor\w*)(?![a-z])"
)
# Block kinds inferred from the markup: unclassified, article content and boilerplate.
PLAIN, ARTICLE, FURNITURE = range(3)


class Block(NamedTuple):
    """Text between two block-level tags, stored as a range in the token stream with its markup-based classification.

    ``region`` is a hash of the block's ancestor path, which is the same on pages with the same layout.
    """

    start: int
    size: int
    region: int
    kind: int


class _Element(NamedTuple):
    tag: str = ""
    region: int = 0
    in_article: bool = False
    is_furniture: bool = False
    unseen: bool = False


def parse_page(html: str) -> tuple[list[str], list[Block]]:
    """Parse a page into tokens and blocks. Tolerates unclosed and unmatched tags, and decodes character references."""
    parser = _PageParser()
    # Browsers read <![ as the start of a comment, whereas the parser rejects most of what can follow it.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.tokens, parser.blocks


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.tokens: list[str] = []
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in NON_NESTING_TAGS and self._open[-1].tag == tag:
            self.handle_endtag(tag)
        names = " ".join(
            value for name, value in attrs if value and name in ("class", "id", "role")
        ).lower()
        parent = self._open[-1]
        region = parent.region
        if tag not in INLINE_TAGS and tag not in HIDDEN_TAGS:
            self._end_block()
            self.tokens.append(
                f"<{tag} {re.sub(r'[0-9\n]+', '', names) if names else ''}>"
            )
            if names or tag != "p":
                region = zlib.crc32(self.tokens[-1].encode(), region)
        if tag in VOID_TAGS:
            return
        is_main = tag == "main" or ("role", "main") in attrs
        has_boilerplate_name = (
            bool(names)
            and tag not in ("html", "body")
            and bool(BOILERPLATE_NAME_PATTERN.search(names))
        )
        is_boilerplate = (
            has_boilerplate_name
            or tag in BOILERPLATE_TAGS
            or (tag == "header" and not parent.in_article)
        )
        is_hidden = (
            tag in HIDDEN_TAGS
            or (is_boilerplate and tag in INLINE_TAGS)
            or "hidden" in dict(attrs)
        )
        in_article = parent.in_article or is_main or tag == "article"
        # Main content resets the flag, since some sites wrap the whole page in a form or a sidebar-named container.
        in_boilerplate = (parent.is_furniture or is_boilerplate) and not is_main
        self._open.append(
            _Element(
                tag, region, in_article, in_boilerplate, parent.unseen or is_hidden
            )
        )
        self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS and tag not in HIDDEN_TAGS:
            self._end_block()
            self.tokens.append(f"</{tag} >")
        target_depth = self._depths[tag] - 1
        while self._depths[tag] > target_depth >= 0:
            self._depths[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._depths["a"] else 0

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            element = self._open[-1]
            is_menu = (
                self._linked > 0
                and not element.in_article
                and 3 * self._linked > 2 * sum(map(len, words))
            )
            kind = (
                FURNITURE
                if element.is_furniture or is_menu
                else ARTICLE if element.in_article else PLAIN
            )
            self.blocks.append(
                Block(len(self.tokens), len(words), element.region, kind)
            )
            self.tokens += words
        self._pieces, self._linked = [], 0

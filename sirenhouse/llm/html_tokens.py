"""Tokenize an HTML page into block-level tags and the text between them.

Each token has a role, a hash of its block path from the root, so the same paragraph yields different tokens in an
article and in a sidebar.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML elements grouped by how they are tokenized. All others are treated as inline and contribute only their text.
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section table tbody td tr".split()
)
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend "
    "li menu ol p pre summary tfoot th thead ul".split()
)
IGNORED_TAGS_PATTERN = (
    "button|iframe|noscript|script|select|style|svg|template|textarea|title"
)
# Maps a start tag to the open blocks it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tag names and class, id or role keywords that mark a block as boilerplate. A header inside an article contains
# the headline, so it is not treated as boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer form header masthead menu nav navbar navigation newsletter notice "
    "popup promo related share sidebar sponsor sponsored subscribe".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"<(?:({IGNORED_TAGS_PATTERN})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
# Python raises an error on integers with thousands of digits. Numbers that large are never valid code points.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_CLASS_ID_ROLE_ATTR = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
# Modifier classes such as "has-sidebar" describe the surrounding layout, not the element itself.
_WORD = re.compile(r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)[a-z]+")


class Block(NamedTuple):
    tag: str
    role: int
    furniture: bool
    # Index of the block's start tag in the token list.
    start: int


class Token(NamedTuple):
    """A start tag, end tag or text node. Identical tokens with the same role have the same `code` across pages."""

    code: int
    block: Block
    text: str = ""
    link_chars: int = 0


def tokenize(html: str) -> list[Token]:
    """Tokenize a page, skipping scripts, styles and comments. Unclosed blocks are closed automatically."""
    tokenizer, position = _PageTokenizer(), 0
    for markup in _MARKUP.finditer(html):
        if position < markup.start():
            tokenizer.add_text(html[position : markup.start()])
        position = markup.end()
        if markup[3]:
            tokenizer.add_tag(markup[3].lower(), bool(markup[2]), markup[4])
    tokenizer.add_text(html[position:])
    tokenizer.close_from(0)
    return tokenizer.tokens


def _hash_token(text: str, role: int) -> int:
    return xxh3_64_intdigest(text.encode(), role) >> 1


class _PageTokenizer:
    def __init__(self) -> None:
        self._open = [Block("", 0, False, 0)]
        self.tokens = [Token(0, self._open[0])]
        self._depths: dict[str, list[int]] = {"": [0]}
        self._siblings: dict[tuple[int, str], int] = {}
        self._texts: list[str] = []
        self._in_link, self._link_chars = False, 0

    def add_text(self, text: str) -> None:
        self._texts.append(
            unescape(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
            if "&" in text
            else text
        )
        if self._in_link:
            self._link_chars += len(self._texts[-1].strip())

    def add_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag in TEXT_BLOCK_TAGS or tag in CONTAINER_TAGS:
            if not is_closing:
                self._start(tag, attributes)
            elif self._depths.get(tag):
                self.close_from(self._depths[tag][-1])
        elif tag == "a":
            self._in_link = not is_closing
        elif tag == "br":
            self._texts.append(" ")
        elif tag == "hr":
            self._end_text()

    def close_from(self, depth: int) -> None:
        self._end_text()
        self._in_link = False
        while len(self._open) > depth:
            block = self._open.pop()
            self._depths[block.tag].pop()
            self.tokens.append(Token(~block.role, block))

    def _start(self, tag: str, attributes: str) -> None:
        self._end_text()
        while (
            self._open[-1].tag == "p"
            or self._open[-1].tag in IMPLIED_END_TAGS.get(tag, "").split()
        ):
            self.close_from(len(self._open) - 1)
        parent = self._open[-1]
        words = (
            _WORD.findall(" ".join(_CLASS_ID_ROLE_ATTR.findall(attributes.lower())))
            if attributes and tag != "body"
            else []
        )
        signature = " ".join([tag, *words])
        if tag in CONTAINER_TAGS:
            # Disambiguate containers with the same signature by their sibling index.
            self._siblings[parent.start, signature] = sibling_index = (
                self._siblings.get((parent.start, signature), 0) + 1
            )
            signature += str(sibling_index)

        boilerplate_markers = BOILERPLATE_WORDS.intersection([tag, *words])
        if self._depths.get("article"):
            boilerplate_markers -= {"header"}
        is_boilerplate = tag != "main" and (
            parent.furniture or bool(boilerplate_markers)
        )
        block = Block(
            tag, _hash_token(signature, parent.role), is_boilerplate, len(self.tokens)
        )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(block)
        self.tokens.append(Token(block.role, block))

    def _end_text(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                block = self._open[-1]
                self.tokens.append(
                    Token(
                        _hash_token(text, block.role + 1), block, text, self._link_chars
                    )
                )
            self._texts, self._link_chars = [], 0

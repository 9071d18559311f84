"""Segment an HTML page into a sequence of text blocks, each with the features of its ancestor elements."""

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# A path is a bitset of hashed features: one for each tag and each token of a class, id or role.
PATH_BITS = 4096

# Element categories based on the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python rejects integer strings with thousands of digits, and numbers that large are not valid code points anyway.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


class Block(NamedTuple):
    """Text between block-level tags. ``left`` and ``entered`` count DOM levels closed and opened since the last block."""

    text: str
    path: int
    link_share: float
    left: int
    entered: int


def encode_path(*features: str) -> int:
    """Hash features into a path bitset. ``div`` denotes a tag, and ``.menu`` a token of a class, id or role."""
    return sum({1 << zlib.crc32(feature.encode()) % PATH_BITS for feature in features})


def parse_blocks(html: str | None) -> list[Block]:
    """Parse HTML into non-empty text blocks, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("�", html or ""))
    parser.close()
    parser.end_block()
    return parser.blocks


def _extract_attribute_features(attributes: list[tuple[str, str | None]]) -> list[str]:
    features = []
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop"):
            features += [
                "." + token.lower()
                for token in _NAME_TOKEN_PATTERN.findall(value or "")
            ]
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            features.append(".hidden")
    return features


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.tags = [""]
        self.paths = [0]
        self.open = Counter()
        self.pieces, self.path, self.linked = [], -1, 0
        self.unseen = self.depth = self.last_depth = self.lowest = self.left = 0
        self.after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self.after_break:
            # Treat a single <br> as whitespace; a second consecutive one ends the block.
            self.pieces.append(" ")
            self.after_break = True
        elif tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS and not self.unseen:
            self.end_block()
            if self.open["p"] and tag not in _VOID_TAGS:
                self.handle_endtag("p")
            while self.tags[-1] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
        if tag not in _VOID_TAGS:
            self.tags.append(tag)
            self.paths.append(
                self.paths[-1] | encode_path(tag, *_extract_attribute_features(attrs))
            )
            self.open[tag] += 1
            self.unseen += tag in _IGNORED_TAGS

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:
            if tag not in _INLINE_TAGS and not self.unseen:
                self.end_block()
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.unseen or not data:
            return
        self.pieces.append(data)
        if not data.isspace():
            if self.path < 0:
                self.depth, self.left = len(self.tags), self.last_depth - self.lowest
            self.path &= self.paths[-1]
            self.linked += len(data) if self.open["a"] else 0
            self.after_break = False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if self.path >= 0:
            text = "".join(self.pieces)
            levels_entered = self.depth - self.last_depth + self.left
            self.blocks.append(
                Block(
                    " ".join(text.split()),
                    self.path,
                    self.linked / len(text),
                    self.left,
                    levels_entered,
                )
            )
            self.last_depth = self.lowest = self.depth
        self.pieces, self.path, self.linked = [], -1, 0

    def _close_innermost(self) -> str:
        tag = self.tags.pop()
        self.paths.pop()
        self.open[tag] -= 1
        self.unseen -= tag in _IGNORED_TAGS
        self.lowest = min(self.lowest, len(self.tags))
        return tag

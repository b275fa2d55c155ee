"""The text blocks of an HTML page: its leaf elements' texts, each with what encloses it.

Scripts, styles, titles and controls are no text. Tags that are never closed, quotes that
never end and text outside any element are read as browsers do, roughly: a paragraph ends
where another block begins, and a list item or table cell where the next one does.
"""

import re
import zlib
from functools import lru_cache
from html import unescape
from typing import NamedTuple

PATH_BITS = 2048

BLOCK_TAGS = frozenset(
    """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is not text of the page.
SILENT_TAGS = frozenset(
    """audio button canvas datalist iframe math noscript object script select style svg template
    textarea title video""".split()
)
# Elements that end where another of their kind begins, unless one of the second kind lies between.
SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>?))""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """``path`` has a bit for each hashed name of the tags, classes and ids around the text."""

    text: str
    path: int
    link_share: float


@lru_cache(maxsize=20_000)
def _bit(name: str) -> int:
    return 1 << (zlib.crc32(name.encode()) % PATH_BITS)


def _path(tag: str, attributes: str) -> int:
    path = _bit(f"<{tag}")
    if "=" in attributes:
        for names in _NAMES.findall(attributes):
            for word in _WORD.findall(names.lower()):
                path |= _bit(f".{word}")
    return path


@lru_cache
def _end_of(tag: str) -> re.Pattern:
    return re.compile(rf"</{tag}\b[^>]*>?", re.I)


def page_blocks(html: str) -> list[Block]:
    """All blocks of a page with any text, in page order, white space in them turned into one space."""
    blocks, parts, linked, in_link = [], [], 0, False
    stack = [("", 0)]
    at, size = 0, len(html)

    def finish(leaf: int) -> None:
        nonlocal linked
        if parts:
            raw = "".join(parts)
            text = " ".join(unescape(raw).split())
            if text:
                blocks.append(Block(text, leaf, linked / len(raw)))
            parts.clear()
            linked = 0

    while at < size:
        mark = _MARKUP.search(html, at)
        start = mark.start() if mark else size
        if start > at:
            parts.append(html[at:start])
            linked += (start - at) * in_link
        if not mark:
            break
        at = mark.end()
        closing, tag, attributes = mark.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in SILENT_TAGS and not closing:
            end = _end_of(tag).search(html, at)
            if end or tag in ("script", "style"):
                at = end.end() if end else size
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not closing
        elif tag in BLOCK_TAGS:
            finish(stack[-1][1])
            in_link = False
            if closing:
                _close(stack, {tag}, set())
                continue
            if stack[-1][0] == "p":
                stack.pop()
            if tag in SIBLINGS:
                _close(stack, *SIBLINGS[tag])
            if tag != "hr":
                stack.append((tag, stack[-1][1] | _path(tag, attributes)))
    finish(stack[-1][1])
    return blocks


def _close(stack: list, tags: set, barriers: set) -> None:
    """Leave the innermost element of ``tags``, with all inside it, if no barrier encloses it more closely."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i][0] in tags:
            del stack[i:]
            return
        if stack[i][0] in barriers:
            return

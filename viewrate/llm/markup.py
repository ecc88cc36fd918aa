"""Leaf blocks of web pages: the text between block-level tags, with the path of tags above it."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+>|[^>]*(?:>|\Z))", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME = re.compile(r"[a-z]+")

#: Elements that run inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr "
    "math mfrac mi mn mo mover mroot mrow mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics".split())
#: Elements whose content is never text of the page; those of them that run on to its end if nothing closes
#: them; and elements that have no content.
RAW = frozenset("annotation iframe noscript object script style svg template title".split())
ENDLESS = frozenset("script style title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag of these also ends an open one of the same kind.
REPEATS = frozenset("p li dt dd tr td th option".split())


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: float


def leaf_blocks(html: str) -> list[Block]:
    """Blocks in page order; references decoded, white space inside a block made one space."""
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    at = link_depth = linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            found.append(Block(tuple(n for _, names in stack for n in names), text, min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    while token := _TOKEN.search(html, at):
        pieces.append(html[at : token.start()])
        linked += link_depth and token.start() - at
        at, (ends, tag, rest) = token.end(), token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW:
            # Only drawings can close themselves; on other elements the slash means nothing
            if not ends and not (tag == "svg" and rest.endswith("/>")):
                shut = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                at = shut.end() if shut else len(html) if tag in ENDLESS else at
        elif tag in INLINE:
            if tag == "a":
                link_depth = int(not ends)
            elif tag == "br":
                pieces.append(" ")
        else:
            close()
            if ends:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == tag:
                        del stack[i:]
                        break
            elif tag not in VOID and tag != "head":  # a head may end without a tag, and holds no text of its own
                if tag in REPEATS and stack and stack[-1][0] == tag:
                    stack.pop()
                names = _NAME.findall(" ".join("".join(m) for m in _NAMES.findall(rest)).lower()) if "=" in rest else []
                stack.append((tag, (f"<{tag}>", *names)))
    pieces.append(html[at:])
    close()
    return found

"""Byte-level BPE token ids at the speed of a dictionary lookup.

A byte-level BPE vocabulary first cuts a text into pre-tokens (a word with its leading space, a run
of digits, a run of punctuation, white space) and merges bytes inside each pre-token alone.  So
ids of a text are the joined ids of its pre-tokens, and a worker that remembers the pre-tokens
it has met encodes a text with one pattern search and one join.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from typing import Any

#: Pre-tokens remembered by a worker before it forgets them all and starts again.
CACHE_ENTRIES = 600_000

#: Characters whose class (letter, digit, space, other) is the same in every Unicode version and in
#: Python's patterns; a text with any other character is encoded whole by the tokenizer library.
_KNOWN = re.compile(
    r"[\t-\r -~\xa0-\xb1\xb4-\xb8\xbb\xbf-\u024f\u0391-\u03a1\u03a3-\u03c9\u0400-\u0481\u048a-\u0523"
    r"\u2010-\u2027\u2030-\u205e\u20ac\u3001-\u3003\u3041-\u3094\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]*"
)
_PRETOKEN = r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+"


class PieceEncoder:
    """Encodes texts with a tokenizer given as the content of its ``.json`` file.

    ``value`` turns the ids of one pre-token into what the caller wants to keep of it.
    """

    def __init__(self, content: str, value: Callable[[list[int]], Any], known: dict[str, Any] | None = None):
        from tokenizers import Tokenizer

        spec = json.loads(content)
        self.library = Tokenizer.from_str(content)
        self.value = value
        self.pieces = _Pieces(_piece_ids(spec, self.library), value, known or {})
        self.special = [t["content"] for t in spec["added_tokens"]]
        step = spec["pre_tokenizer"] or {}
        plain = not spec["normalizer"] and not spec["post_processor"] and not spec["truncation"]
        plain = plain and step.get("type") == "ByteLevel" and not step["add_prefix_space"] and step.get("use_regex", True)
        self.search = re.compile("|".join([*map(re.escape, self.special), _PRETOKEN])).findall if plain else None

    def __call__(self, text: str) -> list[Any]:
        """The kept values of all pre-tokens, in order (one value for a text the library encodes)."""
        if self.search and _KNOWN.fullmatch(text) and not any(s in text for s in self.special):
            return list(map(self.pieces.__getitem__, self.search(text)))
        return [self.value(self.library.encode(text, add_special_tokens=False).ids)]


class _Pieces(dict):
    def __init__(self, ids: Callable[[str], list[int]], value: Callable[[list[int]], Any], known: dict[str, Any]):
        super().__init__(known)
        self.ids, self.value, self.known = ids, value, known

    def __missing__(self, piece: str) -> Any:
        if len(self) >= CACHE_ENTRIES + len(self.known):
            self.clear()
            self.update(self.known)
        found = self.value(self.ids(piece))
        if len(piece) <= 64:
            self[piece] = found
        return found


def _piece_ids(spec: dict, library) -> Callable[[str], list[int]]:
    """Ids of a single pre-token.

    Where merges are numbered in the order in which they apply, "merge the pair with the lowest
    id first" gives the library's result, and the rank-based encoder does that several times
    faster; any other vocabulary goes through the library itself.
    """
    model = spec["model"]
    vocab, merges = model["vocab"], model["merges"]
    joined = ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
    if model["type"] != "BPE" or [vocab.get(m) for m in joined] != list(range(256, 256 + len(joined))):
        return lambda piece: library.encode(piece, add_special_tokens=False).ids
    import tiktoken

    to_byte = _byte_letters()
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return b"".join(i.to_bytes(4, "little") for i in ids)


@lru_cache(maxsize=2)
def id_encoder(content: str) -> PieceEncoder:
    """A worker's encoder to id bytes, kept between tasks."""
    return PieceEncoder(content, id_bytes)

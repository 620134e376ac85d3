"""Token ids of whole texts with a byte-level vocabulary of the tokenizers library."""

from __future__ import annotations

import re
import string
import struct
from collections.abc import Callable

from tokenizers import Tokenizer

# The last blank before a word starts a new unit; other white space stays where it is.
BREAK = re.compile(r" (?=\S)")
MARKS = string.punctuation + string.digits
KEPT = 12 << 20  # characters

# Byte-level vocabularies write bytes that don't print as the characters from U+0100 on.
UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
SHOWN = {b: 256 + i for i, b in enumerate(UNPRINTED)}


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes texts, remembering the ids of word units it has seen.

    Byte-level vocabularies never merge across the blank before a word, from a letter to a
    mark or digit behind it, or across a single line break between words. Each unit is
    encoded once by the library and looked up afterwards, which gives the same ids as
    encoding the text as a whole. A text that names a special token is encoded whole. After ``KEPT`` characters of new units, those not used
    since the last ``KEPT`` are forgotten.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.starts: dict[str, bytes] = {}
        self.size = 0

    def word(self, unit: str) -> bytes:
        """Ids of a unit and the blank before it."""
        found = self.known.get(unit)
        if found is None:
            self.known[unit] = found = self.older.get(unit) or self.new(unit, " ", "Ġ", self.word)
            self.size += len(unit) + 8
        return found

    def start(self, unit: str) -> bytes:
        """Ids of a unit without a blank before it."""
        found = self.starts.get(unit)
        if found is None:
            self.starts[unit] = found = self.new(unit, "", "", self.start)
            self.size += len(unit) + 8
        return found

    def new(self, unit: str, blank: str, shown_blank: str, left: Callable[[str], bytes]) -> bytes:
        if unit.isalpha():  # a single word, which the model takes as it is
            shown = unit if unit.isascii() else unit.encode().decode("latin-1").translate(SHOWN)
            return packed([t.id for t in self.tokenizer.model.tokenize(shown_blank + shown)])
        head = unit.rstrip(MARKS)
        if len(head) < len(unit) and head[-1:].isalpha():
            return left(head) + self.start(unit[len(head):])
        if unit.count("\n") == 1:
            above, below = unit.split("\n")
            if above and below and not above[-1].isspace() and not below[0].isspace():
                return left(above) + self.start("\n") + self.start(below)
        return packed(self.tokenizer.encode(blank + unit, add_special_tokens=False).ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if self.size > KEPT:
            self.known, self.older, self.starts, self.size = {}, self.known, {}, 0
        named = {i: packed(self.tokenizer.encode(t, add_special_tokens=False).ids)
                 for i, t in enumerate(texts) if any(name in t for name in self.special)}
        cut = [[""] if i in named else t.split(" ") for i, t in enumerate(texts)]
        firsts = [c.pop(0) for c in cut]
        new = set().union(*cut).difference(self.known)
        odd = {u for u in new if not u or u[0].isspace()}
        if odd:  # blanks before other white space don't start a unit
            for i, units in enumerate(cut):
                if i not in named and not odd.isdisjoint(units):
                    firsts[i], *cut[i] = BREAK.split(texts[i])
            new = set().union(*cut).difference(self.known)
        for unit in new:
            self.word(unit)
        return [named[i] if i in named else self.start(f) + b"".join(map(self.known.__getitem__, c))
                for i, (f, c) in enumerate(zip(firsts, cut, strict=True))]

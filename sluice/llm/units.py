"""Splitting text into units that a byte-level BPE encodes independently.

The usual split pattern attaches a single space to the word after it and never lets a match run across
such a space. Text can therefore be cut before every space that stands between two non-space characters,
and the encoding of each unit can be kept: a few hundred thousand units make up almost all of a corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import regex

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space with a non-space character on either side. The lookbehind covers the space itself, so that the
# search can skip from space to space.
CUT = re.compile(r" (?<=\S )(?=\S)")
# Other white space beside a space.
MIXED = re.compile(r"[^\S ](?: |(?<= \s))")
# Characters that the split pattern takes off the end of a word, and keeps together there.
ENDINGS = ",.;:!?)"
GROUP_CHARS = 1_000_000
CACHE_UNITS = 1_200_000


class UnitCache:
    """Encodes texts as packed little-endian 32-bit ids, asking ``encode`` only for pieces not seen lately.

    ``encode`` takes a list of matches of ``pattern`` and returns their packed ids. The cache is bounded by
    ``most`` units, at about 150 bytes each; when it is full, the older half stays, which holds the most frequent ones.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = CACHE_UNITS, pattern: str = PATTERN):
        self._encode, self._most = encode, most
        self._pieces = regex.compile(pattern).findall
        self._known: dict[str, bytes] = {}

    def packed(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text; none for null and empty texts."""
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _group(self, texts: list[str]) -> list[bytes]:
        # A later unit stands for itself with a space before it. The first unit of a text has none, so it
        # is keyed with a leading space, which no later unit has.
        split = [CUT.split(text) if _loose(text) else text.split(" ") for text in texts]
        for units in split:
            units[0] = " " + units[0]
        known = self._known
        found = [list(map(known.get, units)) for units in split]
        missing = list({u for units, ids in zip(split, found, strict=True) if None in ids for u, i in zip(units, ids, strict=True) if i is None})
        if missing:
            new = self._new(missing)
            known.update(new)
            for units, ids in zip(split, found, strict=True):
                if None in ids:
                    ids[:] = [new[u] if i is None else i for u, i in zip(units, ids, strict=True)]
        packed = list(map(b"".join, found))
        if len(known) > self._most:
            self._known = dict(islice(known.items(), self._most // 2))
        return packed

    def _new(self, keys: list[str]) -> dict[str, bytes]:
        """Packed ids of units by key. The word of a unit such as "word," is encoded once for all its endings."""
        known, new, pieces, ended, other = self._known, {}, {}, [], []
        for key in keys:
            word = key.rstrip(ENDINGS)
            if not word.isalpha():
                other.append(key)
                continue
            if word not in known:
                pieces[" " + word] = word
            ended.append((key, word, " " + key[len(word) :]))
        split = [self._pieces(key[1:] if key[:1] == " " else " " + key) for key in other]
        for piece in {piece for found in split for piece in found} | {ending[1:] for *_, ending in ended if ending != " "}:
            if _key(piece) not in known:
                pieces[piece] = _key(piece)
        known.update(zip(pieces.values(), self._encode(list(pieces)), strict=True))
        for key, word, ending in ended:
            new[key] = known[word] + known[ending] if ending != " " else known[word]
        for key, found in zip(other, split, strict=True):
            new[key] = b"".join([known[_key(piece)] for piece in found])
        return new


def _loose(text: str) -> bool:
    """Whether a space stands beside white space or at an end, so that a plain split at spaces would be too fine."""
    return "  " in text or text[:1] == " " or text[-1:] == " " or MIXED.search(text) is not None


def _key(piece: str) -> str:
    return piece[1:] if piece[:1] == " " != piece[1:2] else " " + piece

"""Unicode character classes as explicit ranges, for fast patterns and lookup tables."""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import regex

#: Characters with Unicode's White_Space property.
WHITE_SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def major_categories() -> np.ndarray:
    """The first letter of every code point's general category, as its byte."""
    return np.frombuffer("".join(unicodedata.category(chr(c))[0] for c in range(0x110000)).encode(), np.uint8)


def ranges(categories: np.ndarray, category: str) -> str:
    """Inside of a pattern's character class with the 16-bit characters of a major category."""
    member = np.concatenate(([False], categories[:0x10000] == ord(category), [False]))
    edges = np.flatnonzero(member[1:] != member[:-1]).reshape(-1, 2)
    return "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in edges.tolist())


class Splitter:
    """``findall`` of a pattern using ``\\p{L}``, ``\\p{N}`` and ``\\s``.

    The standard engine reads 16-bit classes from a bitmap, several times
    faster than property lookups; texts with characters beyond 16 bits go to
    the property patterns.
    """

    def __init__(self, pattern: str):
        categories = major_categories()
        self._any = regex.compile(self._expand(pattern, {r"\s": WHITE_SPACE})).findall
        self._narrow = re.compile(self._expand(pattern, {
            r"\s": WHITE_SPACE, r"\p{L}": ranges(categories, "L"), r"\p{N}": ranges(categories, "N")})).findall

    @staticmethod
    def _expand(pattern: str, classes: dict[str, str]) -> str:
        out, inside, at = [], False, 0
        while at < len(pattern):
            name = next((k for k in (*classes, r"\S") if pattern.startswith(k, at)), None)
            if name == r"\S":
                out.append(f"[^{WHITE_SPACE}]")
            elif name:
                out.append(classes[name] if inside else f"[{classes[name]}]")
            else:
                name = pattern[at:at + 2] if pattern[at] == "\\" else pattern[at]
                inside = name == "[" or inside and name != "]"
                out.append(name)
            at += len(name)
        return "".join(out)

    def __call__(self, text: str) -> list[str]:
        narrow = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
        return (self._narrow if narrow else self._any)(text)

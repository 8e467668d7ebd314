"""Byte-level BPE vocabulary files, and cutting texts where no token can cross."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import regex

#: A text's blanks, as the vocabulary's split pattern understands them.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern of byte-level BPE: contractions, words, numbers, marks and blanks.
SPLIT_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANK}\p{{L}}\p{{N}}]+"
                 rf"|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
PRE_TOKEN = regex.compile(SPLIT_PATTERN)
_RUN_OF_BLANKS = re.compile(r" \s|\s ")
_WORD_START = re.compile(r"(?<=\S) (?=\S)")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_byte_level(path: str) -> dict:
    """Read a vocabulary file, refusing other kinds than plain byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    pre = data.get("pre_tokenizer") or {}
    plain = all(not t.get(flag) for t in data["added_tokens"] for flag in ("single_word", "lstrip", "rstrip", "normalized"))
    if (data["model"]["type"] != "BPE" or data.get("normalizer") or pre.get("type") != "ByteLevel" or not plain
            or pre.get("add_prefix_space") or not pre.get("use_regex", True)):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    return data


def split_words(text: str) -> list[str]:
    """Cut a text before every single space between two other characters.

    No token of the split pattern crosses such a place, so words can be encoded
    one by one. The first item starts the text; each of the others has lost the
    space before it.
    """
    if _RUN_OF_BLANKS.search(text):
        return _WORD_START.split(text)
    return text.split(" ")


class WordMemory:
    """What an encoder gives for words, remembered until they take up ``size`` bytes (about).

    ``encode`` takes a list of new words and returns one value for each. Words
    that follow a space are kept apart from those that start a text. Words of
    more than ``LONG`` characters are rare, and forgotten with the next texts.
    """

    LONG = 100
    #: What a remembered word takes beside its characters, and for each of them.
    WORD_BYTES, CHARACTER_BYTES = 250, 8

    def __init__(self, encode: Callable[[list[str]], list], size: int = 100 << 20):
        self.encode, self.size, self.held = encode, size, 0
        self.spaced: dict[str, object] = {}
        self.first: dict[str, object] = {}
        self.long: list[tuple[dict, str]] = []

    def learn(self, texts: list[list[str]]) -> None:
        """Make sure that every word of the given cut texts is known."""
        for known, word in self.long:
            known.pop(word, None)
        if self.held > self.size:
            self.spaced.clear()
            self.first.clear()
            self.held = 0
        first = list({words[0] for words in texts} - self.first.keys())
        spaced = list(set().union(*(words[1:] for words in texts)) - self.spaced.keys())
        self.long = [(known, word) for known, words in ((self.first, first), (self.spaced, spaced)) for word in words if len(word) > self.LONG]
        new = [*first, *(" " + word for word in spaced)]
        if new:
            found = self.encode(new)
            self.first.update(zip(first, found))
            self.spaced.update(zip(spaced, found[len(first):]))
            self.held += sum(self.WORD_BYTES + self.CHARACTER_BYTES * len(word) for word in new if len(word) <= self.LONG)

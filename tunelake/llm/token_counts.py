"""Token counts by merging byte pairs of many words at a time.

New words lie behind one another in flat NumPy arrays. In each round every word
applies its pair of lowest rank wherever it occurs; words without a known pair
leave the arrays, and what is left of them are their tokens. A long word takes
as many rounds as it has kinds of pairs, so it is merged by itself: each round
visits only the places of its pair, and renews only the ranks beside them.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tunelake.llm.columns import append, in_steps, map_text, texts
from tunelake.llm.vocabulary import PRE_TOKEN, WordMemory, byte_letters, read_byte_level, split_words


#: Bytes of a word from which it is merged by itself.
LONG_WORD = 500


class MergeTable:
    """The merge ranks of a vocabulary, looked up for arrays of symbol pairs."""

    def __init__(self, path: str):
        data = read_byte_level(path)
        vocab = data["model"]["vocab"]
        self.special = [token["content"] for token in data["added_tokens"]]
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.byte_ids[byte] = vocab[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        self.base = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in merges])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in merges])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; pairs that never merge get the number of merges."""
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], len(self.keys))


def merge_counts(table: MergeTable, words: list[bytes]) -> np.ndarray:
    """The number of tokens of each word."""
    counts = np.array([len(w) for w in words], np.int64)
    symbols = table.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), counts)
    never = len(table.keys)
    while len(symbols) > 1:
        rank = np.full(len(symbols), never)
        inside = word[1:] == word[:-1]
        rank[:-1][inside] = table.ranks(symbols[:-1][inside], symbols[1:][inside])
        starts = np.flatnonzero(np.concatenate([[True], ~inside]))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
        open_ = lowest < never
        if not open_.any():
            break
        symbols, word, rank, lowest = symbols[open_], word[open_], rank[open_], lowest[open_]
        chosen = rank == lowest
        # Of overlapping occurrences (a pair of equal symbols in a row), every other one merges.
        position = np.arange(len(chosen))
        run_start = np.maximum.accumulate(np.where(chosen & ~np.concatenate([[False], chosen[:-1]]), position, 0))
        chosen &= (position - run_start) % 2 == 0
        gone = np.concatenate([[False], chosen[:-1]])
        symbols[chosen] = table.merged[rank[chosen]]
        counts -= np.bincount(word[gone], minlength=len(counts))
        symbols, word = symbols[~gone], word[~gone]
    return counts


def merge_long(table: MergeTable, word: bytes) -> int:
    """The number of tokens of one word of any length."""
    symbols = table.byte_ids[np.frombuffer(word, np.uint8)]
    count = size = len(symbols)
    never = len(table.keys)
    before, after, rank = np.arange(-1, size - 1), np.arange(1, size + 1), np.full(size, never)
    waiting: dict[int, list[np.ndarray]] = {}  # places of pairs by rank; some may have changed since
    order: list[int] = []

    def renew(places: np.ndarray) -> None:
        rank[places] = never
        places = places[after[places] < size]
        rank[places] = table.ranks(symbols[places], symbols[after[places]])
        places = places[rank[places] < never]
        places = places[np.argsort(rank[places], kind="stable")]
        if len(places):
            edges = np.flatnonzero(np.diff(rank[places])) + 1
            for part in np.split(places, edges):
                own = int(rank[part[0]])
                if own not in waiting:
                    waiting[own] = []
                    heappush(order, own)
                waiting[own].append(part)

    renew(np.arange(size))
    while order:
        lowest = heappop(order)
        places = np.unique(np.concatenate(waiting.pop(lowest)))
        places = places[rank[places] == lowest]
        if not len(places):
            continue
        # Of overlapping occurrences, every other one merges.
        position = np.arange(len(places))
        joined = np.concatenate([[False], after[places[:-1]] == places[1:]])
        places = places[(position - np.maximum.accumulate(np.where(joined, 0, position))) % 2 == 0]
        gone = after[places]
        symbols[places], rank[gone] = table.merged[lowest], never
        after[places] = after[gone]
        inside = after[places] < size
        before[after[places][inside]] = places[inside]
        count -= len(places)
        renew(np.unique(np.concatenate([places, before[places][before[places] >= 0]])))
    return count


@lru_cache(maxsize=2)
def _counter(path: str):
    """A function from texts to token counts; a task's process keeps it, with the words it has met."""
    table = MergeTable(path)
    special = regex.compile("|".join(map(regex.escape, table.special))) if table.special else None

    def count_words(words: list[str]) -> list[int]:
        parts = [PRE_TOKEN.findall(word) for word in words]
        data = {part: part.encode("utf-8", "surrogatepass") for own in parts for part in own}
        short = [part for part, word in data.items() if len(word) < LONG_WORD]
        counts = dict(zip(short, merge_counts(table, [data[part] for part in short]).tolist()))
        counts |= {part: merge_long(table, word) for part, word in data.items() if len(word) >= LONG_WORD}
        return [sum(map(counts.__getitem__, own)) for own in parts]

    memory = WordMemory(count_words)

    def count(batch: list[str]) -> list[int]:
        segments, owner, found = [], [], [0] * len(batch)
        for i, text in enumerate(batch):
            pieces = special.split(text) if special else [text]
            found[i] = len(pieces) - 1
            for piece in pieces:
                if piece:
                    segments.append(split_words(piece))
                    owner.append(i)
        if segments:
            memory.learn(segments)
        for i, words in zip(owner, segments):
            found[i] += memory.first[words[0]] + sum(map(memory.spaced.__getitem__, words[1:]))
        return found

    return count


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Count the tokens of every whole text: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``.

    ``vocabulary`` is the path of a byte-level BPE file. Counts equal those of
    the ``tokenizers`` library without added tokens; a special string inside a
    text is one token. Null and empty texts have 0 bytes and 0 tokens. One row
    per input row, repeated rows included; other columns are neither read nor
    returned.
    """

    def kernel(batches):
        count = _counter(vocabulary)
        for batch in in_steps(batches, "text"):
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield append(batch, ["doc_id"], n_bytes=size, n_tokens=pa.array(count(texts(batch, "text")), pa.int64()))

    return map_text(docs.select("doc_id", "text"), kernel,
                    f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")

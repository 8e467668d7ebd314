"""Encoding and decoding with a SentencePiece vocabulary in one pass over the text.

For every position the codec keeps the piece that ends the best segmentation up
to it and a pointer to where that piece starts. A piece is no longer than the
longest of the vocabulary, so only a window of positions can still be continued.
As soon as all of them descend from one boundary, everything before it is final
and leaves memory, however long the text is.

In a unigram vocabulary the best segmentation has the highest sum of scores. In
a BPE vocabulary it is the one that merging gives. That one consists of pairs of
neighbours that merging would leave apart, and each prefix has exactly one, so
the same pass finds it by testing pairs instead of adding scores.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tunelake.llm.columns import append, in_steps, map_text, texts
from tunelake.llm.vocabulary import WordMemory, split_words

SPACE = "▁"


class PieceCodec:
    """The pieces of a vocabulary file, and the segmentation over them."""

    def __init__(self, path: str):
        library = SentencePieceProcessor(model_file=path)
        every = range(library.get_piece_size())
        self.names = [library.id_to_piece(i) for i in every]
        self.byte_ids = {int(self.names[i][3:5], 16): i for i in every if library.is_byte(i)}
        self.unknown = library.unk_id()
        plain = [i for i in every if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        self.ids = {self.names[i]: i for i in plain}
        self.scores = {self.names[i]: library.get_score(i) for i in plain}
        self.window = max(map(len, self.ids))
        #: Every ending of a piece, and whether it is itself a piece.
        self.endings = {piece[i:]: False for piece in self.ids for i in range(len(piece))} | dict.fromkeys(self.ids, True)
        # BPE scores are the negative merge order; a unigram model has log-probabilities.
        order = sorted(self.scores.values(), reverse=True)
        self.merges = all(score == round(score) for score in order[:1000])
        self.apart: dict[tuple[str, str], bool] = {}
        self.parts = self.halves() if self.merges else {}

    def halves(self) -> dict[str, tuple[str, str]]:
        """The two pieces that merging joins last to make each longer piece."""
        found = {}
        for piece in self.ids:
            parts = list(piece)
            while len(parts) > 2:
                best, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if best == -np.inf:
                    break
                parts[-at : -at + 2] = [parts[-at] + parts[-at + 1]]
            if len(parts) == 2:
                found[piece] = (parts[0], parts[1])
        return found

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging keeps the boundary between two neighbouring pieces.

        Undo the merges next to the boundary, the latest first: the boundary
        falls if, at any such moment, the two pieces beside it would merge
        before the merge that was just undone.
        """
        key = (left, right)
        known = self.apart.get(key)
        if known is not None:
            return known
        scores, parts = self.scores, self.parts
        limit, from_left = -np.inf, False
        while True:
            joined = scores.get(left + right)
            if joined is not None and (joined > limit or joined == limit and not from_left):
                known = False
                break
            a, b = parts.get(left), parts.get(right)
            if a is None and b is None:
                known = True
                break
            if b is None or a is not None and scores[left] < scores[right]:
                limit, left, from_left = scores[left], a[1], True
            else:
                limit, right, from_left = scores[right], b[0], False
        if len(self.apart) > 250_000:
            self.apart.clear()
        self.apart[key] = known
        return known

    def segment(self, text: str) -> list[str]:
        """The pieces of a text; a character that no piece covers stands alone."""
        done: list[str] = []
        start, pieces, scores = 0, {0: ""}, {0: 0.0}  # by position: the last piece, and the sum of scores
        endings, merges, stay_apart = self.endings, self.merges, self.stay_apart
        for end in range(1, len(text) + 1):
            best, choice, begin = -np.inf, "", end - 1
            while begin >= start:
                piece = text[begin:end]
                whole = endings.get(piece)
                if whole is None and begin < end - 1:
                    break  # no piece ends like this
                if (whole or begin == end - 1) and begin in pieces:
                    if not merges:
                        score = scores[begin] + self.scores.get(piece, -1e4)
                        if score > best:
                            best, choice = score, piece
                    elif begin == 0 or stay_apart(pieces[begin], piece):
                        choice = piece
                        break
                begin -= 1
            if choice:
                pieces[end], scores[end] = choice, best
            if end % (4 * self.window) == 0:
                boundary = self.settled(pieces, start, end)
                done += self.path(pieces, start, boundary)
                last = pieces[boundary]
                pieces = {at: piece for at, piece in pieces.items() if at > boundary} | {boundary: last}
                scores = {at: scores[at] for at in pieces}
                start = boundary
        return done + self.path(pieces, start, len(text))

    def settled(self, pieces: dict[int, str], start: int, end: int) -> int:
        """The last boundary that all segmentations which can still go on have in common."""
        alive = {at for at in range(max(start, end - self.window + 1), end + 1) if at in pieces}
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(last - len(pieces[last]))
        return alive.pop()

    @staticmethod
    def path(pieces: dict[int, str], start: int, end: int) -> list[str]:
        found = []
        while end > start:
            found.append(pieces[end])
            end -= len(pieces[end])
        return found[::-1]

    def piece_ids(self, text: str) -> list[int]:
        """The ids of an already escaped text; uncovered characters become their bytes."""
        return self.spelled([text] if text in self.ids and self.merges else self.segment(text))

    def spelled(self, pieces: list[str]) -> list[int]:
        """The ids of pieces, or of the bytes of what is none."""
        found: list[int] = []
        for piece in pieces:
            if piece in self.ids:
                found.append(self.ids[piece])
            elif self.byte_ids:
                found += [self.byte_ids[byte] for byte in piece.encode("utf-8")]
            else:
                found.append(self.unknown)
        return found

    def word_ids(self, words: list[str]) -> list[bytes]:
        """The ids (little-endian 32-bit) of many escaped words.

        What the pass knows at a position depends only on the text before it.
        So the words are taken in order, and each goes on from where it departs
        from the one before. Only words within the window are kept like this.
        """
        found: dict[str, bytes] = {}
        ids, endings, apart = self.ids, self.endings, self.apart
        before, last = "", [""]
        for word in sorted(set(words)):
            if not self.merges or word in ids or len(word) > 4 * self.window:
                found[word] = np.array(self.piece_ids(word), "<i4").tobytes()
                continue
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del last[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                begin = end - 1
                piece = word[begin]
                while begin:
                    if endings.get(piece) or begin == end - 1:
                        left = last[begin]
                        known = apart.get((left, piece))
                        if known or known is None and self.stay_apart(left, piece):
                            break
                    begin -= 1
                    piece = word[begin:end]
                last.append(piece)
            before, end, pieces = word, len(word), []
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            pieces.reverse()
            try:
                found[word] = np.array([ids[piece] for piece in pieces], "<i4").tobytes()
            except KeyError:
                found[word] = np.array(self.spelled(pieces), "<i4").tobytes()
        return [found[word] for word in words]


@lru_cache(maxsize=2)
def piece_bytes(path: str) -> np.ndarray:
    """What each id stands for in a text, as UTF-8: all that decoding needs to hold."""
    library = SentencePieceProcessor(model_file=path)
    names = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    return np.array([b"" if library.is_control(i) else bytes([int(name[3:5], 16)]) if library.is_byte(i)
                     else name.replace(SPACE, " ").encode("utf-8") for i, name in enumerate(names)], object)


def decode_ids(path: str, ids: np.ndarray) -> str:
    """The text of an array of ids, without the blank that encoding puts first."""
    return b"".join(piece_bytes(path)[ids].tolist()).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def _codec(path: str) -> tuple[PieceCodec, WordMemory]:
    """A codec and the ids of the words it has met; a task's process keeps both."""
    codec = PieceCodec(path)
    return codec, WordMemory(lambda words: codec.word_ids([word.replace(" ", SPACE) for word in words]))


def encode_texts(path: str, batch: list[str]) -> list[np.ndarray]:
    """The ids of whole texts. No piece has a blank after another character, so words are encoded one by one."""
    _, memory = _codec(path)
    cut = [split_words(" " + text.replace(SPACE, " ")) if text else [] for text in batch]
    memory.learn([words for words in cut if words])
    return [np.frombuffer(b"".join([memory.first[words[0]], *map(memory.spaced.__getitem__, words[1:])]) if words else b"", "<i4")
            for words in cut]


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every whole text: ``doc_id`` and ``ids``.

    ``vocabulary`` is the path of a SentencePiece model without text
    normalisation. Ids equal the library's without begin and end. Null and
    empty texts have no ids. One row per input row, repeated rows included;
    other columns are neither read nor returned.
    """

    def kernel(batches):
        for batch in in_steps(batches, "text", 2 << 20):
            found = encode_texts(vocabulary, texts(batch, "text"))
            ends = np.cumsum([0, *map(len, found)])
            yield append(batch, ["doc_id"], ids=pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.concatenate(found) if found else np.zeros(0, "<i4"))))

    return map_text(docs.select("doc_id", "text"), kernel, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Decode ``ids`` to ``text`` and keep all other columns; null ids give a null text."""
    keep = [name for name in encoded.columns if name != "text"]

    def kernel(batches):
        for batch in batches:
            lists = batch.column("ids")
            found = [decode_ids(vocabulary, ids.values.to_numpy()) if ids.is_valid else None for ids in lists]
            yield append(batch, keep, text=pa.array(found, pa.string()))

    schema = ", ".join(f"`{name}` {encoded.schema[name].dataType.simpleString()}" for name in keep)
    return map_text(encoded.select(*[F.col(f"`{name}`") for name in keep]), kernel, f"{schema}, text string")

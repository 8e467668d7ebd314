"""Token ids of whole texts from a byte-level BPE vocabulary file."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tiktoken import Encoding

from tunelake.llm.vocabulary import BLANK, SPLIT_PATTERN, byte_letters, read_byte_level

#: Blanks in a row that are encoded apart, as the split pattern can't go back over millions of them.
LONG_RUN = 50_000


class IdEncoder:
    """Encodes texts to the ids that the ``tokenizers`` library gives, without added tokens.

    A special string inside a text becomes its one id.
    """

    def __init__(self, path: str):
        data, letters = read_byte_level(path), byte_letters()
        special = {token["content"]: token["id"] for token in data["added_tokens"]}
        ranks = {bytes(letters[c] for c in piece): i for piece, i in data["model"]["vocab"].items() if piece not in special}
        self.special = tuple(special)
        self.units = Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.whole = Encoding(f"{path} whole", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.long_run = re.compile(rf"[{BLANK}]{{{LONG_RUN},}}")

    def encode(self, text: str) -> np.ndarray:
        """The ids as little-endian 32-bit integers."""
        parts, at = [], 0
        for run in self.long_run.finditer(text) if len(text) >= LONG_RUN else ():
            # The run is one unit, but for its last blank if a word follows.
            ends = run.end() == len(text) or text.startswith(self.special, run.end())
            end = run.end() if ends else run.end() - 1
            parts += [self._units(text[at : run.start()]), self.whole.encode_to_numpy(text[run.start() : end], disallowed_special=())]
            at = end
        parts.append(self._units(text[at:]))
        return (parts[0] if len(parts) == 1 else np.concatenate(parts)).astype("<u4")

    def _units(self, text: str) -> np.ndarray:
        return self.units.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=2)
def id_encoder(path: str) -> IdEncoder:
    """The encoder of a vocabulary file; a task's process keeps it."""
    return IdEncoder(path)

"""Token ids of whole texts under a byte-level BPE tokenizer file, by the fastest library that gives them exactly."""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import tiktoken

from pitlane.llm.tokens import RECENT, byte_bpe

#: Where byte-level tokenizers cut a text before merging: short English endings, letters, digits, other marks, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary: itself if it is visible, else the next one from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TextIds:
    """Encodes with tiktoken what it encodes like the tokenizers library, and the rest with that library.

    The rest are texts with characters beyond Latin letters, with special tokens, or with stretches
    of over 1000 characters that can't be cut.  If the file's ids don't follow its merges, that is all texts.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        letters, vocabulary = byte_letters(), held["model"]["vocab"]
        self.path, self.special = path, [t["content"] for t in held["added_tokens"]]
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in held["model"]["merges"]]
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in self.special}
        in_order = sorted(ranks.values()) == list(range(len(ranks))) and [vocabulary[m] for m in merged] == list(range(256, 256 + len(merged)))
        self.fast = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}) if in_order else None

    def alike(self, text: str) -> bool:
        if self.fast is None or (not text.isascii() and RECENT.search(text)) or any(s in text for s in self.special):
            return False
        return len(text) <= 1000 or (max(map(len, text.split()), default=0) <= 1000 and not any(c * 1000 in text for c in " \n\t\r"))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; NULL counts as empty."""
        for text in texts:
            if self.alike(text or ""):
                yield np.array(self.fast.encode_ordinary(text or ""), "<u4").tobytes()
            else:
                yield from byte_bpe(self.path).encode([text])


@functools.lru_cache(maxsize=1)
def text_ids(path: str) -> TextIds:
    """This worker's encoder for a tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextIds(path)

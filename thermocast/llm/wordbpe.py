"""Token ids of a word-level BPE tokenizer file, one distinct word at a time.

The tokenizer drops white space and never joins symbols across it, so the ids of
a text are the ids of its words in order.  Each task keeps a table of the words
it has met and encodes a word once.  Words of Latin letters, digits and signs go
through a byte-pair encoder built from the file's own vocabulary; any other word
(other scripts, combining marks, special tokens, rare white space) goes through
the ``tokenizers`` library itself.
"""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

END_OF_WORD = "</w>"
#: Letters, digits and signs whose normal form and lower case do not depend on their neighbours.
PLAIN_WORD = regex.compile(r"[\x21-\x7E¡-¬®-įı-ňŊ-ž]+")
#: Words kept in a task's table before it is started afresh.
TABLE_WORDS = 150_000


def _byte_of_symbol() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabularies use for the 256 bytes."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordIds(dict):
    """Word -> its token ids as little-endian 32-bit integers."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        symbol = _byte_of_symbol()
        special = {t["content"] for t in spec["added_tokens"]}
        # A space ends each word here: the tokenizer removes white space, so no word holds one.
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in special:
                body, end = (token[: -len(END_OF_WORD)], b" ") if token.endswith(END_OF_WORD) else (token, b"")
                ranks[bytes(symbol[c] for c in body) + end] = i
        self.fast = tiktoken.Encoding("words", pat_str=r"[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and word.isascii():
            ids = self.fast.encode_ordinary(word.lower() + " ")
        elif not word:
            ids = []
        elif PLAIN_WORD.fullmatch(word) and "<|" not in word:
            ids = self.fast.encode_ordinary(" ".join(self.pieces.findall(word.lower())) + " ")
        else:
            ids = self.exact.encode(word, add_special_tokens=False).ids
        if len(self) >= TABLE_WORDS:
            self.clear()
        found = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; a null text has none."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) if text else b""


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The table of this Python process for a tokenizer file."""
    return WordIds(path)


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

"""Token ids of a word-end BPE vocabulary (a ``tokenizers`` JSON file), fast on large text.

White space ends every token of such a vocabulary, so a text's ids are those of its words in a row.  Each word
is looked up among the words met lately; new ones are normalised and split as the file says and merged together
in one call.  Words that the fast route cannot take go to the ``tokenizers`` library itself.
"""

from __future__ import annotations

import json
import struct
import unicodedata

import regex
import tiktoken
from tokenizers import Tokenizer

from meterlake.llm.common import Memo, forget_all_but

#: How the vocabulary's file splits text; each match is merged alone and closed by a word end.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END, END = "</w>", "\0"
#: Words in each of the two generations that a worker process remembers, at about 200 bytes each.
WORDS = 250_000


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 bytes as themselves and the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTokens:
    """``ids(text)`` gives the text's ids as little-endian unsigned 32-bit numbers."""

    def __init__(self, model: str):
        self.library = Tokenizer.from_str(model)
        self.library.encode_special_tokens = True  # their names in a text are ordinary text
        letters, ranks = _byte_of_letter(), {}
        for token, rank in json.loads(model)["model"]["vocab"].items():
            body = token.removesuffix(WORD_END)
            if all(c in letters for c in body):
                ranks[bytes(letters[c] for c in body) + END.encode() * (body != token)] = rank
        self.merger = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words = Memo(self.word_ids, WORDS)

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))

    def word_ids(self, word: str) -> bytes:
        if END in word or "Σ" in word:  # the mark itself, or a letter whose lower case depends on its place
            ids = self.library.encode(word, add_special_tokens=False).ids
        else:
            parts = self.split(unicodedata.normalize("NFC", word).lower())
            ids = self.merger.encode_ordinary(END.join(parts) + END) if parts else []
        return struct.pack(f"<{len(ids)}I", *ids)


_TOKENS: dict[int, WordTokens] = {}


def word_tokens(model: str) -> WordTokens:
    """The worker process's instance for a vocabulary; what it remembers serves later tasks too."""
    key = hash(model)
    if key not in _TOKENS:
        _TOKENS.clear()
        _TOKENS[key] = WordTokens(model)
    forget_all_but(_TOKENS[key].words)
    return _TOKENS[key]

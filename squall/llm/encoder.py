"""Exact token ids of whole texts, with the ids of repeated words looked up."""

from __future__ import annotations

import functools
import json
import struct

from tokenizers import Tokenizer, pre_tokenizers

#: Words whose ids a worker keeps, and how long they may be; the table is emptied when it is full.
KEPT_WORDS, KEPT_LENGTH = 600_000, 40


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder(dict):
    """Token ids of texts as little-endian unsigned 32-bit integers.

    A vocabulary with word-end marks never joins characters across white space, so a
    text's ids are those of its words in order, and each distinct word is encoded once.
    Texts for any other tokenizer are encoded whole.
    """

    def __init__(self, definition: str):
        super().__init__()
        parts = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = bool(parts["model"].get("end_of_word_suffix"))
        self.specials = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.lowers = self.by_word and self.tokenizer.encode("A", add_special_tokens=False).ids == self.tokenizer.encode("a", add_special_tokens=False).ids
        # How the model writes the letters up to U+00FF, if it works on bytes.
        in_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(256) if chr(c).isalpha()] if "ByteLevel" in json.dumps(parts["pre_tokenizer"]) else []
        self.written = str.maketrans({c: in_bytes.pre_tokenize_str(c)[0][0] for c in letters})

    def __missing__(self, word: str) -> bytes:
        # Some capitals become a letter and a mark, which the tokenizer joins to the sign after it.
        if word[-1:] in (".", ",") and word[:-1].lower().isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif self.lowers and self.written and word.isalpha() and word.islower() and max(word) <= "\xff":
            ids = packed([token.id for token in self.tokenizer.model.tokenize(word.translate(self.written))])
        else:
            ids = self.encode_plain(word)
        if len(word) <= KEPT_LENGTH:
            self[word] = ids
        return ids

    def encode_plain(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def in_small_letters(self, text: str) -> str:
        """The text as the tokenizer lowers it, where that is sure to be what Python does; else as it is."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return text
        small = text.lower()
        return text if any(s in small for s in self.specials) else small

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self.encode_plain(text)
        if len(self) > KEPT_WORDS:
            self.clear()
        small = self.in_small_letters(text) if self.lowers else text
        return b"".join(map(self.__getitem__, small.replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per worker process; ``definition`` is the text of a tokenizer file."""
    return WordEncoder(definition)

"""Token ids of whole texts from a tokenizer that drops white space between words.

For such a tokenizer the ids of a text are the ids of its space-separated chunks in order,
and those of a chunk the ids of its words. Each distinct chunk and word is encoded once per
worker.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from itertools import islice

import numpy as np

from pawprint.llm.chunks import ChunkMemory, kept_in_worker

# Up to here characters stay as they are under Unicode normalisation.
LATIN_END = 0x250
# The one Latin letter whose lower case is two characters.
DOTTED_CAPITAL_I = "İ"
# Chunks and words remembered per worker.
CHUNKS, WORDS = 800_000, 400_000


def _latin(category: str) -> str:
    """Latin characters of a category (``L`` or ``N``) as a character class."""
    return "".join(c for c in map(chr, range(LATIN_END)) if unicodedata.category(c)[0] == category)


_LETTERS, _NUMBERS = _latin("L"), _latin("N")
# The tokenizer's own rules for cutting lower-case text into words, for Latin text.
_LATIN_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_LETTERS}{_NUMBERS}]+")
# The characters that the tokenizer writes bytes as: printable ones stand for themselves, the others follow U+00FF.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARACTERS = dict(zip(sorted({*range(0x100)} - _PRINTABLE), range(0x100, 0x200)))
_LATIN_CHUNK = re.compile(rf"[!-~\xa1-{chr(LATIN_END - 1)}]*")


class WordSplitter:
    """Cuts chunks between spaces into words, in the characters that the tokenizer writes bytes as."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            self.described = json.load(f)
        self.added = {t["content"]: t["id"] for t in self.described["added_tokens"]}
        self._added = re.compile("(" + ("|".join(map(re.escape, self.added)) or "(?!)") + ")")

    def words(self, chunk: str) -> list[str]:
        """Words in order; an added token found in the text is a word of its own."""
        if self._added.search(chunk):
            pieces = self._added.split(chunk)
            return [w for piece in pieces for w in ([piece] if piece in self.added else self.words(piece))]
        if _LATIN_CHUNK.fullmatch(chunk) and DOTTED_CAPITAL_I not in chunk:
            found = _LATIN_WORDS.findall(chunk.lower())
            return found if chunk.isascii() else [w.encode().decode("latin-1").translate(_BYTE_CHARACTERS) for w in found]
        text = self.tokenizer.normalizer.normalize_str(chunk)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if text else []


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without added special tokens."""

    def __init__(self, path: str):
        splitter = WordSplitter(path)
        self.size = splitter.tokenizer.get_vocab_size()
        tokenize, added = splitter.tokenizer.model.tokenize, splitter.added

        def encoded(word: str) -> bytes:
            return np.array([added[word]] if word in added else [t.id for t in tokenize(word)], "<u4").tobytes()

        words = ChunkMemory(lambda new: map(encoded, new), WORDS)

        def joined(new: list[str]) -> list[bytes]:
            # The words of all new chunks are looked up at once.
            cut = [splitter.words(c) for c in new]
            ids = iter(words.values([w for own in cut for w in own]))
            return [b"".join(islice(ids, len(own))) for own in cut]

        self._memory = ChunkMemory(joined, CHUNKS)

    def encode(self, text: str) -> bytes:
        return b"".join(self._memory.values(text.replace("\n", " ").split(" ")))


def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process, for the tokenizer file that it used last."""
    return kept_in_worker(path, lambda: WordEncoder(path))

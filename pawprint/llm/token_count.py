"""Token counts from a tokenizer compiled into a finite-state transducer.

Byte-pair encoding looks like a process over a whole word, but it can be followed from left
to right: a prefix's last token, given the tokens that end at earlier positions, is the only
vocabulary entry that the token before it may precede. What the next step depends on is
finite (the longest suffix that may still grow into a token, and the last tokens at the
positions in it), so it is a state; reading a character moves to the next state and emits
the change in the number of tokens. States are compiled when text first needs them.

White space always returns the transducer to its start state. The state map of a chunk
between spaces is therefore a single number, and the maps of a batch of texts compose
through one prefix sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.llm.chunks import ChunkMemory
from pawprint.llm.inputs import read_documents, tokenizer_file, whole_texts
from pawprint.llm.word_tokens import CHUNKS, WORDS, WordSplitter

TOKEN_LIMIT = 2048
# Compiled states kept per worker before compilation starts anew.
STATES = 150_000


class CountingTransducer:
    """Counts the tokens of words under a merge table with an end-of-word suffix."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        self._suffix = suffix
        self._rank = {pair: k for k, pair in enumerate(merges)}
        # Tokens by their plain text and whether they close a word.
        self._open = {t for t in vocab if not t.endswith(suffix)}
        self._prefixes = {""} | {t[:k] for t in vocab for k in range(1, len(t.removesuffix(suffix)) + (t in self._open))}
        self._trees: dict[str, tuple | None] = {}
        self._pairs: dict[tuple[str, str], bool] = {}
        self._vocab = vocab
        self._restart()

    def _restart(self) -> None:
        # A state: the growing suffix, and (last token, tokens so far) at each position in it.
        self._states = [("", ((None, 0),))]
        self._numbers = {self._states[0]: 0}
        self._moves: list[dict[str, tuple[int, int]]] = [{}]
        self._closes: list[dict[str, int]] = [{}]

    def _tree(self, token: str) -> tuple | None:
        """The last merge (rank, left, right) that makes a token of its characters, () for a single
        character, None where the merges never arrive at the token."""
        if token not in self._trees:
            parts = list(token.removesuffix(self._suffix))
            if token not in self._open:
                parts[-1] += self._suffix
            made: tuple | None = ()
            while len(parts) > 1:
                rank, k = min((self._rank.get(p, len(self._rank)), k) for k, p in enumerate(zip(parts, parts[1:])))
                if rank == len(self._rank):
                    made = None
                    break
                made = (rank, parts[k], parts[k + 1])
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            self._trees[token] = made
        return self._trees[token]

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether two tokens stay apart side by side.

        Undo the later of the two tokens' last merges again and again; at each step the
        pieces that touch would have merged if their rank came before the merges undone.
        """
        key = (left, right)
        if key not in self._pairs:
            until_left = until_right = len(self._rank)
            apart = True
            while True:
                rank = self._rank.get((left, right))
                if rank is not None and rank < until_left and rank <= until_right:
                    apart = False
                    break
                a, b = self._tree(left), self._tree(right)
                if not a and not b:
                    break
                if a and (not b or a[0] > b[0]):
                    until_left, left = a[0], a[2]
                else:
                    until_right, right = b[0], b[1]
            if len(self._pairs) > 4 * STATES:
                self._pairs.clear()
            self._pairs[key] = apart
        return self._pairs[key]

    def _last_token(self, state: int, char: str, closing: bool) -> tuple[str, int]:
        """The last token once ``char`` is read, and the number of tokens then."""
        suffix, ends = self._states[state]
        text = suffix + char
        for size in range(len(text), 0, -1):
            token = text[-size:] + (self._suffix if closing else "")
            if token in self._vocab and self._tree(token) is not None:
                before, count = ends[len(suffix) + 1 - size]
                if before is None or self._may_follow(before, token):
                    return token, count + 1
        raise ValueError(f"no token ends in {char!r}")

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        token, count = self._last_token(state, char, closing=False)
        suffix, ends = self._states[state]
        text, ends = suffix + char, (*ends, (token, count))
        while text not in self._prefixes:
            text, ends = text[1:], ends[1:]
        key = (text, tuple((t, n - count) for t, n in ends))
        if key not in self._numbers:
            self._numbers[key] = len(self._states)
            self._states.append(key)
            self._moves.append({})
            self._closes.append({})
        # Counts in a state are relative to its newest position.
        step = self._moves[state][char] = (self._numbers[key], count)
        return step

    def count(self, word: str) -> int:
        """Tokens of one word, given as the tokenizer's own characters."""
        if not word:
            return 0
        if len(self._states) > STATES:
            self._restart()
        state = total = 0
        moves = self._moves
        for char in word[:-1]:
            state, emitted = moves[state].get(char) or self._compile(state, char)
            total += emitted
        last = self._closes[state].get(word[-1])
        if last is None:
            last = self._closes[state][word[-1]] = self._last_token(state, word[-1], closing=True)[1]
        return total + last


class TokenCounter:
    """Counts tokens of texts; the tokenizer's own rules cut texts into words."""

    def __init__(self, path: str):
        splitter = WordSplitter(path)
        model = splitter.described["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._transducer = CountingTransducer(model["vocab"], merges, model["end_of_word_suffix"])
        count, added = self._transducer.count, splitter.added
        words = ChunkMemory(lambda new: [1 if w in added else count(w) for w in new], WORDS)
        self._memory = ChunkMemory(lambda new: [sum(words.values(splitter.words(c))) for c in new], CHUNKS)

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text: a prefix sum over all chunks, read at the ends of the texts."""
        values, ends = [], []
        for text in texts:
            values += self._memory.values(text.replace("\n", " ").split(" "))
            ends.append(len(values))
        sums = np.concatenate(([0], np.cumsum(np.asarray(values, np.int64))))[[0, *ends]]
        return np.diff(sums).tolist()


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every document.

    A null or empty text has no bytes and no tokens. Repeated rows are counted each time;
    other columns of ``docs`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            counts: list[int] = []
            texts = batch.column("text")
            for at in range(0, len(texts), 64):
                counts += counter.counts(texts.slice(at, 64).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    texts = whole_texts(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    counted = texts.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all stored documents, marking those too long for one training sequence."""
    return count_tokens(read_documents(spark, source_dir), tokenizer_file("word_bpe_49k.json"))

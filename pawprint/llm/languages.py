"""Language identification in two steps: first the family, then the language within it.

Linear support vector machines over hashed character n-grams decide both. Families are told
apart one against the rest; within a family, every pair of languages has a machine of its
own, which can attend to the few n-grams that separate close relatives.

A linear score of a text is the sum of its words' scores, so each distinct word is scored
once per worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.llm.chunks import ChunkMemory
from pawprint.llm.labelled import held_out, sample
from pawprint.sources.tables import table_path

UNKNOWN = "und"

# Close relatives by language code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "lb", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}

# Documents of each language that the machines are fitted on.
SAMPLE_ROWS = 300
# Hashed features, and the longest n-gram counted.
FEATURES = 1 << 13
LONGEST_GRAM = 3
# Weight of errors against the size of the machine.
COST = 100.0


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of the n-grams in lower-cased letters and the place where each ends.

    A word's n-grams may include the space before or after it but never reach further.
    """
    letters = "".join([c if c.isalpha() else " " for c in text]) if not text.isalpha() else text
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), "<u4").astype(np.uint64)
    space = codes == 32
    hashed, features, places = np.zeros(len(codes), np.uint64), [], []
    inside = np.ones(len(codes), bool)
    for size in range(1, LONGEST_GRAM + 1):
        n = len(codes) - size + 1
        if n <= 0:
            break
        hashed = hashed[:n] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1 :] + np.uint64(size)
        if size > 2:
            inside = inside[:n] & ~space[size - 2 : size - 2 + n]
        whole = inside[:n] & ~(space[:n] & space[size - 1 :])
        at = np.flatnonzero(whole)
        features.append((hashed[at] ^ hashed[at] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(51))
        places.append(at + size - 1)
    return np.concatenate(features).astype(np.int64), np.concatenate(places)


def counts(text: str) -> np.ndarray:
    """How often each feature occurs in a text, as shares of all."""
    found = np.bincount(_grams(text.lower())[0], minlength=FEATURES).astype(float)
    return found / max(1.0, found.sum())


def fit_machine(rows: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss: weights and offset.

    Newton's method on the rows inside the margin; the rows are few, so it solves for
    their multipliers instead of the weights.
    """
    sign = np.where(positive, 1.0, -1.0)
    scale = 1 / max(1e-12, np.sqrt(np.square(rows).sum(1).mean()))
    products = rows @ rows.T * scale**2 + 1
    inside, multipliers = np.ones(len(rows), bool), np.zeros(len(rows))
    for _ in range(50):
        at = np.flatnonzero(inside)
        multipliers = np.zeros(len(rows))
        multipliers[at] = np.linalg.solve(products[np.ix_(at, at)] + np.eye(len(at)) / COST, sign[at])
        now = sign * (products @ multipliers) < 1
        if (now == inside).all() or not now.any():
            break
        inside = now
    return rows.T @ multipliers * scale**2, float(multipliers.sum())


class LanguageModel:
    """Machines for families and for pairs of languages, applied to whole texts."""

    def __init__(self, texts: list[str], languages: list[str]):
        rows, own = np.stack([counts(t) for t in texts]), np.array(languages)
        families = np.array([family(x) for x in languages])
        self.families = sorted(set(families))
        self.members = [sorted(set(own[families == f])) for f in self.families]
        machines = [fit_machine(rows, families == f) for f in self.families] if len(self.families) > 1 else []
        self.pairs = [pair for members in self.members for pair in combinations(members, 2)]
        for a, b in self.pairs:
            either = (own == a) | (own == b)
            machines.append(fit_machine(rows[either], own[either] == a))
        self.weights = np.stack([w for w, _ in machines], 1).astype(np.float32) if machines else np.zeros((FEATURES, 0), np.float32)
        self.offsets = np.array([b for _, b in machines])

    def word_scores(self, words: list[str]) -> list[bytes]:
        """For each word its summed weights in every machine, and its number of n-grams."""
        features, places = _grams(" ".join(words))
        lengths = np.array([len(w) for w in words])
        # A word's n-grams end at its letters or at the space after it.
        owner = np.searchsorted(np.cumsum(lengths + 1), places - 1, side="right").clip(max=len(words) - 1)
        order = np.argsort(owner, kind="stable")
        sums = np.zeros((len(words), self.weights.shape[1] + 1), np.float32)
        if len(order):
            owners, starts = np.unique(owner[order], return_index=True)
            sums[owners, :-1] = np.add.reduceat(self.weights[features[order]], starts, axis=0)
            sums[owners, -1] = np.diff([*starts, len(order)])
        return [row.tobytes() for row in sums]

    def decide(self, sums: np.ndarray) -> tuple[str, float]:
        """The language of a text from its words' summed scores, and how sure that is."""
        margins = sums[:-1] / max(1.0, sums[-1]) + self.offsets
        sure = 1.0
        chosen = 0
        if len(self.families) > 1:
            chosen = int(np.argmax(margins[: len(self.families)]))
            sure = _share(margins[chosen])
        votes = {x: [0, 0.0] for x in self.members[chosen]}
        first = len(margins) - len(self.pairs)
        for (a, b), margin in zip(self.pairs, margins[first:]):
            if a in votes:
                winner = a if margin >= 0 else b
                votes[winner][0] += 1
                votes[winner][1] += abs(margin)
        language = max(votes, key=lambda x: (votes[x], x))
        if len(votes) > 1:
            sure *= _share(votes[language][1] / max(1, votes[language][0]))
        return language, sure


def _share(margin: float) -> float:
    return float(1 / (1 + np.exp(-4 * np.clip(margin, -20, 20))))


def learn(docs: DataFrame) -> LanguageModel | None:
    """Fit the machines on a bounded sample of the documents with a language; None where there are none."""
    chosen = sample(docs, "lang", SAMPLE_ROWS).drop("lang")
    # At most SAMPLE_ROWS rows for each language.
    rows = docs.where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id").select("text", "lang").collect()
    rows = [r for r in rows if r["lang"] is not None and any(map(str.isalpha, r["text"]))]
    return LanguageModel([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to documents with ``doc_id`` and ``text``; other columns stay.

    A null text, and one without a letter, is ``und`` with score 0, as is everything when
    there was nothing to learn from.
    """
    memory: list[ChunkMemory] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model is not None and not memory:
            memory.append(ChunkMemory(model.word_scores))
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text = (text.as_py() or "").lower()
                if model is None or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0))
                    continue
                scores = np.frombuffer(b"".join(memory[0].values(text.split())), np.float32)
                found.append(model.decide(scores.reshape(-1, model.weights.shape[1] + 1).sum(0, dtype=float)))
            languages, sure = zip(*found) if found else ((), ())
            kept = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(languages, pa.string()), pa.array(sure, pa.float64())], [*names, "lang_pred", "score"])

    own = docs.drop("lang_pred", "score")
    names = [c for c in own.columns if c != "text"] + ["text"]
    own = own.select(*names)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in own.dtypes)
    return own.mapInArrow(run, f"{schema}, lang_pred string, score double")


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of documents with ``doc_id``, ``text`` and ``lang``.

    The known languages of documents that are not held out are learned from; no document's
    own language or id takes part in its prediction.
    """
    found = predict(docs.select("doc_id", "text"), learn(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every stored document."""
    return identify_languages(spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text", "lang"))

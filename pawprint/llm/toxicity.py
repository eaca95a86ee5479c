"""Toxicity scores from words restored out of disguised spellings.

Digits and signs in place of letters, letters stretched or set apart: a noisy channel. Each
character of such a word may stand for itself, for letters it looks like, or for nothing;
the cheapest path through these choices under a character language model (Viterbi) is the
word that was meant. Restored words are then looked up in a lexicon of words and word
beginnings that labelled documents show to be signs of toxicity.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawprint.llm.chunks import ChunkMemory
from pawprint.llm.inputs import stored
from pawprint.llm.labelled import held_out, sample
from pawprint.sources.tables import table_path

# Documents of each label that the lexicon is learned from; the language model reads all texts.
SAMPLE_ROWS = 10_000
TOXIC_FROM = 0.3
# Stronger signs that a unit without texts of its own must have appeared beside.
COMPANIONS = 3

# Letters that signs and digits are written for.
LOOKS_LIKE = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
# Costs in the channel, on the scale of negative log probabilities: reading a sign as a
# letter, leaving out such a sign, leaving out any other sign, leaving out a repeated letter.
READ_AS, DROP_LOOKALIKE, DROP_SIGN, DROP_REPEAT = 1.0, 6.0, 0.5, 3.0
UNSEEN_PAIR = 9.0

# Word beginnings that may enter the lexicon, by length; whole words end in a space.
BEGINNINGS = (4, 5, 6, 7)

_WORDS = re.compile(r"[^\W\d_]+")
_DOUBLED = re.compile(r"(.)\1")
# Digits and signs repeated more often than a letter is in any word.
_REPEATED_SIGNS = re.compile(r"([\W\d_])\1{2,}")
# Single characters set apart by white space: a word has three at least, and is looked for in so many.
_APART = re.compile(r"(?<!\S)\S(?:[ \t\n]\S){2,}(?!\S)")
LEAST_APART, MOST_APART = 3, 30
# Units counted in a task before they are handed on.
HELD_UNITS = 300_000


def restore(word: str, costs: dict[str, float], least: int) -> set[str]:
    """The cheapest readings of a disguised word that ends after ``least`` characters or any later one.

    ``costs`` has letter pairs, a word starting after a space.
    """
    paths, found = {" ": (0.0, "")}, set()
    for k, char in enumerate(word):
        letters = [(char, 0.0)] if char.isalpha() else [(x, READ_AS) for x in LOOKS_LIKE.get(char, "")]
        if char.isalpha():
            drop = DROP_REPEAT if k and word[k - 1] == char else None
        else:
            drop = DROP_LOOKALIKE if letters else DROP_SIGN
        new: dict[str, tuple[float, str]] = {}
        for last, (cost, text) in paths.items():
            if drop is not None:
                new[last] = min(new.get(last, (math.inf, "")), (cost + drop, text))
            for letter, own in letters:
                total = cost + own + costs.get(last + letter, UNSEEN_PAIR)
                new[letter] = min(new.get(letter, (math.inf, "")), (total, text + letter))
        paths = new
        if k + 1 >= least:
            found.add(min(paths.values())[1])
    return found


def meant_words(chunk: str, costs: dict[str, float]) -> set[str]:
    """The words in a lower-case chunk as written, and those it may disguise.

    In a chunk of characters set apart, a word starts at the first one and ends at any.
    """
    if " " in chunk:
        joined = chunk.replace(" ", "")
        plain = {joined[:k] for k in range(LEAST_APART, len(joined) + 1) if joined[:k].isalpha()}
        return plain | {word for word in restore(joined, costs, LEAST_APART) if len(word) >= LEAST_APART}
    words = set(_WORDS.findall(chunk))
    core = chunk.strip(".,;:?\"'()[]{}<>*#%&-_/\\~^=")
    if core and (not core.isalpha() or _DOUBLED.search(core)) and any(map(str.isalpha, core)):
        core = _REPEATED_SIGNS.sub(r"\1\1", core)
        # Signs before the first and after the last letter are part of the word or punctuation.
        letters = [k for k, c in enumerate(core) if c.isalpha()]
        first = next(k for k, c in enumerate(core) if c.isalnum())
        for start in {0, first}:
            words |= restore(core[start:], costs, letters[-1] + 1 - start)
    return words - {""}


def chunks_of(text: str) -> list[str]:
    """Lower-case chunks between white space, and of letters set apart those from each letter on."""
    text = text.lower()
    chunks = text.split()
    for found in _APART.findall(text):
        apart = found.split()
        if any(map(str.isalpha, apart)):
            chunks.append("".join(apart))
            chunks += [" ".join(apart[k : k + MOST_APART]) for k in range(len(apart) - LEAST_APART + 1)]
    return chunks


def units(word: str) -> list[str]:
    return [f"{word} ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def _learnable(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct texts of the sampled labels; a text with both labels counts as toxic."""
    chosen = sample(labels, "toxic", SAMPLE_ROWS)
    texts = docs.select("doc_id", "text").where(F.length("text") > 0).join(F.broadcast(chosen), "doc_id")
    return texts.groupBy("text").agg(F.max("toxic").alias("toxic"))


def pair_costs(texts: DataFrame) -> dict[str, float]:
    """Negative log probabilities of letters after letters in the plain words of all ``texts``.

    Pairs as rare as the channel takes unseen ones to be are left out. Null texts have no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: Counter[str] = Counter()
        for batch in batches:
            words: Counter[str] = Counter()
            for text in batch.column("text"):
                words.update(_WORDS.findall((text.as_py() or "").lower()))
            for word, n in words.items():
                for pair in zip(f" {word}", word):
                    pairs["".join(pair)] += n
        yield pa.RecordBatch.from_arrays([pa.array(pairs.keys(), pa.string()), pa.array(pairs.values(), pa.int64())], ["pair", "n"])

    pairs = texts.select("text").mapInArrow(run, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # From here on there is one row per pair of letters.
    share = F.col("n") / F.sum("n").over(Window.partitionBy(F.left("pair", F.lit(1))))
    known = pairs.select("pair", (-F.log(share)).alias("cost")).where(F.col("cost") < UNSEEN_PAIR)
    return {pair: cost for pair, cost in known.collect()}


def learn_lexicon(texts: DataFrame, costs: dict[str, float], toxic_share: float) -> dict[str, float]:
    """Units that point to toxicity, with the share of toxic documents to expect among those that have them.

    A unit enters if its surplus in toxic texts would not be expected by chance even once
    among all units tried.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = ChunkMemory(lambda chunks: [tuple(u for w in meant_words(c, costs) for u in units(w)) for c in chunks], 100_000)
        found: tuple[Counter[str], Counter[str]] = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            names = list(found[0].keys() | found[1].keys())
            columns = [pa.array(names, pa.string()), *(pa.array([c[u] for u in names], pa.int64()) for c in found)]
            return pa.RecordBatch.from_arrays(columns, ["unit", "clean", "toxic"])

        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                own = set().union(*memory.values(chunks_of(text.as_py())))
                found[1 if toxic else 0].update(own)
                if len(found[0]) + len(found[1]) > HELD_UNITS:
                    yield counted()
                    found[0].clear()
                    found[1].clear()
        yield counted()

    n_toxic, n_all = texts.agg(F.count_if(F.col("toxic") != 0), F.count("*")).first()
    n_clean = n_all - n_toxic
    if not n_toxic or not n_clean:
        return {}
    counts = stored(
        texts.mapInArrow(run, "unit string, clean long, toxic long").groupBy("unit").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")),
        "toxic-units",
    )
    least = math.log(max(2, counts.count())) + 2
    share = n_toxic / n_all
    both = F.col("toxic") + F.col("clean")
    surplus = F.col("toxic") * F.log(F.col("toxic") / (both * share)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))
    ).otherwise(0)
    signs = counts.where((F.col("toxic") > both * share) & (surplus >= least))
    lexicon = {}
    for unit, clean, toxic in signs.collect():
        in_toxic, in_clean = toxic / n_toxic * toxic_share, (clean + 0.5) / n_clean * (1 - toxic_share)
        lexicon[unit] = in_toxic / (in_toxic + in_clean)
    return lexicon


def settle_lexicon(rows: list[tuple[bool, list[str]]], lexicon: dict[str, float], n_toxic: int, n_clean: int, toxic_share: float) -> dict[str, float]:
    """Drop the units that only look toxic because of stronger signs beside them.

    ``rows`` has the label and the units of each text. A unit is judged by the texts in which
    it is the strongest sign: a beginning that toxic words share with harmless ones fails
    there. Its texts then fall to the next sign, so the judging repeats until all stand.
    A unit that is never the strongest must have appeared beside several that were: words of
    one often copied toxic text only appear beside the same.
    """
    kept = dict(lexicon)
    while True:
        alone: dict[str, list[float]] = {}
        beside: dict[str, set[str]] = {}
        for toxic, found in rows:
            own = [(kept[u], u) for u in found if u in kept]
            if own:
                unit = max(own)[1]
                alone.setdefault(unit, [1 - lexicon[unit], lexicon[unit]])[toxic] += 1
                for _, other in own:
                    beside.setdefault(other, set()).add(unit)
        judged = {}
        for unit, (clean, toxic) in alone.items():
            in_toxic, in_clean = toxic / n_toxic * toxic_share, clean / n_clean * (1 - toxic_share)
            judged[unit] = in_toxic / (in_toxic + in_clean)
        failed = {unit for unit, share in judged.items() if share < 0.5}
        if not failed:
            return {unit: share for unit, share in kept.items() if len(beside.get(unit, ())) >= COMPANIONS} | judged
        kept = {unit: share for unit, share in kept.items() if unit not in failed}


def _signs(texts: DataFrame, costs: dict[str, float], lexicon: dict[str, float]) -> DataFrame:
    """The label of each text and the units of the lexicon in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = ChunkMemory(lambda chunks: [tuple(u for w in meant_words(c, costs) for u in units(w) if u in lexicon) for c in chunks], 100_000)
        for batch in batches:
            found = [sorted(set().union(*memory.values(chunks_of(text.as_py())))) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int64()), pa.array(found, pa.list_(pa.string()))], ["toxic", "units"])

    return texts.select("text", "toxic").mapInArrow(run, "toxic long, units array<string>").where(F.size("units") > 0)


def learn(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], dict[str, float], float]:
    """Letter pair costs, lexicon, and the score of a document without any sign."""
    texts = stored(_learnable(docs, labels), "toxicity-sample")
    known = labels.where(F.col("toxic").isNotNull() & ~held_out())
    share = known.agg(F.avg((F.col("toxic") != 0).cast("int"))).first()[0] or 0.0
    costs = pair_costs(docs)
    lexicon = learn_lexicon(texts, costs, share)
    if lexicon:
        n_toxic, n_all = texts.agg(F.count_if(F.col("toxic") != 0), F.count("*")).first()
        # No more rows than the sample has.
        rows = [(bool(toxic), found) for toxic, found in _signs(texts, costs, lexicon).collect()]
        lexicon = settle_lexicon(rows, lexicon, n_toxic, n_all - n_toxic, share)
    return costs, lexicon, share / 4


def score(docs: DataFrame, model: tuple[dict[str, float], dict[str, float], float]) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to documents with a ``text``; other columns stay.

    A text scores as its strongest sign does. A null or empty text has none, nor has any
    text when there were no labels to learn from.
    """
    costs, lexicon, least = model
    memory: list[ChunkMemory] = []

    def strongest(chunks: list[str]) -> list[float]:
        return [max((lexicon.get(u, least) for w in meant_words(c, costs) for u in units(w)), default=least) for c in chunks]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not memory:
            memory.append(ChunkMemory(strongest))
        for batch in batches:
            found = [max(memory[0].values(chunks_of(text.as_py() or "")), default=least) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*names, "toxicity"])

    own = docs.drop("toxicity")
    names = own.columns
    schema = ", ".join(f"`{name}` {kind}" for name, kind in own.dtypes)
    return own.mapInArrow(run, f"{schema}, toxicity double")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.3) of every document.

    ``labels`` has ``doc_id`` and ``toxic``; those of held-out documents are not learned from.
    """
    scored = score(docs.select("doc_id", "text"), learn(docs, labels))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every stored document."""
    docs, labels = (spark.read.parquet(table_path(source_dir, name)) for name in ("documents", "labels"))
    return score_toxicity(docs, labels)

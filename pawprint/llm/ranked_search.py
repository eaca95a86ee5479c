"""The best documents for each item of a query set, ranked by their words.

Only words of the query set can add to a score, so a document is reduced to its bag: the
query set's words in it and how often each occurs. Documents with the same bag, whose lengths
weigh the same, form a class with one score for every item. Copies and short texts make
such classes large; a class is scored once, and then its members follow in order of their ids.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawprint.llm.inputs import read_documents, stored, whole_texts
from pawprint.llm.plain_words import word_runs
from pawprint.sources.tables import table_path

# Documents reported for each item.
BEST = 10
# Items are searched for in blocks with at most about so many words (repeats in an item count once).
WORDS_AT_ONCE = 1_000_000

Item = tuple[object, Counter]


def _counted(text: str | bytes | None) -> Counter:
    data = text.encode() if isinstance(text, str) else text or b""
    counts: Counter = Counter()
    for _, _, words in word_runs(data):
        counts.update(words)
    return counts


def _blocks(items: DataFrame) -> Iterator[list[Item]]:
    """The items' words in blocks of bounded size; rows of one item come together."""
    block: list[Item] = []
    held = 0
    for row in items.distinct().orderBy("item_id", "text").toLocalIterator():
        words = _counted(row["text"])
        if block and block[-1][0] == row["item_id"]:
            block[-1][1].update(words)
        else:
            if held > WORDS_AT_ONCE:
                yield block
                block, held = [], 0
            block.append((row["item_id"], words))
        held += len(words)
    if block:
        yield block


def _bags(texts: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of words ``n`` and the ``bag`` of each text: word numbers, then their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bags = [], []
            for text in batch.column("text"):
                counts = _counted(text.as_py())
                sizes.append(counts.total())
                known = sorted((vocabulary[w], counts[w]) for w in vocabulary.keys() & counts.keys())
                bags.append(np.array(known, "<i4").T.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], ["doc_id", "n", "bag"])

    return texts.mapInArrow(run, "doc_id long, n long, bag binary")


def _unpacked(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word number and count of every entry of a batch of bags."""
    parts = [np.frombuffer(bag.as_py(), "<i4").reshape(2, -1) for bag in bags]
    rows = np.repeat(np.arange(len(parts)), [part.shape[1] for part in parts])
    word, count = np.concatenate([np.empty((2, 0), "<i4"), *parts], axis=1)
    return rows, word, count.astype(np.int64)


def _holders(bags: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each word of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(_unpacked(batch.column("bag"))[1], minlength=size)
        word = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(held[word])], ["word", "n"])

    total = np.zeros(size, np.int64)
    # At most one row for each word of the block of items.
    for row in bags.select("bag").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        total[row["word"]] = row["n"]
    return total


def _classes(bags: DataFrame, documents: int, words: int, best: int) -> DataFrame:
    """One row per bag and length weight ``m``, with the ``best`` least ids of its documents.

    Spark brings equal classes together by their hash and tells them apart by their whole bags.
    """
    weighed = bags.where(F.length("bag") > 0).select("doc_id", "bag", F.expr(f"25 + (75L * n * {documents}L) div {words}L").alias("m"))
    place = F.row_number().over(Window.partitionBy("m", "bag").orderBy("doc_id"))
    return weighed.withColumn("place", place).where(F.col("place") <= best).groupBy("m", "bag").agg(F.array_sort(F.collect_list("doc_id")).alias("members"))


def _best_of_classes(items: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, best: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's best documents among the classes of one task; ``items`` hold word numbers and their repeats."""
    found: list[list[tuple[int, int]]] = [[] for _ in items]
    for batch in batches:
        rows, word, count = _unpacked(batch.column("bag"))
        m, members = batch.column("m").to_numpy(), batch.column("members").to_pylist()
        first = np.array([own[0] for own in members], np.int64)
        part = weights[word] * (1_000_000_000 * count // (1000 * count + 8 * m[rows]))
        order = np.argsort(word, kind="stable")
        rows, part = rows[order], part[order]
        ends = np.searchsorted(word[order], np.arange(len(weights) + 1))
        for number, (words, repeats) in enumerate(items):
            scores = np.zeros(len(members), np.int64)
            for w, times in zip(words.tolist(), repeats.tolist()):
                own = slice(ends[w], ends[w + 1])  # a class holds a word once, so no row repeats
                scores[rows[own]] += times * part[own]
            least = max(1, found[number][-1][0] * -1 if len(found[number]) == best else 1)
            near = np.flatnonzero(scores >= least)
            if len(near) > best:
                near = near[scores[near] >= np.partition(scores[near], -best)[-best]]
                near = near[np.lexsort((first[near], -scores[near]))[:best]]
            if len(near):
                new = [(-int(scores[k]), doc_id) for k in near for doc_id in members[k]]
                found[number] = sorted(found[number] + new)[:best]
    rows = [(number, doc_id, -score) for number, own in enumerate(found) for score, doc_id in own]
    columns = list(zip(*rows)) or [(), (), ()]
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each item's ``best`` documents.

    A document scores for every word of the item that it holds, rare words and repeats in
    short documents counting more; equal scores go by ascending ``doc_id``. Only scores above
    0 count, so an item without words, or whose words occur nowhere, has no rows.

    Rows of ``items`` with the same ``item_id`` are one item, exact repeats counting once; rows
    of either table without an id are left out. A null text has no words. Repeated rows of ``docs``
    are ranked each. Other columns are ignored.
    """
    spark = docs.sparkSession
    items = items.where(F.col("item_id").isNotNull()).select("item_id", "text")
    kind = items.schema["item_id"].dataType.simpleString()
    texts = whole_texts(docs).select("doc_id", F.col("text").cast("binary").alias("text"))
    ranked = [spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")]
    for block in _blocks(items):
        vocabulary = {w: k for k, w in enumerate(sorted({w for _, words in block for w in words}))}
        bags = stored(_bags(texts, vocabulary), "bags")
        documents, words = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not documents:
            break
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in _holders(bags, len(vocabulary)).tolist()], np.int64)
        numbered = [(np.array([vocabulary[w] for w in own], np.int64), np.array(list(own.values()), np.int64)) for _, own in block]
        classes = _classes(bags, documents, words, best)
        found = classes.mapInArrow(lambda batches, n=numbered, w=weights: _best_of_classes(n, w, best, batches), "item long, doc_id long, score long")
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        names = spark.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(block)], f"item long, item_id {kind}")
        leading = found.withColumn("rank", place).where(F.col("rank") <= best)
        ranked.append(leading.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, ranked)


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best documents for every item of the benchmark, which shows where it leaked into the corpus."""
    return rank_documents(read_documents(spark, source_dir), spark.read.parquet(table_path(source_dir, "benchmark")))

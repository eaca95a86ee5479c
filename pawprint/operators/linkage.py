"""Records of one thing under several keys, linked by what they say.

Candidates are records that share a run of words in their text. Within such a block each record
is compared with the next ones in order of name and text, so a block costs as much as it has
rows. All records are put in that order first and cut into stretches. A record's text then goes
once to each stretch that holds records to compare it with, not once to each of them. How much an agreement counts is learned from the pairs themselves: expectation
maximisation splits them into matches and others, and estimates how often each field agrees
in either group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawprint.operators.components import components
from pawprint.sinks.temporary import stored

# Words in a run that candidates share, and records after it that each record is compared with.
RUN_WORDS = 3
NEIGHBOURS = 2
# Bounds between the levels of agreement of two texts: the share of words that both have.
TEXT_LEVELS = (0.3, 0.5, 0.7, 0.9)
ROUNDS = 100
# A stretch is what places share beyond these low bits, so it has up to 65,536 records.
STRETCH_BITS = 16
# Words of pairs that are compared at once.
WORDS_AT_ONCE = 2_000_000


def _plain(text: Column) -> Column:
    return F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", ""))


class _Words:
    """The distinct words of some records as numbers, ascending within each record."""

    def __init__(self, words: pa.Array, known: pa.Array):
        """Words that aren't ``known`` count in ``sizes`` only."""
        self.sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        numbers = pc.fill_null(pc.index_in(words.flatten(), value_set=known), -1).to_numpy().astype(np.int64)
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)[numbers >= 0]
        order = np.lexsort((numbers := numbers[numbers >= 0], rows))
        self.numbers = numbers[order]
        self.lengths = np.bincount(rows, minlength=len(self.sizes))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def of(self, rows: np.ndarray, width: int) -> np.ndarray:
        """The words of these rows, each plus ``width`` times the place in ``rows``."""
        lengths = self.lengths[rows]
        skipped = np.cumsum(lengths) - lengths
        return self.numbers[np.repeat(self.starts[rows] - skipped, lengths) + np.arange(lengths.sum())] + np.repeat(np.arange(len(rows)) * width, lengths)


def _in_common(one: _Words, rows: np.ndarray, other: _Words, others: np.ndarray, width: int) -> np.ndarray:
    """How many words each pair of rows has in common."""
    common = np.zeros(len(rows), np.int64)
    ends = np.cumsum(one.lengths[rows] + other.lengths[others])
    at = 0
    while at < len(rows):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + WORDS_AT_ONCE, side="right")))
        # Both are sorted already, which a stable sort merges in one go.
        both = np.sort(np.concatenate([one.of(rows[at:end], width), other.of(others[at:end], width)]), kind="stable")
        common[at:end] = np.bincount(both[1:][both[1:] == both[:-1]] // width, minlength=end - at)
        at = end
    return common


def _traits(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("traits").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _compare(stretch_bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The patterns of all pairs of a stretch, whose own records arrive before those of earlier ones."""
    waiting: list[pa.RecordBatch] = []
    stretch, own = None, None

    def patterns(batch: pa.RecordBatch) -> pa.RecordBatch:
        places, keys, traits, words, known = own
        asked = batch.column("later")
        rows = np.repeat(np.arange(batch.num_rows), pc.list_value_length(asked).to_numpy(zero_copy_only=False))
        later = asked.flatten().to_numpy()
        real = later != batch.column("place").to_numpy()[rows]
        rows, others = rows[real], np.searchsorted(places, later[real])
        theirs = _Words(batch.column("words"), known)
        common = _in_common(theirs, rows, words, others, len(known) + 1) / np.maximum(theirs.sizes[rows], words.sizes[others])
        level = sum((common >= bound).astype(np.int32) for bound in TEXT_LEVELS)
        a, b = _traits(batch)[rows], traits[others]
        agree = np.where((a == 0) | (b == 0), -1, a == b)
        pattern = np.column_stack([level, agree]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * pattern.shape[1], pa.int32()), pa.array(pattern.ravel()))
        return pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(rows)), keys.take(pa.array(others)), lists], ["one", "other", "pattern"])

    def close() -> Iterator[pa.RecordBatch]:
        nonlocal own
        records = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
        records = records.take(pa.array(np.argsort(records.column("place").to_numpy())))
        known = records.column("words").flatten().unique()
        own = records.column("place").to_numpy(), records.column("key"), _traits(records), _Words(records.column("words"), known), known
        for batch in waiting:
            yield patterns(batch)
        waiting.clear()

    for batch in batches:
        stretches = batch.column("stretch").to_numpy()
        is_own = stretches == batch.column("place").to_numpy() >> stretch_bits
        cuts = np.flatnonzero((np.diff(stretches) != 0) | (np.diff(is_own.astype(np.int8)) != 0)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if start == end:
                continue
            if waiting and (stretches[start] != stretch or not is_own[start]):
                yield from close()
            stretch, part = stretches[start], batch.slice(start, end - start)
            if is_own[start]:
                waiting.append(part)
            else:
                yield patterns(part)
    if waiting:
        yield from close()


def _sent(known: DataFrame) -> DataFrame:
    """The stored records, once for each stretch where they are compared: with the places ``later`` there."""
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - RUN_WORDS + 1), lambda k: F.xxhash64(F.slice("words", k, RUN_WORDS)))
    blocks = known.select("place", F.explode(F.array_distinct(runs)).alias("block"))
    order = Window.partitionBy("block").orderBy("place")
    later = F.array(*[F.lead("place", k).over(order) for k in range(1, NEIGHBOURS + 1)])
    near = blocks.select("place", later.alias("later")).select("place", F.explode("later").alias("next")).where(F.col("next").isNotNull())
    # Each record also asks for itself, which brings it to its own stretch.
    near = near.union(known.select("place", "place")).repartition("place")
    asked = near.groupBy("place", F.shiftright("next", STRETCH_BITS).alias("stretch")).agg(F.collect_set("next").alias("later"))
    return asked.join(known.withColumn("words", F.array_distinct("words")), "place")


def candidate_pairs(records: DataFrame, key: str, name: str, text: str, fields: Sequence[str]) -> DataFrame:
    """``one``, ``other`` and the ``pattern`` of agreement of every two records to compare.

    A pattern has a level for the text, then 1 or 0 for the name and each field, and -1 where
    a value is missing.
    """
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    known = records.select(F.col(key).alias("key"), _plain(F.col(name)).alias("name"), words.alias("words"), *fields).where(F.size("words") >= RUN_WORDS)
    # 0 stands for a missing value.
    traits = F.array(*[F.when(F.col(f).isNull(), F.lit(0)).otherwise(F.xxhash64(f)) for f in ("name", *fields)])
    known = known.sort("name", F.slice("words", 1, RUN_WORDS), "key")
    known = stored(known.select(F.monotonically_increasing_id().alias("place"), "key", "words", traits.alias("traits")), "records-in-order")
    # Only earlier records ask, so a stretch's own ones come first.
    together = _sent(known).repartition("stretch").sortWithinPartitions("stretch", F.desc("place"))
    kind = known.schema["key"].dataType.simpleString()
    pairs = together.mapInArrow(partial(_compare, STRETCH_BITS), f"one {kind}, other {kind}, pattern array<int>")
    return pairs.select(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other"), "pattern")


def match_chances(patterns: Sequence[Sequence[int]], counts: Sequence[int]) -> np.ndarray:
    """The chance that pairs with each pattern match, learned from how often the patterns occur."""
    levels, weight = np.array(patterns), np.array(counts, float)
    known = levels >= 0
    hot = np.eye(levels.max(initial=0) + 1)[np.where(known, levels, 0)] * known[:, :, None]
    # To begin with, pairs are likelier to match the more their texts agree.
    chance = (levels[:, 0] + 0.5) / (len(TEXT_LEVELS) + 1)
    for _ in range(ROUNDS):
        log_odds = np.zeros(len(levels))
        for sign, share in ((1, chance), (-1, 1 - chance)):
            seen = np.einsum("p,pfl->fl", weight * share, hot) + 0.01
            log_odds += sign * (np.log((weight * share).sum() + 0.01) + (hot * np.log(seen / seen.sum(1, keepdims=True))).sum((1, 2)))
        chance = 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
    return chance


def link_records(records: DataFrame, key: str, name: str, text: str, fields: Sequence[str], group: str) -> DataFrame:
    """Add ``group``: the least ``key`` of the records that links lead to.

    Keys are unique. Records with fewer than three words of text stay alone.
    """
    records = stored(records, "records")
    pairs = stored(candidate_pairs(records, key, name, text, fields), "record-pairs")
    # There are few patterns: the levels of the text times three values for each other field.
    found = pairs.groupBy("pattern").count().collect()
    chances = match_chances([r["pattern"] for r in found], [r["count"] for r in found]) if found else []
    matching = [r["pattern"] for r, chance in zip(found, chances) if chance > 0.5]
    chosen = records.sparkSession.createDataFrame([(p,) for p in matching], "pattern array<int>")
    links = components(pairs.join(F.broadcast(chosen), "pattern").select("one", "other"))
    named = links.select(F.col("node").alias(key), F.col("root").alias(group))
    return records.join(named, key, "left").withColumn(group, F.coalesce(group, key))

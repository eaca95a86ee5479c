"""Joining documents whose sets of word triples overlap almost entirely.

The documents are rows of a sparse matrix with a column for each n-gram, and the product of
that matrix with its transpose holds all overlaps. It is computed in blocks, and most blocks
are never touched: two sets that are similar enough differ in so few n-grams, counted from
their sizes, that when the columns are dealt into one block more than that, the two rows
agree in a whole block. Only rows that agree in a block meet.

A bitmap goes ahead of each text: every n-gram flips one of its bits, so two sets differ in at
least as many n-grams as their bitmaps in bits, and most pairs end there. Overlaps of the others
are counted block by block, and a pair is discarded as soon as it can't reach the bound that
its sizes imply. First, rows that agree in a block are only compared with the least of them.
That links nearly all copies, and then only pairs that nothing has linked yet are left.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawprint.llm.chunks import free_memory
from pawprint.llm.inputs import read_documents, stored, whole_texts
from pawprint.operators.components import components

# Words in a shingle, and the similarity from which documents are linked, in percent.
WORDS = 3
LEAST_PERCENT = 90
# Times that a set's columns are dealt into blocks while too many blocks stay empty.
DEALS = 8
# Rows whose bitmaps are compared at once, and columns in a block of the product.
ROWS_AT_ONCE = 1_000
COLUMNS_AT_ONCE = 512
# Bits of the smallest bitmap; larger sets have as many bits as elements, rounded up to a power of two.
LEAST_BITS = 64
# Bits that tell which texts are worth sending, and sets remembered by a task, which sends the keys of copies once.
FILTER_BITS = 1 << 25
REMEMBERED_SETS = 200_000
# Texts whose sets a task holds at once, and shingles in a slice of texts that are compared with each other.
TEXTS_AT_ONCE = 500
SHINGLES_AT_ONCE = 1_000_000

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * _MIX[1]
    return x ^ x >> np.uint64(29)


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; A-Z count as lower case, ASCII white space separates words."""
    from xxhash import xxh3_64_intdigest

    found = text.encode().lower().split()
    if len(found) < words:
        return np.array([xxh3_64_intdigest(b" ".join(found), len(found))] if found else [], np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    out = np.zeros(len(found) - words + 1, np.uint64)
    for k in range(words):
        out = _mixed(out + hashes[k : k + len(out)]) * _MIX[0]
    return np.unique(out)


def _spare_blocks(needed: int, size: int) -> int:
    """Blocks beyond those needed, so that most sets from ``size`` on leave no more blocks than these empty."""
    for spare in range(1, needed + 1):
        blocks = needed + spare
        empty = blocks * (1 - 1 / blocks) ** size
        if spare >= empty + 2 * math.sqrt(empty):
            return spare
    return 1


@lru_cache(maxsize=1_000)
def _size_class(number: int, percent: int) -> tuple[int, int, int]:
    """The least size in a class; all blocks and spare ones for comparing it with itself and the class above.

    Sets that can be linked lie in the same class or in neighbouring ones.
    """
    low = 1 if number == 0 else _size_class(number - 1, percent)[0] * 100 // percent + 1
    high = low * 100 // percent
    # Sets of sizes a and b differ in at most (a + b)(100 - p) / (100 + p) elements.
    differing = (high + high * 100 // percent) * (100 - percent) // (100 + percent)
    spare = _spare_blocks(differing + 1, low) if differing else 0
    return low, differing + 1 + spare if differing else 0, spare


def block_keys(own: np.ndarray, percent: int = LEAST_PERCENT) -> np.ndarray:
    """What a set holds in each block of columns, hashed; linked sets that aren't equal share a key.

    Linked sets agree in more blocks than the spare ones. If one of them leaves no more than
    those empty, they agree in a block that holds something, and empty blocks, which
    unrelated sets share too, need no key. Otherwise both are dealt into blocks once more.
    """
    if not len(own):
        return own
    number = 0
    while _size_class(number + 1, percent)[0] <= len(own):
        number += 1
    keys = []
    for k in (number, number - 1):
        _, blocks, spare = _size_class(k, percent) if k >= 0 else (0, 0, 0)
        if not blocks:
            continue
        values = _mixed(own)
        for deal in range(DEALS):
            dealt = _mixed(own ^ np.uint64(deal)) if deal else own
            block = ((dealt >> np.uint64(20)) % np.uint64(blocks)).astype(np.int64)
            sums = np.zeros(blocks, np.uint64)
            np.add.at(sums, block, values)
            empty = np.bincount(block, minlength=blocks) == 0
            key = _mixed(sums + _mixed(np.arange(blocks, dtype=np.uint64) + np.uint64((deal << 48) + (k << 32))))
            settled = empty.sum() <= spare
            keys.append(key[~empty] if settled or deal < DEALS - 1 else key)
            if settled:
                break
    return np.concatenate(keys) if keys else own[:0]


def bitmap(own: np.ndarray) -> bytes:
    """A set's bitmap: each element flips the bit that its hash picks."""
    bits = max(LEAST_BITS, 1 << (len(own) - 1).bit_length()) if len(own) else LEAST_BITS
    flips = np.bincount((_mixed(own) >> np.uint64(20) & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(flips & 1, bitorder="little").tobytes()


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """Rows of bitmaps as they would be with ``size`` bytes."""
    while bits.shape[1] > size:
        half = bits.shape[1] // 2
        bits = bits[:, :half] ^ bits[:, half:]
    return bits


def may_link(differing: np.ndarray, one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes can be linked if at least so many elements are in one of them only."""
    near = np.minimum(one, other) * 100 >= np.maximum(one, other) * percent
    return near & (differing * (100 + percent) <= (one + other) * (100 - percent))


def linked(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sets are linked; the overlap is counted block by block, up to where it decides."""
    needed = percent * (len(one) + len(other))
    count = at = 0
    for start in range(0, len(one), COLUMNS_AT_ONCE):
        block = one[start : start + COLUMNS_AT_ONCE]
        end = int(np.searchsorted(other, block[-1], side="right"))
        count += len(np.intersect1d(block, other[at:end], assume_unique=True))
        at = end
        if (count + min(len(one) - start - len(block), len(other) - at)) * (100 + percent) < needed:
            return False
    return count * (100 + percent) >= needed


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    free_memory()
    return (batch.slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, TEXTS_AT_ONCE))


def _pairs_that_may_link(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sizes and bitmaps allow a link."""
    for batch in batches:
        sizes = [batch.column(c).to_numpy() for c in ("one_size", "other_size")]
        differing = []
        for a, b in zip(batch.column("one_bits"), batch.column("other_bits")):
            rows = [np.frombuffer(x.as_py(), np.uint8)[None] for x in (a, b)]
            least = min(row.shape[1] for row in rows)
            differing.append(int(np.bitwise_count(folded(rows[0], least) ^ folded(rows[1], least)).sum()))
        keep = pa.array(may_link(np.array(differing, np.int64), *sizes, percent))
        yield batch.select(["one", "other"]).filter(keep)


def _ascending(members: np.ndarray, places: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(members[np.array(places, np.int64).reshape(-1, 2)], axis=1)
    return pairs[:, 0], pairs[:, 1]


def rows_that_may_link(roots: np.ndarray, sizes: np.ndarray, bits: list[bytes], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each of a unit's rows with the others that it may be linked with and whose root is another one.

    Every pair comes once. ``roots`` may change between the steps.
    """
    order = np.argsort(sizes, kind="stable")
    lengths = np.array([len(b) for b in bits])
    for length in np.unique(lengths).tolist():
        # Sets that can be linked differ in size by less than half, so one fold brings them together.
        near = order[(lengths[order] == length) | (lengths[order] == 2 * length)]
        rows = np.concatenate([folded(np.frombuffer(bits[k], np.uint8)[None], length) for k in near])
        ends = np.searchsorted(sizes[near], sizes[near] * 100 // percent, side="right").tolist()
        for at, k in enumerate(near[lengths[near] == length].tolist()):
            end = ends[at]
            other = near[at + 1 : end]
            differing = np.bitwise_count(rows[at + 1 : end] ^ rows[at]).sum(1, dtype=np.int64)
            other = other[(roots[other] != roots[k]) & may_link(differing, sizes[other], sizes[k], percent)]
            if len(other):
                yield k, other


def pairs_in_unit(members: np.ndarray, roots: np.ndarray, sizes: np.ndarray, bits: list[bytes], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that tie together all of a unit's rows that may be linked and that no links connect yet.

    There are fewer of them than rows. Each row that may still be linked is in one.
    """
    ties, tied = [], np.arange(len(roots))
    for k, other in rows_that_may_link(roots, sizes, bits, percent):
        groups, first = np.unique(tied[other], return_index=True)
        ties += [(k, j) for j in other[first[groups != tied[k]]].tolist()]
        tied[np.isin(tied, groups)] = tied[k]
    return _ascending(members, ties)


def links_in_unit(members: np.ndarray, roots: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of a unit's rows that any links connect; there are fewer of them than rows."""
    links, roots = [], roots.copy()
    for k, other in rows_that_may_link(roots, np.array([len(own) for own in sets]), [bitmap(own) for own in sets], percent):
        for j in other.tolist():
            if roots[j] != roots[k] and linked(sets[k], sets[j], percent):
                links.append((k, j))
                roots[roots == roots[j]] = roots[k]
    return _ascending(members, links)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each unit, which arrive together."""
    waiting: list[pa.RecordBatch] = []
    unit = None
    for batch in batches:
        units = batch.column("unit").to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(units)) + 1).tolist(), len(units)]
        for start, end in zip(starts, starts[1:]):
            if start == end:
                continue
            if waiting and units[start] != unit:
                yield pa.Table.from_batches(waiting)
                waiting = []
            unit = units[start]
            waiting.append(batch.slice(start, end - start))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _open_pairs(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for unit in _units(batches):
        columns = [unit[c].to_numpy() for c in ("member", "root", "n_shingles")]
        pairs = pairs_in_unit(*columns, unit["bits"].to_pylist(), percent)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, pairs)), ["one", "other"])


def _open_links(words: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for unit in _units(batches):
        sets = [shingles(zlib.decompress(packed.as_py()).decode(), words) for packed in unit["packed"]]
        pairs = links_in_unit(unit["member"].to_numpy(), unit["root"].to_numpy(), sets, percent)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, pairs)), ["one", "other"])


def _count_overlaps(words: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links among pairs; each ``one`` and slice comes with its own text first."""
    place, own = None, []
    for batch in batches:
        found: tuple[list[int], list[int]] = ([], [])
        for one, part, member, packed in zip(*(batch.column(c).to_pylist() for c in ("one", "slice", "member", "packed"))):
            own_set = shingles(zlib.decompress(packed).decode(), words)
            if (one, part) != place:
                place, own = (one, part), []
            if member == one:  # more than once if rows repeat the id
                own.append(own_set)
            elif any(linked(x, own_set, percent) for x in own):
                found[0].append(one)
                found[1].append(member)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["one", "other"])


def _id_filter(ids: DataFrame) -> np.ndarray:
    """One bit for every value that the hash of an id may take, set for these ids.

    The filter has a fixed size and comes to the driver in rows of 4 KB; Spark counts bits from 1.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    parts = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.collect():
        bits = np.frombuffer(bytes(row["bits"]), np.uint8)
        found[(row["part"] - 1) * len(bits) :][: len(bits)] = bits
    return found


def _packed_texts(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """``member`` and its compressed text for all ``doc_id`` of ``ids``, and for a few others."""
    wanted = _id_filter(ids)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            batch = batch.filter(pa.array(wanted[place >> 3] >> (place & 7) & 1 == 1))
            small = [zlib.compress(text.as_py().encode(), 1) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(small, pa.binary())], ["member", "packed"])

    return texts.withColumn("place", F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))).mapInArrow(packed, "member long, packed binary")


def _links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the stored, distinct ``pairs`` whose texts are similar enough."""
    # A row with very many partners is compared with them in several tasks.
    slices = F.ceil(F.col("n") / ROWS_AT_ONCE)
    dealt = pairs.join(pairs.groupBy("one").agg(F.count("*").alias("n")), "one").select(
        "one", F.pmod(F.xxhash64("other"), slices).alias("slice"), F.col("other").alias("member")
    )
    sent = dealt.unionByName(dealt.select("one", "slice", F.col("one").alias("member")).distinct())
    # The join drops the few texts that no pair has.
    small = _packed_texts(pairs.select(F.explode(F.array("one", "other")).alias("doc_id")), texts)
    together = sent.join(small, "member").repartition("one", "slice").sortWithinPartitions("one", "slice", F.col("member") != F.col("one"))
    return together.mapInArrow(partial(_count_overlaps, words, percent), "one long, other long")


def _in_units(rows: DataFrame, group: str, slices: Column) -> DataFrame:
    """Deal each group's members into ``slices`` and bring every two slices together in a ``unit``."""
    return (
        rows.withColumn("slices", slices.cast("int"))
        .withColumn("slice", F.pmod(F.xxhash64("member"), "slices").cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select("member", "root", F.xxhash64(group, F.least("slice", "with"), F.greatest("slice", "with")).alias("unit"))
    )


def similarity_classes(docs: DataFrame, words: int = WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when their sets of shingles share at least ``percent`` of their
    union; ``component_id`` is the least ``doc_id`` that links lead to. A text of fewer words
    than a shingle is one shingle. A null text, or one without words, has none and is linked
    with nothing. Rows without an id are left out; rows that repeat an id count as one
    document in the links. Other columns of ``docs`` are ignored.
    """

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in _small(batches):
            sets = [shingles(text.as_py(), words) for text in batch.column("text")]
            columns = [
                batch.column("doc_id"),
                pa.array([len(own) for own in sets], pa.int64()),
                pa.array([xxh3_128_digest(own.tobytes()) if len(own) else None for own in sets], pa.binary()),
                pa.array([bitmap(own) for own in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bits"])

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        seen: set[bytes] = set()  # copies in one task send their keys once
        for batch in _small(batches):
            ids, keys = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                own = shingles(text.as_py(), words)
                if (digest := xxh3_128_digest(own.tobytes())) in seen:
                    continue
                if len(seen) >= REMEMBERED_SETS:
                    seen.clear()
                seen.add(digest)
                keys.append(np.unique(block_keys(own, percent)))
                ids.append(np.full(len(keys[-1]), doc_id, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(keys).astype(np.int64))], ["member", "key"])

    texts = whole_texts(docs)
    rows = stored(texts.mapInArrow(sized, "doc_id long, n_shingles long, set_key binary, bits binary"), "shingle-sets")

    # Equal sets are one class, which its least document stands for.
    known = rows.where(F.col("set_key").isNotNull())
    classes = stored(known.groupBy("set_key").agg(F.min("doc_id").alias("member"), F.count("*").alias("n")), "equal-sets")
    copies = known.select("doc_id", "set_key").join(classes.where("n > 1").select("set_key", F.col("member").alias("first")), "set_key")
    copies = stored(copies.where(F.col("doc_id") != F.col("first")).select("doc_id", "first"), "copies")

    def for_copies(df: DataFrame, *columns: str) -> DataFrame:
        """Put each document's class in its place."""
        for c in columns:
            df = df.join(copies.toDF(c, "first"), c, "left").withColumn(c, F.coalesce("first", c)).drop("first")
        return df

    key = Window.partitionBy("key")
    met = texts.mapInArrow(keyed, "member long, key long").select("member", F.min("member").over(key).alias("center"), F.count("*").over(key).alias("n"))
    # A center is the least row of one or more blocks; its members agree with it in one of them.
    met = stored(met.where("n > 1").select("member", "center").distinct(), "shared-blocks")
    met = stored(for_copies(met, "member", "center").where(F.col("member") != F.col("center")).distinct(), "class-blocks")

    facts = known.select(F.col("doc_id").alias("member"), "n_shingles", "bits")
    stars = met.select(F.least("member", "center").alias("one"), F.greatest("member", "center").alias("other")).distinct()
    stars = stars.join(facts.toDF("one", "one_size", "one_bits"), "one").join(facts.toDF("other", "other_size", "other_bits"), "other")
    near = stored(stars.mapInArrow(partial(_pairs_that_may_link, percent), "one long, other long").distinct(), "near-pairs")
    roots = components(_links(near, texts, words, percent))

    # Members of a center that are still apart may be linked with each other.
    root_of = roots.withColumnRenamed("node", "member")
    placed = met.join(root_of, "member", "left").withColumn("root", F.coalesce("root", "member"))
    apart = placed.groupBy("center").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    units = _in_units(placed.join(apart.select("center", "n"), "center"), "center", F.ceil(F.col("n") / ROWS_AT_ONCE))
    together = units.join(facts, "member").repartition("unit").sortWithinPartitions("unit")
    ties = stored(together.mapInArrow(partial(_open_pairs, percent), "one long, other long").distinct(), "open-pairs")
    if not ties.isEmpty():
        # All pairs that may be linked lie within what the ties connect. Their texts meet there, so no pair is written.
        tied = components(ties)
        tied = tied.unionByName(tied.select(F.col("root").alias("node"), "root").distinct()).toDF("member", "cluster")
        tied = stored(tied.join(root_of, "member", "left").withColumn("root", F.coalesce("root", "member")), "open-rows")
        sizes = tied.join(facts, "member").groupBy("cluster").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
        slices = F.ceil(F.greatest(F.col("n") / ROWS_AT_ONCE, F.col("size") / SHINGLES_AT_ONCE))
        units = _in_units(tied.join(sizes, "cluster"), "cluster", slices)
        small = _packed_texts(tied.select(F.col("member").alias("doc_id")), texts)
        together = units.join(small, "member").repartition("unit").sortWithinPartitions("unit")
        links = together.mapInArrow(partial(_open_links, words, percent), "one long, other long")
        roots = components(links.unionByName(roots.toDF("other", "one")))

    known = classes.join(roots.withColumnRenamed("node", "member"), "member", "left").where((F.col("n") > 1) | F.col("root").isNotNull())
    found = rows.select("doc_id", "n_shingles", "set_key").join(
        known.select("set_key", F.coalesce("root", "member").alias("component")), "set_key", "left"
    )
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that each stored document belongs to."""
    return similarity_classes(read_documents(spark, source_dir))

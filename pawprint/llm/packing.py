"""Packing documents into training sequences with little room left over.

Minimum bin slack: each sequence takes the longest piece that waits, then the combination of
waiting pieces that fills the rest best, found by subset sums kept as the bits of one
integer. Only lengths matter for that, and lengths are bounded by the capacity. So the plan
is made from the number of pieces of each length, one combination is used for as many
sequences as the counts allow, and the plan stays small however many documents there are.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawprint.llm.inputs import read_documents, stored, tokenizer_file, whole_texts
from pawprint.llm.word_tokens import word_encoder

CAPACITY = 4096
END_ID = 1

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, within long"


def fullest(counts: dict[int, int], sizes: list[int], space: int) -> list[int]:
    """Available lengths with the largest sum of at most ``space``; ``sizes`` are the lengths, descending."""
    reach, within, steps = 1, (1 << space + 1) - 1, []
    for size in sizes:
        if reach >> space & 1:
            break
        left, times = min(counts[size], space // size), 1
        while left > 0:
            times = min(times, left)
            more = (reach | reach << size * times) & within
            if more != reach:
                steps.append((size, times, reach))
                reach = more
            left, times = left - times, 2 * times
    total, chosen = reach.bit_length() - 1, []
    for size, times, before in reversed(steps):
        if not before >> total & 1:
            chosen += [size] * times
            total -= size * times
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """Combinations of lengths, each with the number of sequences filled that way."""
    counts = {size: n for size, n in counts.items() if n}
    sizes, plan = sorted(counts, reverse=True), []
    while sizes:
        largest, space = sizes[0], capacity - sizes[0]
        counts[largest] -= 1
        chosen = [largest, *fullest(counts, [s for s in sizes if s <= space], space)]
        counts[largest] += 1
        used = Counter(chosen)
        times = min(counts[size] // n for size, n in used.items())
        for size, n in used.items():
            counts[size] -= n * times
        if any(not counts[size] for size in used):
            sizes = [size for size in sizes if counts[size]]
        plan.append((times, chosen))
    return plan


def cut_into_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The documents' ids, each document closed by ``end_id`` and cut only where it exceeds ``capacity``.

    ``within`` numbers the pieces of each length from 0 in each ``part``, which is what one task cuts.
    These hold once the pieces are stored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, step = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes(), 4 * capacity
        part_id, cut = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memoryview(encoder.encode(text.as_py()) + end)
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), part_id, cut[length]))
                    cut[length] += 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in PIECE_SCHEMA.split(", ")])

    return whole_texts(docs).mapInArrow(run, PIECE_SCHEMA)


def _numbered(pieces: DataFrame) -> DataFrame:
    """Put ``number`` in place of ``part`` and ``within``: the pieces of each length counted from 0 over all parts."""
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    numbered = pieces.join(offsets, ["length", "part"]).withColumn("number", F.col("first") + F.col("within"))
    return numbered.select(*[c for c in pieces.columns if c not in ("part", "within")], "number")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the stored pieces of :func:`cut_into_pieces`.

    Offsets in a sequence run from 0 without gaps. Pieces that are equal in every column
    still get places of their own.
    """
    # At most one row for each length up to the capacity.
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().toLocalIterator()}
    places, sequence, taken = [], 0, Counter()
    for times, chosen in plan_sequences(counts, capacity):
        offset = 0
        for size in chosen:
            places.append((size, taken[size], sequence, offset))
            taken[size] += times
            offset += size
        sequence += times
    table = np.array(sorted(places), np.int64).reshape(-1, 4)
    most = max(counts.values(), default=0) + 1
    keys = table[:, 0] * most + table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy()
            row = table[np.searchsorted(keys, batch.column("length").to_numpy() * most + number, side="right") - 1]
            columns = [*batch.columns[:-1], pa.array(row[:, 2] + number - row[:, 1]), pa.array(row[:, 3])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = _numbered(pieces)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in numbered.dtypes[:-1])
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document: its ids' start, length and CRC-32, and its place in a sequence.

    A null or empty text is one piece holding only the end id. Rows without a ``doc_id`` are left
    out, repeated rows are packed each, and other columns of ``docs`` are ignored.
    """
    return pack(stored(cut_into_pieces(docs, tokenizer, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all stored documents into sequences of 4096 ids."""
    return pack_documents(read_documents(spark, source_dir), tokenizer_file("word_bpe_49k.json"))

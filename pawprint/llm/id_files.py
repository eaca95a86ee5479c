"""Token-id files compressed by a grammar over id pairs.

Documents are written in ascending ``doc_id`` order as blocks, one row each. Within a block
the most frequent pairs of neighbouring symbols are replaced by new symbols, again and
again (Re-Pair). A block stores its rules; from them follows how many ids each symbol
stands for, so any range of ids is decoded without expanding what lies before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawprint.llm.inputs import read_documents, stored, tokenizer_file, whole_texts
from pawprint.llm.word_tokens import word_encoder

END_ID = 2
# Ids in a block before it is closed at the end of a document.
BLOCK_IDS = 1_000_000
# The least count of a pair worth a rule.
LEAST_COUNT = 50
# Pairs are first counted by this many bits of a hash, which rules most rare ones out.
HASH_BITS = 18

BLOCK_SCHEMA = (
    "shard int, block int, first long, n_ids long, n_terminals int, doc_ids binary, rules binary, symbols binary"
)


def _rules(pairs: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """The most frequent pairs such that no symbol is first in one and second in another.

    Such pairs never overlap in a sequence, so all of them are replaced at once. A symbol
    paired with itself is in no other pair.
    """
    side: dict[int, int] = {}
    chosen = []
    for pair in pairs[np.argsort(-counts, kind="stable")].tolist():
        left, right = divmod(pair, width)
        if left == right:
            if left in side:
                continue
            side[left] = 3
        elif side.get(left, 1) == 1 and side.get(right, 2) == 2:
            side[left], side[right] = 1, 2
        else:
            continue
        chosen.append(pair)
    return np.asarray(chosen, np.int64)


def _slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)).astype(np.intp)


def _frequent(pairs: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that occur at least ``LEAST_COUNT`` times, ascending, and their counts."""
    pairs = np.sort(pairs[(np.bincount(slots, minlength=1 << HASH_BITS) >= LEAST_COUNT)[slots]])
    starts = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1]))) if len(pairs) else np.zeros(0, np.intp)
    counts = np.diff(np.append(starts, len(pairs)))
    often = counts >= LEAST_COUNT
    return pairs[starts[often]], counts[often]


def _find(pairs: np.ndarray, slots: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``pairs`` are ``frequent``, and where they stand there."""
    own, numbers = _slots(frequent), np.arange(len(frequent))
    table = np.zeros(1 << HASH_BITS, np.intp)
    table[own] = numbers
    place = table[slots]
    known = frequent[place] == pairs
    # A few frequent pairs share their slot with another one, which took it.
    shared = np.zeros(1 << HASH_BITS, bool)
    shared[own[table[own] != numbers]] = True
    if shared.any():
        rest = np.flatnonzero(shared[slots] & ~known)
        place[rest] = np.searchsorted(frequent, pairs[rest]).clip(max=len(frequent) - 1)
        known[rest] = frequent[place[rest]] == pairs[rest]
    return known, place


def compress(ids: np.ndarray, n_terminals: int) -> tuple[np.ndarray, np.ndarray]:
    """Rules (pairs of symbols) and the symbols that ``ids`` shrink to.

    Ends when no pair occurs ``LEAST_COUNT`` times. The last terminal marks the end of a
    document and stays out of every rule.
    """
    symbols, rules, n_symbols, end = ids.astype(np.int64), [], n_terminals, n_terminals - 1
    # Places whose pair may be frequent. Pairs only get rarer, so a rare one is not counted again.
    is_open = np.ones(len(symbols), bool)
    while len(symbols):
        is_open[-1] = False
        at = np.flatnonzero(is_open)
        left, right = symbols[at], symbols[at + 1]
        inside = (left != end) & (right != end)
        is_open[at[~inside]] = False
        at, left, right = at[inside], left[inside], right[inside]
        pairs = left * n_symbols + right
        # In a run of one symbol, every second place would overlap the pair before it.
        free = np.ones(len(at), bool)
        same = np.flatnonzero(left == right)
        if len(same):
            begins = np.concatenate(([True], np.diff(at[same]) != 1))
            order = np.arange(len(same))
            free[same] = (order - np.maximum.accumulate(np.where(begins, order, 0))) % 2 == 0
        slots = _slots(pairs)
        frequent, counts = _frequent(pairs[free], slots[free])
        if not len(frequent):
            break
        chosen = _rules(frequent, counts, n_symbols)
        rules.append(np.stack([chosen // n_symbols, chosen % n_symbols], 1))
        new = np.zeros(len(frequent), np.int64)
        new[np.searchsorted(frequent, chosen)] = np.arange(n_symbols, n_symbols + len(chosen))
        known, place = _find(pairs, slots, frequent)
        is_open[at[~known]] = False
        put = known & free & (new[place] > 0)
        at, n_symbols = at[put], n_symbols + len(chosen)
        symbols[at] = new[place[put]]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        # The new symbols make new pairs with what stands before and after them.
        is_open[at] = True
        symbols, is_open = symbols[kept], is_open[kept]
        is_open[:-1] |= symbols[1:] >= n_symbols - len(chosen)
    return (np.concatenate(rules) if rules else np.zeros((0, 2), np.int64)), symbols


class IdBlock:
    """Reads ids back from a block's rules and symbols."""

    def __init__(self, n_terminals: int, rules: bytes, symbols: bytes, end_id: int):
        pairs = np.frombuffer(rules, "<u4").reshape(-1, 2).tolist()
        expansions = []
        for pair in pairs:
            parts = [expansions[s - n_terminals] if s >= n_terminals else np.array([s], np.uint32) for s in pair]
            expansions.append(np.concatenate(parts))
        terminals = np.arange(n_terminals, dtype=np.uint32)
        terminals[-1] = end_id
        self._flat = np.concatenate([terminals, *expansions])
        self._lengths = np.concatenate([np.ones(n_terminals, np.int64), np.array([len(e) for e in expansions], np.int64)])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._symbols = np.frombuffer(symbols, "<u2" if len(self._lengths) <= 65_536 else "<u4")
        self._ends = np.cumsum(self._lengths[self._symbols])
        self.document_ends = self._ends[self._symbols == n_terminals - 1]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``; only symbols that reach into the range are expanded."""
        first, last = np.searchsorted(self._ends, [start, stop - 1], side="right")
        symbols = self._symbols[first : last + 1]
        lengths = self._lengths[symbols]
        begins = np.cumsum(lengths) - lengths
        out = self._flat[np.repeat(self._starts[symbols] - begins, lengths) + np.arange(lengths.sum())]
        skipped = start - (int(self._ends[first - 1]) if first else 0)
        return out[skipped : skipped + stop - start]


def _write_blocks(tokenizer: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(tokenizer)
    n_terminals = encoder.size + 1
    end = np.array([n_terminals - 1], "<u4").tobytes()
    shard, block, first = TaskContext.get().partitionId(), 0, 0
    doc_ids: list[int] = []
    parts: list[bytes] = []

    def closed() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), "<u4")
        rules, symbols = compress(ids, n_terminals)
        kind = "<u2" if n_terminals + len(rules) <= 65_536 else "<u4"
        row = [shard, block, first, len(ids), n_terminals, np.asarray(doc_ids, "<i8").tobytes(), rules.astype("<u4").tobytes(), symbols.astype(kind).tobytes()]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 3]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], [f.split()[0] for f in BLOCK_SCHEMA.split(", ")])

    held = 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = encoder.encode(text.as_py()) + end
            doc_ids.append(doc_id)
            parts.append(ids)
            held += len(ids) // 4
            if held >= BLOCK_IDS:
                yield closed()
                block, first, held = block + 1, first + held, 0
                doc_ids.clear()
                parts.clear()
    if parts:
        yield closed()


def write_id_files(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every document and write the blocks, ordered by ``shard`` and ``block``; returns what was written.

    A null text is an empty one, which leaves its end id alone. Rows with equal ``doc_id``
    are written one after another. Other columns of ``docs`` are ignored.
    """
    ordered = whole_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(partial(_write_blocks, tokenizer), BLOCK_SCHEMA), "id-files")


def read_id_files(blocks: DataFrame, end_id: int = END_ID) -> DataFrame:
    """Per document of the written blocks: where its ids start among all ids, how many they are, their CRC-32."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = IdBlock(row["n_terminals"], row["rules"], row["symbols"], end_id)
                ends = block.document_ends
                starts = np.concatenate(([0], ends[:-1]))
                data = memoryview(block.ids(0, int(ends[-1])).tobytes())
                checks = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), row["shard"], np.int32)), pa.array(np.frombuffer(row["doc_ids"], "<i8")), pa.array(starts + row["first"]), pa.array(ends - starts), pa.array(checks, pa.int64())],
                    ["shard", "doc_id", "place", "n_tokens", "ids_crc32"],
                )

    # One row per shard; shards are in doc_id order.
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("offset"))
    documents = blocks.mapInArrow(decode, "shard int, doc_id long, place long, n_tokens long, ids_crc32 long")
    return documents.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("offset") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_id_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all stored documents as compressed id files and report what reading them back gives."""
    return read_id_files(write_id_files(read_documents(spark, source_dir), tokenizer_file("word_bpe_49k.json")))

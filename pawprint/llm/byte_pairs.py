"""Byte-level BPE encoding and decoding with a rank queue built on bitmaps.

Merging always takes the pair of lowest rank, leftmost first. Pairs wait in one bucket per
rank; a two-level bitmap says which buckets hold anything, so the next rank is found by two
find-first-set steps however many pairs wait. Merging changes the ranks of neighbours; their
old entries stay in the buckets and are skipped when they come up. A pre-token of n bytes
thus takes O(n log n) steps, also when it is a megabyte long.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pawprint.llm.chunks import ChunkMemory
from pawprint.llm.inputs import read_documents, tokenizer_file, whole_texts

# How a text is cut into pre-tokens, each encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A pre-token always starts at a space that something other than white space follows.
_CUT = re.compile(r" (?=\S)")

# Pre-tokens and chunks between spaces whose ids are remembered per worker.
PRE_TOKENS, CHUNKS = 500_000, 800_000

# Ranks in a group of the bitmap: 2 ** LEAF_BITS.
LEAF_BITS = 8
LEAF_MASK = (1 << LEAF_BITS) - 1


class BytePairCodec:
    """Encodes text to ids by merge ranks, and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._merged = lru_cache(maxsize=PRE_TOKENS)(lambda piece: self.merge(piece.encode()))
        self._memory = ChunkMemory(lambda chunks: [self._coded(f" {c}") for c in chunks], CHUNKS)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        ranks = self._ranks
        whole = ranks.get(piece)
        if whole is not None:
            return [whole]
        size = len(piece)
        # The parts of the piece as a linked list over their start positions.
        end = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        waiting: list[int | None] = [None] * size
        # Positions by rank, the non-empty ranks of each group of ranks, the non-empty groups.
        buckets: dict[int, list[int]] = {}
        leaves: dict[int, int] = {}
        groups = 0
        changed: Iterable[int] = range(size - 1)
        while True:
            for left in changed:
                rank = ranks.get(piece[left : end[end[left]]])
                waiting[left] = rank
                if rank is None:
                    continue
                if rank in buckets:
                    heappush(buckets[rank], left)
                else:
                    buckets[rank] = [left]
                    group = rank >> LEAF_BITS
                    leaves[group] = leaves.get(group, 0) | 1 << (rank & LEAF_MASK)
                    groups |= 1 << group
            if not groups:
                break
            # Find-first-set in the groups, then in the group's ranks.
            group = (groups & -groups).bit_length() - 1
            leaf = leaves[group]
            rank = group << LEAF_BITS | (leaf & -leaf).bit_length() - 1
            bucket = buckets[rank]
            start = heappop(bucket)
            if not bucket:
                del buckets[rank]
                leaf &= leaf - 1
                leaves[group] = leaf
                if not leaf:
                    groups &= groups - 1
            if waiting[start] != rank:
                changed = ()
                continue
            gone = end[start]
            after = end[start] = end[gone]
            waiting[gone] = waiting[start] = None
            left = before[start]
            if after < size:
                before[after] = start
                changed = (left, start) if left >= 0 else (start,)
            else:
                changed = (left,) if left >= 0 else ()
        ids, start = [], 0
        while start < size:
            ids.append(ranks[piece[start : end[start]]])
            start = end[start]
        return ids

    def encode(self, text: str) -> list[int]:
        return [i for piece in self._split(text) for i in self._merged(piece)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))

    def _coded(self, text: str) -> tuple[bytes, bytes]:
        ids = self.encode(text)
        return b" ".join(b"%d" % i for i in ids), self.decode(ids)

    def round_trip(self, text: str) -> tuple[bytes, bytes]:
        """The ids of a text as decimals between spaces, and the bytes decoded from them."""
        first, *rest = _CUT.split(text)
        coded = [self._coded(first), *self._memory.values(rest)] if first else self._memory.values(rest)
        return b" ".join([ids for ids, _ in coded]), b"".join([decoded for _, decoded in coded])


@lru_cache(maxsize=2)
def _codec(path: str) -> BytePairCodec:
    with open(path, "rb") as f:
        return BytePairCodec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)})


def encode_and_decode(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every document.

    The digests are of the ids in decimal, joined by one space, and of the bytes decoded from
    them. A null or empty text has no ids; both digests are then those of no bytes. Repeated
    rows are encoded each time; other columns of ``docs`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids, decoded = codec.round_trip(text.as_py())
                rows.append((ids.count(b" ") + bool(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            counts, encoded, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return whole_texts(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_byte_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every stored document's byte-level ids and of what they decode to, to compare codecs."""
    return encode_and_decode(read_documents(spark, source_dir), tokenizer_file("byte_bpe_50k.tiktoken"))

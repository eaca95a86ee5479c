"""How conversations share their beginnings, as the nodes of a trie.

Every distinct beginning of a conversation is a node. Equal conversations are brought together
first, and the distinct ones are cut into shards of neighbours in the order of their turns. Each
shard packs its part of the trie into a double array over dense turn numbers: from a node, the next
one lies at ``BASE[node] + turn``, and ``CHECK`` there names the node it belongs to. Conversations
walk down along ``BASE``, and sums flow up along ``CHECK``.

Only nodes on the way to a shard's first or last conversation can go on in a neighbouring shard.
Their sums are merged over all shards; every other node is final where it is made. So a
beginning that very many conversations share is split over many shards.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawprint.llm.inputs import stored

# Bytes that stand for a turn: its MD5 digest.
DIGEST = 16
# Turns in a shard before the next one begins; a shard is held in memory.
TURNS_AT_ONCE = 2_000_000
# Ids of equal conversations are joined within ranges of so many ids (as a power of two).
ID_RANGE_BITS = 12
# Slots of the double array that are tried at once for a node with several children.
SLOTS_AT_ONCE = 1_024

NODES = "key binary, parent_key binary, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, size long, ends_sha256 string"
NO_ENDS = hashlib.sha256().hexdigest()


class DoubleArray:
    """A trie over small integers, packed into two arrays; the root is in slot 0."""

    def __init__(self) -> None:
        self.base = np.zeros(SLOTS_AT_ONCE, np.int64)
        self.check = np.full(SLOTS_AT_ONCE, -1, np.int64)
        self.check[0] = 0
        self._from = 1  # where nodes with several children are tried next

    def _reach(self, slots: int) -> None:
        if slots > len(self.check):
            more = max(slots, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _fit(self, turns: np.ndarray) -> int:
        """A base from which the slots of all ``turns`` are free."""
        gaps = turns - turns[0]
        while True:
            self._reach(self._from + SLOTS_AT_ONCE + int(gaps[-1]) + 1)
            slots = self._from + np.flatnonzero(self.check[self._from : self._from + SLOTS_AT_ONCE] < 0)
            for gap in gaps[1:]:
                slots = slots[self.check[slots + gap] < 0]
                if not len(slots):
                    break
            if len(slots):
                return int(slots[0] - turns[0])
            self._from += SLOTS_AT_ONCE

    def add_level(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Add children to nodes that have none; the pairs are distinct and ordered."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        often = np.diff(first, append=len(parents))
        for at, n in zip(first[often > 1].tolist(), often[often > 1].tolist()):
            own = turns[at : at + n]
            base = self.base[parents[at]] = self._fit(own)
            self.check[base + own] = parents[at]
        alone = first[often == 1]
        free = np.flatnonzero(self.check < 0)
        if len(free) < len(alone):
            free = np.concatenate([free, np.arange(len(self.check), len(self.check) + len(alone) - len(free))])
            self._reach(int(free[-1]) + 1)
        free = free[: len(alone)]
        self.base[parents[alone]] = free - turns[alone]
        self.check[free] = parents[alone]

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The node after each of ``nodes`` for its turn."""
        after = self.base[nodes] + turns
        assert (self.check[after] == nodes).all()
        return after


def shard_nodes(paths: list[bytes], sizes: list[np.ndarray], members: np.ndarray, least: np.ndarray, ends: list[str]) -> pa.RecordBatch:
    """The nodes of distinct conversations that are neighbours in the order of their ``paths``.

    ``paths`` join the digests of the turns, ``sizes`` hold the turns' bytes; ``members`` counts the
    equal conversations, ``least`` is the least of their ids and ``ends`` the digest of all.
    Nodes that may go on in other shards have a ``key``, and sums without those of such nodes below them.
    """
    lengths = np.array([len(path) // DIGEST for path in paths])
    starts = np.cumsum(lengths) - lengths
    digests, turn = np.unique(np.frombuffer(b"".join(paths), f"V{DIGEST}"), return_inverse=True)
    size = np.concatenate([np.empty(0, np.int64), *sizes]).astype(np.int64)
    trie, node = DoubleArray(), np.zeros(len(paths), np.int64)
    levels, depth, rows = [np.zeros(1, np.int64)], 0, np.arange(len(paths))
    passed, at_turn = [(node.copy(), rows)], [np.zeros(1, np.int64)]
    while len(rows := rows[lengths[rows] > depth]):
        now = turn[starts[rows] + depth]
        edge, one = np.unique(node[rows] * len(digests) + now, return_index=True)
        trie.add_level(edge // len(digests), edge % len(digests))
        node[rows] = trie.step(node[rows], now)
        levels.append(node[rows[one]])
        at_turn.append(size[starts[rows[one]] + depth])
        passed.append((node[rows], rows))
        depth += 1
    slots = len(trie.check)
    n_convs, n_children, n_leaves, saved, bytes_of = (np.zeros(slots, np.int64) for _ in range(5))
    conv_id, level_of, end = np.full(slots, np.iinfo(np.int64).max), np.zeros(slots, np.int32), np.full(slots, -1)
    for d, (nodes, of) in enumerate(passed):
        np.add.at(n_convs, nodes, members[of])
        np.minimum.at(conv_id, nodes, least[of])
        level_of[levels[d]], bytes_of[levels[d]] = d, at_turn[d]
    end[node] = np.arange(len(paths))

    # The ways to the first and the last conversation may go on in other shards.
    keys: dict[int, tuple[bytes, bytes | None]] = {}
    for k in {0, len(paths) - 1}:
        at, digest, before = 0, hashlib.md5(), None
        for d in range(lengths[k] + 1):
            keys[int(at)] = (digest.digest(), before)
            if d < lengths[k]:
                before = digest.digest()
                digest.update(paths[k][d * DIGEST : (d + 1) * DIGEST])
                at = trie.base[at] + turn[starts[k] + d]
    shared = np.zeros(slots, bool)
    shared[list(keys)] = True
    for level in reversed(levels[1:]):
        own = level[~shared[level]]
        n_leaves[own[n_children[own] == 0]] = 1
        saved[own] += (n_convs[own] - 1) * bytes_of[own]
        for sums, more in ((n_children, 1), (n_leaves, n_leaves[own]), (saved, saved[own])):
            np.add.at(sums, trie.check[own], more)

    every = np.concatenate(levels)
    above = trie.check[every]
    own_keys = [keys.get(slot, (None, None)) for slot in every.tolist()]
    above_keys = [keys[a][0] if a in keys and slot else None for slot, a in zip(every.tolist(), above.tolist())]
    columns = [
        pa.array([key for key, _ in own_keys], pa.binary()),
        pa.array(above_keys, pa.binary()),
        pa.array(conv_id[every]),
        pa.array(level_of[every]),
        pa.array(conv_id[above], mask=shared[above]),
        *(pa.array(x[every]) for x in (n_convs, n_children, n_leaves, saved, bytes_of)),
        pa.array([ends[k] if k >= 0 else None for k in end[every].tolist()], pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, [column.split()[0] for column in NODES.split(", ")])


def _shards(turns_at_once: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of ordered conversations, shard by shard."""
    rows: list[tuple] = []
    held = 0
    for batch in batches:
        for path, sizes, members, least, ends in zip(*(batch.column(c) for c in ("path", "sizes", "members", "conv_id", "ends"))):
            rows.append((path.as_py(), sizes.values.to_numpy(), members.as_py(), least.as_py(), ends.as_py()))
            held += len(sizes.values) + 1
            if held >= turns_at_once:
                yield _of_rows(rows)
                rows, held = [], 0
    if rows:
        yield _of_rows(rows)


def _of_rows(rows: list[tuple]) -> pa.RecordBatch:
    paths, sizes, members, least, ends = map(list, zip(*rows))
    return shard_nodes(paths, sizes, np.array(members, np.int64), np.array(least, np.int64), ends)


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the id ranges of each path: its members' number, least id, and the digest of all their ids."""
    now, digest, members, least = None, None, 0, 0
    done: list[tuple] = []
    for batch in batches:
        for path_id, n, first, ids in zip(*(batch.column(c).to_pylist() for c in ("path_id", "members", "conv_id", "ids"))):
            if path_id != now:
                if now is not None:
                    done.append((least, members, digest.hexdigest()))
                now, digest, members, least = path_id, hashlib.sha256(), 0, first
            else:
                digest.update(b",")
            digest.update(ids.encode())
            members += n
        yield _member_rows(done)
        done = []
    if now is not None:
        yield _member_rows([(least, members, digest.hexdigest())])


def _member_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["conv_id", "members", "ends"])


def _merge_upwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the sums of shared nodes, which come deepest first."""
    below: dict[bytes, list[int]] = defaultdict(lambda: [0, 0, 0])
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            children, leaves, saved = below.pop(row["key"], (0, 0, 0))
            row["n_children"] += children
            row["n_leaves"] = row["n_leaves"] + leaves if row["n_children"] else 1
            row["saved_tokens"] += saved + (row["n_convs"] - 1) * row["size"]
            if row["parent_key"] is not None:
                sums = below[row["parent_key"]]
                sums[0] += 1
                sums[1] += row["n_leaves"]
                sums[2] += row["saved_tokens"]
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, turns_at_once: int = TURNS_AT_ONCE) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A conversation's turns go by ``turn``, null
    first, then by role and in a fixed order; a null role or text is empty. Turns are equal if role
    and text are.
    ``conversations`` may name further ``conv_id`` without turns; these end at the root. Rows
    without a ``conv_id`` are left out, repeated turns count each, and other columns are ignored. A
    conversation's turns have to fit into one row, at 24 bytes a turn.

    A node has ``conv_id`` and ``parent_conv_id`` (the least conversation that begins as it does, or as its
    parent does), ``depth`` (turns; 0 for the root), ``n_convs``, ``n_children``, ``n_leaves`` below it
    or itself, ``saved_tokens`` (UTF-8 bytes of text that needn't be read again if all nodes from here
    down are read once), and ``ends_sha256``: the SHA-256 digest of the ids that end here, ascending
    and joined by commas. Without conversations there are no nodes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("own"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["own"].dataType).alias("own")))
    ordered = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.array_sort(F.collect_list("own")).alias("own"))
    path = F.unhex(F.array_join("own.digest", ""))
    sequences = stored(ordered.select(F.col("conv_id").cast("long"), path.alias("path"), F.col("own.size").alias("sizes")).withColumn("path_id", F.md5("path")), "turn-paths")

    ranges = sequences.groupBy("path_id", F.shiftright("conv_id", ID_RANGE_BITS).alias("range")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    ranges = ranges.select("path_id", "range", F.size("ids").cast("long").alias("members"), F.col("ids")[0].alias("conv_id"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    members = ranges.repartition("path_id").sortWithinPartitions("path_id", "range").mapInArrow(_hash_members, "conv_id long, members long, ends string")
    distinct = members.join(sequences.select("conv_id", "path", "sizes"), "conv_id")
    nodes = stored(distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(partial(_shards, turns_at_once), NODES), "trie-nodes")

    # At most two ways through the trie from each shard.
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *sums,
        F.first("size").alias("size"), F.max("ends_sha256").alias("ends_sha256"),
    )
    names = [*shared.columns]
    upper = stored(shared.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_merge_upwards, shared.schema), "shared-nodes")
    lower = nodes.where(F.col("key").isNull())
    parents = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    hanging = upper.select(names).unionByName(lower.where(F.col("parent_key").isNotNull()).select(names)).join(parents, "parent_key", "left")
    columns = ["conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    columns.append(F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
    return hanging.select(columns).unionByName(lower.where(F.col("parent_key").isNull()).select(columns))

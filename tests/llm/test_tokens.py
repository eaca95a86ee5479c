"""Token operators against the tokenizer libraries themselves."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from pawprint.llm import byte_pairs, chunks, id_files, packing, token_count, word_tokens
from pawprint.llm.inputs import tokenizer_file

# Characters that tokenizers treat in special ways, for made-up texts.
ODD = "aaabbcdeehllnoorst'’ 019-.,!éÉßÖİΣς中文ひ한🙂́​\u0085\xa0\x1c\t\r\n  "


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(5)
    made = ["".join(draw.choice(ODD) for _ in range(draw.randint(0, 40))) for _ in range(1500)]
    return [*made, None, "", " ", "<|endoftext|>x <|startoftext|>", "ab" * 2500, "we'll see, I'M sure ", "same", "same", "word " * 9000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k * 3, t, "x", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, length int").repartition(3)


@pytest.fixture(scope="module")
def ids(texts) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return {k * 3: e.ids for k, e in enumerate(tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False))}


def crc(values: list[int]) -> int:
    return zlib.crc32(np.array(values, "<u4").tobytes())


def test_counts_equal_the_library(docs, texts, ids):
    rows = token_count.count_tokens(docs, tokenizer_file("word_bpe_49k.json")).collect()
    assert {r.doc_id: (r.n_tokens, r.over_limit) for r in rows} == {k: (len(v), len(v) > 2048) for k, v in ids.items()}
    assert sum(r.n_bytes for r in rows) == sum(len((t or "").encode()) for t in texts)


def test_words_of_new_chunks_are_looked_up_at_once(monkeypatch):
    path, text, calls = tokenizer_file("word_bpe_49k.json"), " ".join(f"été{k}, Straße-{k} naïve\xad½{k}" for k in range(50)), []
    encoder, values = word_tokens.WordEncoder(path), chunks.ChunkMemory.values
    monkeypatch.setattr(chunks.ChunkMemory, "values", lambda self, new: calls.append(len(new)) or values(self, new))
    found = np.frombuffer(encoder.encode(text), "<u4").tolist()
    assert found == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert len(calls) == 2


def test_id_files_give_back_every_id(docs, ids):
    blocks = id_files.write_id_files(docs, tokenizer_file("word_bpe_49k.json"))
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in id_files.read_id_files(blocks).collect()}
    expected, start = {}, 0
    for doc_id in sorted(ids):
        own = [*ids[doc_id], id_files.END_ID]
        expected[doc_id] = (start, len(own), crc(own))
        start += len(own)
    assert found == expected


def test_any_range_of_a_compressed_block_decodes():
    draw = np.random.default_rng(1)
    terminals = 40
    ids = draw.zipf(1.5, 20_000).clip(1, terminals - 1).astype(np.uint32)
    rules, symbols = id_files.compress(ids, terminals)
    assert len(rules) and len(symbols) < len(ids)
    block = id_files.IdBlock(terminals, rules.astype("<u4").tobytes(), symbols.astype("<u2").tobytes(), end_id=7)
    plain = np.where(ids == terminals - 1, 7, ids)
    for start, stop in ((0, 20_000), (13, 14), (777, 5_003)):
        assert (block.ids(start, stop) == plain[start:stop]).all()


def test_no_frequent_pair_is_left_in_a_block():
    draw = np.random.default_rng(2)
    terminals = 3_000
    passage = draw.integers(1_000, 2_000, 300)
    parts = [np.repeat(np.arange(1_000), 20), np.full(999, 5)]
    for _ in range(60):
        parts += [passage, draw.integers(0, 1_000, 50), [2_500, 2_501], [terminals - 1]]
    ids = np.concatenate(parts).astype(np.uint32)
    rules, symbols = id_files.compress(ids, terminals)
    counts, before = defaultdict(int), None
    for pair in zip(symbols.tolist(), symbols[1:].tolist()):
        # The pairs in a run of one symbol overlap.
        before = None if pair == before and pair[0] == pair[1] else pair
        counts[pair] += before is not None and terminals - 1 not in pair
    assert max(counts.values()) < id_files.LEAST_COUNT
    assert [2_500, 2_501] in rules.tolist()
    block = id_files.IdBlock(terminals, rules.astype("<u4").tobytes(), symbols.astype("<u2").tobytes(), end_id=terminals - 1)
    assert (block.ids(0, len(ids)) == ids).all()


def test_frequent_pairs_are_found_even_in_shared_slots(monkeypatch):
    monkeypatch.setattr(id_files, "HASH_BITS", 6)
    draw = np.random.default_rng(3)
    pairs = draw.integers(0, 400, 5000)
    frequent = np.unique(draw.choice(400, 150))
    known, place = id_files._find(pairs, id_files._slots(pairs), frequent)
    assert (known == np.isin(pairs, frequent)).all() and (frequent[place[known]] == pairs[known]).all()


def test_workers_give_back_what_earlier_tasks_used():
    def held() -> int:
        with open("/proc/self/status") as f:
            return int(re.search(r"RssAnon:\s+(\d+)", f.read())[1]) // 1024

    chunks.kept_in_worker("test", lambda: [bytes(2000) for _ in range(100_000)])
    left = chunks._kept["test"][::500]  # these keep the allocator from shrinking by itself
    full = held()
    chunks.free_memory()
    assert not chunks._kept and len(left) == 200 and held() < full - 100


def test_byte_pairs_equal_the_library(docs, texts):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    codec = byte_pairs._codec(path)
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=codec._ranks, special_tokens={})
    found = {r.doc_id: r for r in byte_pairs.encode_and_decode(docs, path).collect()}
    for k, text in enumerate(texts):
        own = library.encode_ordinary(text or "")
        row = found[k * 3]
        assert row.n_tokens == len(own)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, own)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_packing_places_every_piece_without_gaps(docs, ids):
    rows = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, own in ids.items():
        own = [*own, packing.END_ID]
        cuts = range(0, len(own), packing.CAPACITY)
        assert sorted(pieces[doc_id]) == [(k, a, len(own[a : a + 4096]), crc(own[a : a + 4096])) for k, a in enumerate(cuts)]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    assert len(sequences) == -(-sum(len(v) + 1 for v in ids.values()) // packing.CAPACITY)


def test_fullest_combination_is_the_best_one():
    draw = random.Random(2)
    for _ in range(200):
        sizes = sorted({draw.randint(1, 30) for _ in range(5)}, reverse=True)
        counts = {s: draw.randint(1, 3) for s in sizes}
        space = draw.randint(1, 60)
        sums = {0}
        for s in sizes:
            sums = {t + s * k for t in sums for k in range(counts[s] + 1)}
        chosen = packing.fullest(counts, sizes, space)
        assert sum(chosen) == max(t for t in sums if t <= space)
        assert all(chosen.count(s) <= counts[s] for s in set(chosen))


def test_empty_tables_give_empty_results(docs):
    none, path = docs.limit(0), tokenizer_file("word_bpe_49k.json")
    assert token_count.count_tokens(none, path).count() == 0
    assert id_files.read_id_files(id_files.write_id_files(none, path)).count() == 0
    assert packing.pack_documents(none, path).count() == 0
    assert byte_pairs.encode_and_decode(none, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0

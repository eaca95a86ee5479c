"""Text operators against brute-force versions and held-out labels."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from pawprint.llm import languages, private_data, shingle_join, toxicity
from pawprint.llm.inputs import read_documents

# The rules for personal data, written plainly.
RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def allowed(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def test_private_data_equals_the_plain_rules(spark):
    # All addresses and numbers here are made up for the test.
    draw = random.Random(3)
    texts = ["".join(draw.choice("aab1123450.0..@@+-- ()_%é\n") for _ in range(draw.randint(0, 60))) for _ in range(4000)]
    texts += ["a@b.c_d@e.f a@b.c.@x.y", "4111 1111-1111 1111 1.2.3.4.5.6.7.8", "é 300.1.1.1 001.002.003.0004", "+49 (0) 123-4567.89) ", "a@b.c " * 500, None, ""]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, spans int")
    for row in private_data.report_spans(docs).collect():
        text = texts[row.doc_id] or ""
        spans = [f"{k}:{m.start()}:{m.end()}" for k, p in RULES.items() for m in re.finditer(p, text) if allowed(k, m[0])]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), text
        assert row.n_email == sum(s.startswith("email") for s in spans)


def test_redaction_leaves_the_rest_alone(spark):
    # The people and numbers are made up for the test.
    docs = spark.createDataFrame([(1, "Écrire à jo@mail.example.com, merci."), (2, "Nothing here."), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in private_data.redact(private_data.find_spans(docs)).collect()}
    assert found == {1: "Écrire à [EMAIL], merci.", 2: "Nothing here.", 3: None}


def test_possible_private_data_is_told_from_lookalikes(spark):
    # All people, numbers and keys are made up for the test.
    private = {
        "Please call (415) 555-2671 today": "Please call [LOCAL_PHONE] today",
        "my password: hunter42xyz!": "my password: [SECRET]",
        'token = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"; run': 'token = "[SECRET]"; run',
        "transfer to GB82 WEST 1234 5698 7654 32 now": "transfer to [ACCOUNT] now",
        "her ssn 219-09-9999 is on file": "her ssn [ID_NUMBER] is on file",
        "signed, Dr. Anna Muster": "signed, [NAME]",
        "+1 (415) 555-2671": "[PHONE]",
    }
    lookalikes = [
        "order 000-555-2671", "part #111-111-1111", "item 7, 000-12-3456", "invoice $ 666-12-0000", "password: changeme-example",
        "version 3 / GB00 WEST 1234 5698 7654 32", "sample token = your_token_here", "build 12 000.555.1234",
    ]
    texts = [*private, *lookalikes]
    for copies in (1, 200):
        docs = spark.createDataFrame([(k, text) for k, text in enumerate(texts * copies)], "doc_id long, text string")
        found = private_data.redact(private_data.find_spans(docs)).where(f"doc_id < {len(texts)}").orderBy("doc_id")
        assert [row.text for row in found.collect()] == [*private.values(), *lookalikes]


def test_no_documents_hold_no_private_data(spark):
    assert private_data.report_spans(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_similarity_classes_equal_brute_force(spark):
    draw = random.Random(4)
    words = [f"w{k}" for k in range(300)]
    texts: list[str | None] = [None, "", " \n", "one", "One", "one two", "ONE  two", "one two three"]
    for _ in range(30):
        base = [draw.choice(words) for _ in range(draw.randint(12, 120))]
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.randint(0, 2)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy[: len(copy) - draw.randint(0, 2)]))
            base = draw.choice([base, copy])
    order = list(range(len(texts)))
    draw.shuffle(order)
    docs = spark.createDataFrame([(order[k], t, "x") for k, t in enumerate(texts)], "doc_id long, text string, member string")
    sets = {}
    for k, text in enumerate(texts):
        own = (text or "").lower().split()
        sets[order[k]] = set(zip(own, own[1:], own[2:])) if len(own) > 2 else {tuple(own)} - {()}
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if j < i and a and b and 100 * len(a & b) >= 90 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[i] == root[root[i]] for i in sets):
            break
    again = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similarity_classes(docs).collect()}
    assert again == {i: (len(sets[i]), root[i]) for i in sets}
    assert shingle_join.similarity_classes(docs.limit(0)).count() == 0


def test_large_groups_are_joined_in_slices(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "ROWS_AT_ONCE", 10)
    base = [f"w{k}" for k in range(200)]
    rows = [(k, " ".join([*base[:k], "changed", *base[k + 1 :]])) for k in range(60)]
    found = shingle_join.similarity_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_unlike_members_of_a_block_are_all_compared(spark):
    # Every text shares most blocks with the shortest one, which links with none of them.
    draw = random.Random(11)
    base = [f"w{k}" for k in range(400)]
    texts = {0: base[:350]}
    for k in range(1, 40):
        own = list(base[:350])
        for _ in range(k % 3):
            own[draw.randrange(350)] = f"x{k}"
        texts[k] = own + [f"y{k % 4}-{n}" for n in range(45)]
    docs = spark.createDataFrame([(k, " ".join(own)) for k, own in texts.items()] + [(100 + k, " ".join(texts[k])) for k in range(5)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.similarity_classes(docs).collect()}
    assert found == {k: (k % 100 if k % 100 < 4 else k % 4 or 4) for k in found}


def test_comparing_a_group_returns_no_more_pairs_than_rows():
    # Every two of these sets are nearly similar enough, and those of one half are linked.
    draw = np.random.default_rng(3)
    base, n = draw.integers(0, 2**64, 300, np.uint64), 120
    sets = [np.unique(np.concatenate([base, draw.integers(0, 2**64, 30 if k % 2 else 48, np.uint64)])) for k in range(n)]
    members, sizes = np.arange(n) + 7, np.array([len(own) for own in sets])
    one, other = shingle_join.pairs_in_unit(members, members, sizes, [shingle_join.bitmap(own) for own in sets], 80)
    assert len(one) < n and set(one) | set(other) == set(members.tolist())
    one, other = shingle_join.links_in_unit(members, members, sets, 80)
    real = {k for k in range(n) for j in range(n) if j != k and shingle_join.linked(sets[k], sets[j], 80)}
    assert 0 < len(real) < n and len(one) == len(real) - 1 and set(one) | set(other) == {k + 7 for k in real}


@pytest.mark.parametrize("percent", [80, 90])
def test_bitmaps_never_refuse_linked_sets(percent):
    draw = np.random.default_rng(7)
    for size in (1, 3, 60, 65, 130, 900, 1030):
        for _ in range(40):
            own = np.unique(draw.integers(0, 2**64, size, np.uint64))
            copy = np.unique(np.concatenate([draw.permutation(own)[draw.integers(0, size // 6 + 1) :], draw.integers(0, 2**64, draw.integers(0, size // 6 + 1), np.uint64)]))
            overlap = len(np.intersect1d(own, copy))
            real = 100 * overlap >= percent * (len(own) + len(copy) - overlap)
            assert shingle_join.linked(own, copy, percent) == shingle_join.linked(copy, own, percent) == real
            bits = [shingle_join.bitmap(own), shingle_join.bitmap(copy)]
            pairs = shingle_join.pairs_in_unit(np.array([5, 3]), np.array([5, 3]), np.array([len(own), len(copy)]), bits, percent)
            assert not real or [p.tolist() for p in pairs] == [[3], [5]]


@pytest.mark.parametrize("percent", [80, 90])
def test_only_linked_sets_share_blocks(percent):
    draw = np.random.default_rng(6)
    for size in (5, 12, 60, 400, 9_000):
        sets = [np.unique(draw.integers(0, 2**64, size, np.uint64)) for _ in range(40)]
        keys = np.concatenate([np.unique(shingle_join.block_keys(s, percent)) for s in sets])
        assert len(np.unique(keys)) == len(keys)
        for own in sets:
            # As many replaced elements as the bound allows.
            changed = 0
            while 100 * (size - changed - 1) >= percent * (size + changed + 1):
                changed += 1
            copy = np.unique(np.concatenate([draw.permutation(own)[changed:], draw.integers(0, 2**64, changed, np.uint64)]))
            shared = np.intersect1d(shingle_join.block_keys(own, percent), shingle_join.block_keys(copy, percent))
            assert len(shared) or not changed


def test_near_copies_leave_the_pipeline(spark):
    draw = random.Random(8)
    first, second = ([f"w{draw.randrange(10**6)}" for _ in range(n)] for n in (200, 50))
    texts = [first, first + [f"more{k}" for k in range(30)], second, [*second[:25], "changed", *second[26:]], first[:100] + second]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 2, 4}


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = languages.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count() > 0


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "12 !?", "en"), (3, "", None), (4, "some words", "en")], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in languages.identify_languages(docs).collect()} == {1: "und", 2: "und", 3: "und", 4: "en"}
    assert languages.identify_languages(docs.limit(0)).count() == 0


def test_toxicity_of_held_out_documents(spark, data_root):
    docs = read_documents(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = toxicity.score_toxicity(docs, labels).join(labels, "doc_id").where("held_out").select("toxic", "predicted").collect()
    found = sum(r.toxic and r.predicted for r in rows)
    assert found >= 0.8 * sum(r.toxic for r in rows) and found >= 0.9 * sum(r.predicted for r in rows) > 0


def test_disguised_words_are_restored(spark, data_root):
    costs = toxicity.pair_costs(read_documents(spark, f"{data_root}/sf0.01").where("text is not null"))
    # Mild insults, spelled as if to pass a filter.
    for written, meant in (("m0r0n", "moron"), ("tr@sh", "trash"), ("cl.o.w.n", "clown"), ("stuuuupid", "stupid")):
        assert meant in toxicity.meant_words(written, costs)
    for written, meant in (("iddiot", "idiot"), ("stuupid", "stupid"), ("a$$", "ass"), ("a$$!", "ass"), ("m0r0n!!", "moron"), ("a s t u p i d man", "stupid"), ("an a s s i say", "ass")):
        assert meant in set().union(*(toxicity.meant_words(c, costs) for c in toxicity.chunks_of(written))), written
    assert "idiot" in toxicity.chunks_of("what an i d i o t he is")


def test_unlabelled_texts_teach_the_language_model(spark):
    # The words are made up for the test.
    docs = spark.createDataFrame([(0, "plain words"), (4, "rude words"), (2, "zq zq zq"), (6, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 0), (4, 1)], "doc_id long, toxic int")
    with_all, with_labelled = (toxicity.learn(rows, labels)[0] for rows in (docs, docs.where("doc_id in (0, 4)")))
    assert with_all["zq"] == 0.0 and "zq" not in with_labelled and with_all[" w"] > with_labelled[" w"]


@pytest.mark.parametrize("written", ["1d1ot", "i.d.i.o.t", "st00pid", "b@@d", "!!"])
def test_restored_words_are_the_cheapest_of_all_readings(written):
    # Costs are made up for the test.
    draw = random.Random(written)
    costs = {a + b: draw.uniform(0.1, 8) for a in " abdegilopst" for b in "abdegilopst"}

    def readings(k: int, text: str, cost: float):
        if k == len(written):
            yield cost, text.strip()
            return
        char, last = written[k], text[-1]
        letters = [(char, 0.0)] if char.isalpha() else [(x, toxicity.READ_AS) for x in toxicity.LOOKS_LIKE.get(char, "")]
        for letter, own in letters:
            yield from readings(k + 1, text + letter, cost + own + costs[last + letter])
        if not char.isalpha():
            yield from readings(k + 1, text, cost + (toxicity.DROP_LOOKALIKE if letters else toxicity.DROP_SIGN))
        elif k and written[k - 1] == char:
            yield from readings(k + 1, text, cost + toxicity.DROP_REPEAT)

    assert toxicity.restore(written, costs, len(written)) == {min(readings(0, " ", 0.0))[1]}


def test_toxicity_without_labels_is_zero(spark):
    docs = spark.createDataFrame([(1, "words"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.score_toxicity(docs, labels).collect()] == [0.0, 0.0]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_the_columns_of_documents(spark, data_root, name, stage):
    source = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    kept = stage(spark, docs, source)
    assert kept.columns == docs.columns
    assert 0.7 * docs.count() <= kept.count() <= docs.count()

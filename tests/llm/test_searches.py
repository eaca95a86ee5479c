"""Licence notices and ranked searches against plain versions of them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pawprint.llm import licences, plain_words, ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_word_runs_cover_long_texts(monkeypatch):
    monkeypatch.setattr(plain_words, "RUN_BYTES", 20)
    text = "Été İs 12_ab  " + "x" * 70 + " The END, of\tit. " * 9
    found: list[bytes] = []
    for first, repeated, run in plain_words.word_runs(text.encode(), 3):
        assert found[first : first + repeated] == run[:repeated]
        found += run[repeated:]
    assert [w.decode() for w in found] == words(text)


def test_licences_equal_the_plain_phrases(spark, monkeypatch):
    draw = random.Random(5)
    parts = ["under", "the", "MIT", "license", "apache", "License,", "version", "2", "2.0", "cc", "BY-NC", "by", "nc", "é", "\n", "Under the MIT License"]
    texts = [" ".join(draw.choice(parts) for _ in range(draw.randint(0, 40))) for _ in range(500)] + [None, "", "--", "cc by nc " * 3000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, places string")
    rows = {r.doc_id: r for r in licences.summarize_notices(licences.find_notices(docs)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        own = words(text)
        found = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]
        r = rows[k]
        assert (r.n_words, r.n_base) == (len(own), len(found))
        assert (r.first_word, r.last_word) == ((min(found)[0], max(found)[0]) if found else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score == 1 or not found)


def test_notices_are_found_with_small_changes_only(spark):
    notice = next(n for n in licences.NOTICES if n.label == "bsd")
    texts = {
        1: f"A file. {notice.text}: and more.",
        2: notice.text.replace("provided", "assuming"),
        3: notice.text.replace("source and binary", "binary and source"),  # a mandatory phrase is changed
        4: "You may use the source, with or without modification, in the following conditions.",
        5: "This work is licensed under the GNU General Public License, version 3.",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licences.summarize_notices(licences.find_notices(docs)).collect()}
    assert found == {1: "bsd", 2: "bsd", 3: "", 4: "", 5: "gpl-3"}
    assert licences.find_notices(docs.limit(0)).count() == 0


def plain_ranking(texts: dict[int, str | None], items: dict[int, str | None], best: int) -> list[tuple]:
    counts = {k: Counter(words(t)) for k, t in texts.items()}
    counts = {k: c for k, c in counts.items() if c}
    n, length = len(counts), sum(c.total() for c in counts.values())
    holders = Counter(w for c in counts.values() for w in c)
    found = []
    for item_id, text in items.items():
        scores = []
        for doc_id, c in counts.items():
            m = 25 + 75 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in words(text) if c[w])
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:best])]
    return found


def test_ranking_equals_the_plain_formula(spark, monkeypatch):
    draw = random.Random(6)
    vocabulary = [f"w{k}" for k in range(30)] + ["É", "été"]
    texts = {k: " ".join(draw.choice(vocabulary) for _ in range(draw.randint(0, 12))) for k in range(0, 600, 2)}
    texts |= {k: "w1 W1 same" for k in range(1, 99, 2)} | {601: None, 602: "... --", -3: "w2 " * 5000}
    items = {k: " ".join(draw.choice(vocabulary) for _ in range(draw.randint(1, 8))) for k in range(12)} | {20: None, 21: "nowhere", 22: "same same w1"}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame([*items.items(), (0, items[0]), (None, "w1")], "item_id int, text string")
    expected = plain_ranking(texts, items, 10)
    assert sorted(map(tuple, ranked_search.rank_documents(docs, asked).collect())) == expected
    monkeypatch.setattr(ranked_search, "WORDS_AT_ONCE", 10)
    assert sorted(map(tuple, ranked_search.rank_documents(docs, asked).collect())) == expected
    assert ranked_search.rank_documents(docs.limit(0), asked).count() == 0
    assert ranked_search.rank_documents(docs, asked.limit(0)).count() == 0

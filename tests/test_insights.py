"""Questions about adoptions and GIFs, answered again in plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pawprint.operators import linkage
from pawprint.operators.linkage import link_records
from pawprint.plans import gifs, insights, listings, reports
from pawprint.sources.tables import read_table


def test_wait_curve_equals_a_plain_estimate(spark, data_root):
    source = f"{data_root}/sf0.01"
    days = {(r.id, r.published_at): r.day for r in listings.parse_listing_times(spark, source).collect()}
    seen = defaultdict(list)
    for r in read_table(spark, source, "listing_records").select("species", "id", "status", "published_at", "fetched_at").collect():
        if r.species in ("Cat", "Dog"):
            seen[r.species, r.id].append((days[r.id, r.published_at], r.status == "adopted", r.fetched_at.date()))
    waits = defaultdict(list)
    for (species, _), rows in seen.items():
        if starts := [start for start, _, _ in rows if start]:
            adopted = [day for _, gone, day in rows if gone]
            end = min(adopted) if adopted else max(day for _, _, day in rows)
            waits[species].append((max(0, (end - min(starts)).days), bool(adopted)))
    expected = {}
    for species, own in waits.items():
        share = 1.0
        for n in sorted({wait for wait, gone in own if gone}):
            at_risk, adopted = sum(wait >= n for wait, _ in own), sum(x == (n, True) for x in own)
            share *= 1 - adopted / at_risk
            expected[species, n] = (at_risk, adopted, pytest.approx(share))
    assert {(r.species, r.wait_days): tuple(r)[2:] for r in insights.adoption_wait_curve(spark, source).collect()} == expected


def test_gif_lead_equals_plain_correlations(spark, data_root):
    source = f"{data_root}/sf0.01"
    report = reports.daily_report_full_span(spark, source).orderBy("date").collect()[:-1]
    rows = insights.gif_adoption_lead(spark, source).collect()
    assert len(rows) == 58
    for r in rows:
        posts, adoptions = ([x[f"{r.species.lower()}_{what}"] for x in report] for what in ("post", "adoption"))
        pairs = [(posts[d], adoptions[d + r.lag_days]) for d in range(107) if 0 <= d + r.lag_days < 107]
        varied = all(len(set(side)) > 1 for side in zip(*pairs))
        assert r.pairs == len(pairs)
        assert r.correlation == (pytest.approx(statistics.correlation(*zip(*pairs))) if varied else None)


def test_missed_gifs_equal_a_plain_comparison(spark, data_root):
    source = f"{data_root}/sf0.01"
    searched: dict[str, dt.datetime] = {}
    for r in gifs.gif_search_items(spark, source).collect():
        searched[r.gif_id] = min(r.fetched_at, searched.get(r.gif_id, r.fetched_at))
    pages = defaultdict(dict)
    trending = gifs.parse_pages(read_table(spark, source, "trending_feed_pages")).where("reason IS NULL")
    for page in trending.collect():
        for item in page["items"]:
            slug = item.slug or ""
            for species, fits in (("Cat", "cat" in slug), ("Dog", "dog" in slug and "dogg" not in slug)):
                if fits and item.gif_id:
                    pages[species, item.gif_id][page.page_id] = page.fetched_at
    expected = {}
    for key, own in pages.items():
        first, search = min(own.values()), searched.get(key[1])
        expected[key] = (len(own), first, search, "missed" if search is None else "later" if search > first else "found")
    assert {(r.species, r.gif_id): tuple(r)[2:] for r in insights.missed_pet_gifs(spark, source).collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_a_walk_through_the_records(spark, data_root, folder):
    source, by_key = f"{data_root}/{folder}", defaultdict(dict)

    def low(row):  # nulls come first
        return tuple((x is not None, x) if x is not None else (False, 0) for x in row)

    for r in listings.listing_conform(spark, source).collect():
        row = (r.search_id, r.page_no, r.position, r.age, r.gender, r.animal_id, r.city, r.date_published)
        at = by_key[r.species, r.id]
        at[r.fetched_at] = max(row, at.get(r.fetched_at, row), key=low)
    expected = set()
    for key, at in by_key.items():
        versions = []
        for time in sorted(at):
            if not versions or versions[-1][0] != at[time][3:]:
                versions.append((at[time][3:], time))
        ends = [time for _, time in versions[1:]] + [None]
        expected |= {(*key, k, *values, start, end) for k, ((values, start), end) in enumerate(zip(versions, ends), start=1)}
    rows = [tuple(r) for r in insights.listing_history(spark, source).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cities_equal_a_plain_count(spark, data_root, folder):
    source, last = f"{data_root}/{folder}", {}
    for r in read_table(spark, source, "listing_records").withColumn("city", F.col("contact.address.city")).collect():
        order = tuple((x is not None, x or "") if x is None or isinstance(x, str) else (True, x) for x in (r.fetched_at, r.search_id, r.page_no, r.position, r.status, r.city))
        if r.species in ("Cat", "Dog"):
            last[r.species, r.id] = max(order, last.get((r.species, r.id), order))

    def key(city):
        bare = "".join(c for c in unicodedata.normalize("NFD", (city or "").lower()) if not unicodedata.combining(c))
        return re.sub(" ?, ?[a-z]{2}$", "", " ".join(bare.split()))

    open_ = [(species, order[5][1] if order[5][0] else None) for (species, _), order in last.items() if order[4][1] == "adoptable"]
    spelled = defaultdict(Counter)
    for _, city in open_:
        spelled[key(city)][city] += 1
    name = {k: min(own, key=lambda c: (-own[c], c)) if k else None for k, own in spelled.items()}
    found = insights.adoptable_by_city(spark, source).collect()
    assert {(r.city, r.species): r.listings for r in found} == Counter((name[key(city)], species) for species, city in open_)


def test_changed_texts_of_one_animal_are_linked(spark):
    # Listings made up for the test; every third one comes back under another id with changed words.
    draw = random.Random(9)
    words = ["".join(draw.choice("aeioubdklmnrst") for _ in range(5)) for _ in range(90)]
    rows = []
    for k in range(600):
        text = [draw.choice(words) for _ in range(draw.randint(10, 30))]
        traits = (draw.choice(["Luna", "Milo", "Rex"]), draw.choice(["Male", "Female"]))
        rows.append((k, traits[0], " ".join(text), traits[1]))
        if k % 3 == 0:
            for place in draw.sample(range(len(text)), len(text) // 5):
                text[place] = draw.choice(words)
            rows.append((1000 + k, f" {traits[0].upper()}", "  ".join(text), traits[1]))
    rows += [(5000, "Luna", None, None), (5001, None, "", "Male"), (5002, "Luna", "two words", "Male")]
    found = link_records(spark.createDataFrame(rows, "id long, name string, text string, gender string"), "id", "name", "text", ["gender"], "animal")
    animal = {r.id: r.animal for r in found.collect()}
    assert len(animal) == len(rows) and all(animal[k] == k for k in (5000, 5001, 5002))
    right = sum(animal[k] == animal[1000 + k] for k in range(0, 600, 3))
    assert right >= 190 and sum(n * (n - 1) // 2 for n in Counter(animal.values()).values()) <= right + 10


@pytest.mark.parametrize("bits", [3, 16])
def test_texts_are_sent_once_per_stretch_and_all_pairs_compared(spark, monkeypatch, bits):
    # Listings made up for the test, from so few words that each has many partners.
    draw, sent = random.Random(4), []
    rows = [(k, draw.choice(["Luna", "Milo", None]), " ".join(draw.choices("abcde", k=draw.randint(2, 25))), draw.choice(["Male", "Female", None])) for k in range(300)]
    plain = linkage._sent
    monkeypatch.setattr(linkage, "STRETCH_BITS", bits)
    monkeypatch.setattr(linkage, "_sent", lambda known: sent.append(plain(known)) or sent[0])
    table = spark.createDataFrame(rows, "id long, name string, text string, gender string").coalesce(1)
    found = linkage.candidate_pairs(table, "id", "name", "text", ["gender"]).collect()

    blocks, facts = defaultdict(list), {}
    for k, name, text, gender in rows:
        words = text.split()
        if len(words) >= 3:
            facts[k] = (set(words), (name or "").lower(), gender)
            for run in {tuple(words[i : i + 3]) for i in range(len(words) - 2)}:
                blocks[run].append((facts[k][1], words[:3], k))
    near = {tuple(sorted((a[2], b[2]))) for own in map(sorted, blocks.values()) for d in (1, 2) for a, b in zip(own, own[d:])}
    expected = {}
    for a, b in near:
        (x, *one), (y, *other) = facts[a], facts[b]
        level = sum(len(x & y) / max(len(x), len(y)) >= bound for bound in linkage.TEXT_LEVELS)
        expected[a, b] = [level, *(-1 if None in (p, q) else int(p == q) for p, q in zip(one, other))]
    assert len(found) == len(expected) and {(r.one, r.other): r.pattern for r in found} == expected
    if bits == 16:
        assert sent[0].count() <= 2 * len(facts) < len(found) / 2

"""Hazard ratios against the partial likelihood written out listing by listing."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from pawprint.operators.hazards import hazard_ratios
from pawprint.plans import insights

LEVELS = {"age": ("Adult", "Baby", "Young"), "gender": ("Male", "Female")}
OTHERS = [("age", "Baby"), ("age", "Young"), ("gender", "Female")]
SCHEMA = "species string, wait_days int, ended boolean, age string, gender string"


def likelihood(rows, beta):
    def score(row):
        return sum(b for b, (_, level) in zip(beta, OTHERS) if level in row[3:])

    return sum(score(r) - math.log(sum(math.exp(score(o)) for o in rows if o[1] >= r[1])) for r in rows if r[2])


def test_ratios_maximise_the_plain_likelihood(spark):
    # The waits are made up for the test.
    draw = random.Random(5)
    cats = [("Cat", draw.randint(0, 12), draw.random() < 0.7, draw.choice(LEVELS["age"]), draw.choice(LEVELS["gender"])) for _ in range(90)]
    # Only female dogs are adopted, so no finite ratio fits them best.
    dogs = [("Dog", k, k % 2 == 0, LEVELS["age"][k % 3], "Female" if k % 2 == 0 else "Male") for k in range(20)]
    waits = spark.createDataFrame(cats + dogs, SCHEMA)
    found = {(r.species, r.attribute, r.level): r for r in hazard_ratios(waits, "species", ("Cat", "Dog", "Owl"), LEVELS).collect()}
    assert set(found) == {(s, *other) for s in ("Cat", "Dog", "Owl") for other in OTHERS}
    assert all(r.hazard_ratio is None and r.std_error is None for r in found.values() if r.species != "Cat")
    assert all(r.listings == r.ended == 0 for r in found.values() if r.species == "Owl")
    own = [found["Cat", *other] for other in OTHERS]
    for r in own:
        having = [row for row in cats if r.level in row[3:]]
        assert (r.listings, r.ended) == (len(having), sum(row[2] for row in having))
    beta, step = np.log([r.hazard_ratio for r in own]), 1e-3 * np.eye(3)
    slopes = [(likelihood(cats, beta + s) - likelihood(cats, beta - s)) / 2e-3 for s in step]
    assert slopes == pytest.approx([0, 0, 0], abs=1e-4)
    curvature = [
        [(likelihood(cats, beta + a + b) - likelihood(cats, beta + a - b) - likelihood(cats, beta - a + b) + likelihood(cats, beta - a - b)) / 4e-6 for b in step]
        for a in step
    ]
    errors = np.sqrt(np.diag(np.linalg.inv(-np.array(curvature))))
    assert [r.std_error for r in own] == pytest.approx(errors, rel=1e-3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_level_of_both_species_is_reported(spark, data_root, folder):
    rows = insights.adoption_factors(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == 14 and all(r.adopted <= r.listings for r in rows)
    assert folder == "odd" or all(r.hazard_ratio > 0 and r.std_error > 0 for r in rows)

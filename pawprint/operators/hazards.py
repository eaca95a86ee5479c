"""Proportional-hazards models (Cox) of waiting times, fitted on counts.

Listings with the same levels and the same wait count together, so a model needs one row for
each combination of levels and number of days, however many listings there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 40
SETTLED = 1e-9


def fit_hazards(at_risk: np.ndarray, ended: np.ndarray, traits: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients that maximise the partial likelihood (Breslow's method for ties), and their standard errors.

    ``at_risk`` and ``ended`` count waits for each day (rows) and combination of levels
    (columns); ``traits`` has a row for each combination. None if there is no single finite
    maximum: the information is singular then, or steps towards the maximum never get small.
    """
    days = ended.sum(axis=1) > 0
    at_risk, ended = at_risk[days].astype(float), ended[days].astype(float)
    n_ended = ended.sum(axis=1)

    def likelihood(beta: np.ndarray) -> float:
        score = traits @ beta
        top = score.max()
        return float((ended @ score).sum() - n_ended @ (np.log(at_risk @ np.exp(score - top)) + top))

    beta = np.zeros(traits.shape[1])
    value = likelihood(beta) if len(n_ended) else 0.0
    for _ in range(STEPS if len(n_ended) else 0):
        score = traits @ beta
        weights = at_risk * np.exp(score - score.max())
        weights /= weights.sum(axis=1, keepdims=True)
        means = weights @ traits
        slope = (ended @ traits - n_ended[:, None] * means).sum(axis=0)
        information = traits.T @ ((n_ended @ weights)[:, None] * traits) - means.T @ (n_ended[:, None] * means)
        if np.linalg.matrix_rank(information, hermitian=True) < len(beta):
            return None
        step = np.linalg.solve(information, slope)
        if np.abs(step).max() < SETTLED:
            return beta, np.sqrt(np.diag(np.linalg.inv(information)))
        # Near the maximum, rounding may make an equal likelihood look a little smaller.
        while (new := likelihood(beta + step)) < value - 1e-9 * abs(value):
            step = step / 2
        beta, value = beta + step, new
    return None


def hazard_ratios(waits: DataFrame, group: str, groups: Sequence[str], levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """How much sooner waits end with each level than with its attribute's baseline, one model per group.

    ``waits`` has ``group``, ``wait_days``, ``ended`` (boolean) and a column for each attribute in
    ``levels``, whose first level is the baseline. Returns a row for each of ``groups`` and each
    other level: its ``listings``, how many of those ``ended``, ``hazard_ratio`` and the
    ``std_error`` of that ratio's logarithm, both null where the model has no single solution.
    """
    attributes = list(levels)
    combinations = list(product(*levels.values()))
    names = [(a, level) for a in attributes for level in levels[a][1:]]
    traits = np.array([[c[attributes.index(a)] == level for a, level in names] for c in combinations], float)
    places = {c: k for k, c in enumerate(combinations)}

    def fit(counts: pd.DataFrame) -> pd.DataFrame:
        days, day = np.unique(counts["wait_days"], return_inverse=True)
        cell = [places[c] for c in counts[attributes].itertuples(index=False, name=None)]
        waiting, ended = np.zeros((2, len(days), len(combinations)), np.int64)
        np.add.at(waiting, (day, cell), counts["n"])
        np.add.at(ended, (day, cell), counts["n_ended"])
        found = fit_hazards(waiting[::-1].cumsum(axis=0)[::-1], ended, traits)
        return pd.DataFrame({
            group: counts[group].iloc[0],
            "attribute": [a for a, _ in names],
            "level": [level for _, level in names],
            "listings": waiting.sum(axis=0) @ traits.astype(np.int64),
            "ended": ended.sum(axis=0) @ traits.astype(np.int64),
            "hazard_ratio": np.exp(found[0]) if found else None,
            "std_error": found[1] if found else None,
        })

    counts = waits.groupBy(group, "wait_days", *attributes).agg(F.count("*").alias("n"), F.count_if("ended").alias("n_ended"))
    # A row without waits makes sure that every group is reported.
    nobody = waits.sparkSession.createDataFrame([(g, 0, *combinations[0], 0, 0) for g in groups], counts.schema)
    schema = f"{group} string, attribute string, level string, listings long, ended long, hazard_ratio double, std_error double"
    return counts.unionByName(nobody).groupBy(group).applyInPandas(fit, schema)

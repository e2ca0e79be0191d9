"""Adjusted odds of a fatal report are those of the stated penalised likelihood."""

from __future__ import annotations

import numpy as np
import pytest

from vigilflow.operators.models import adjusted_death_odds

SCHEMA = ("age int, has_diabetes boolean, has_hypertension boolean, has_kidney_disease boolean, "
          "black_box_warning boolean, outcome string")


def _rows(seed: int = 3, n: int = 3000) -> list[tuple]:
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        age = [None, 30, 55, 80][rng.integers(4)]
        diabetes, tension, kidney = (bool(x) for x in rng.random(3) < 0.3)
        chance = 1 / (1 + np.exp(2 - 1.2 * kidney - 0.7 * (age == 80)))
        rows.append((age, diabetes, tension, kidney or None, False, "death" if rng.random() < chance else "recovered"))
    return rows


def test_no_slope_is_left_at_the_fitted_odds(spark):
    rows = _rows()
    found = {r.factor: r for r in adjusted_death_odds(spark.createDataFrame(rows, SCHEMA)).collect()}
    x = np.array([[a is not None and 50 <= a < 65, a is not None and a >= 65, d, t, bool(k), w] for a, d, t, k, w, _ in rows], float)
    y = np.array([r[-1] == "death" for r in rows], float)
    beta = np.log([found[f].odds_ratio for f in ("age_50_64", "age_65_plus", "has_diabetes", "has_hypertension",
                                                 "has_kidney_disease", "black_box_warning")])
    low, high = -20.0, 20.0  # the intercept that balances deaths, by bisection
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (low, middle) if (1 / (1 + np.exp(-(middle + x @ beta)))).sum() > y.sum() else (middle, high)
    chance = 1 / (1 + np.exp(-(low + x @ beta)))
    assert np.abs(x.T @ (chance - y) + beta).max() < 1e-6
    assert found["black_box_warning"].odds_ratio == 1 and found["black_box_warning"].reports == 0
    assert found["has_kidney_disease"].deaths == int((x[:, 4] * y).sum())


@pytest.mark.parametrize("outcomes", [[], ["recovered"], ["death", "death"]])
def test_without_both_outcomes_there_are_no_odds(spark, outcomes):
    rows = [(70, True, False, False, True, outcome) for outcome in outcomes]
    found = adjusted_death_odds(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 6 and all(r.odds_ratio is None for r in found)

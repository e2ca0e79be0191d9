"""EBGM scores: the digamma series is accurate and scores shrink observed ratios toward the prior."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from vigilflow import queries
from vigilflow.operators.disproportionality import digamma


def _digamma_reference(x: float, h: float = 1e-5) -> float:
    return (math.lgamma(x + h) - math.lgamma(x - h)) / (2 * h)


def test_digamma_series(spark):
    xs = [0.05, 0.5, 1.0, 2.5, 7.0, 40.0, 1234.5]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(digamma(F.col("x"))).collect()]
    for x, g in zip(xs, got):
        assert abs(g - _digamma_reference(x)) < 1e-6 * max(1.0, abs(g)), x


def test_scores_shrink_toward_the_prior(spark, small_tables):
    rows = queries.ebgm_scores(spark, small_tables).collect()
    assert rows
    prior_mean = rows[0].prior_shape / rows[0].prior_rate
    for r in rows:
        observed = r.a / r.expected
        low, high = min(observed, prior_mean), max(observed, prior_mean)
        # The geometric mean sits a little below the posterior mean, which lies between the two.
        assert low * 0.5 - 1e-9 <= r.ebgm <= high + 1e-9
        assert 0 <= r.eb05 <= r.ebgm + 1e-9

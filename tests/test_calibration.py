"""Calibration steps and the sign test against plain definitions."""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from candlewick.operators import calibration
from candlewick.operators.calibration import calibration_steps, rising_steps
from candlewick.operators.version_match import uneven_split_chance


def plain_fit(rows: pd.DataFrame) -> np.ndarray:
    """The never-falling least-squares fit at each score, from all ranges around it."""
    n, pos = rows["n_rows"].to_numpy(), rows["positives"].to_numpy()
    share = lambda i, j: pos[i : j + 1].sum() / n[i : j + 1].sum()
    size = range(len(rows))
    return np.array([max(min(share(i, j) for j in range(at, len(rows))) for i in range(at + 1)) for at in size])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 4).flatmap(lambda n: st.tuples(st.just(n), st.integers(0, n))), min_size=1, max_size=25))
def test_steps_are_the_least_squares_fit(counts):
    rows = pd.DataFrame(counts, columns=["n_rows", "positives"]).assign(p_from=lambda d: d.index / 100, p_to=lambda d: d.index / 100)
    steps = rising_steps(rows.sample(frac=1, random_state=1))
    fit = plain_fit(rows)
    found = [(s.positives / s.n_rows) for s in steps.itertuples() for _ in range(round((s.p_to - s.p_from) * 100) + 1)]
    assert found == pytest.approx(fit)
    assert (np.diff(steps["positives"] / steps["n_rows"]) > 0).all() and steps["n_rows"].sum() == rows["n_rows"].sum()


def test_slices_of_the_score_range_meet_in_one_fit(spark):
    rng = np.random.default_rng(3)
    p = rng.random(3000).round(3)
    rows = pd.DataFrame({"name": "a", "p": p, "label": (rng.random(3000) < p**2).astype(int)})
    odd = pd.DataFrame({"name": ["a", "b", "b"], "p": [np.nan, np.inf, 0.4], "label": [1, 1, 0]})
    found = calibration_steps(spark.createDataFrame(pd.concat([rows, odd])), ["name"]).toPandas().sort_values(["name", "step"])
    counts = rows.groupby("p")["label"].agg(["size", "sum"]).reset_index()
    whole = rising_steps(pd.DataFrame({"p_from": counts["p"], "p_to": counts["p"], "n_rows": counts["size"], "positives": counts["sum"]}))
    assert found[found["name"] == "a"][list(whole.columns)].values.tolist() == whole.values.tolist()
    assert found[found["name"] == "b"][["p_from", "n_rows", "calibrated"]].values.tolist() == [[0.4, 1, 0]]


def test_calls_do_not_grow_with_the_scores(spark, monkeypatch):
    calls = spark.sparkContext.accumulator(0)

    def counted(rows):
        calls.add(1)
        return rising_steps(rows)

    monkeypatch.setattr(calibration, "rising_steps", counted)
    scored = spark.range(4000).selectExpr("'a' AS name", "id / 4000 AS p", "int(id % 3 = 0) AS label")
    assert calibration_steps(scored, ["name"]).agg(F.sum("n_rows")).first()[0] == 4000
    assert calls.value <= 100


@pytest.mark.parametrize("a,b", [(0, 0), (0, 1), (3, 3), (9, 2), (0, 12), (480, 531), (1200, 1201)])
def test_uneven_split_chance(a, b):
    n = a + b
    plain = sum(comb(n, k) for k in range(n + 1) if abs(2 * k - n) >= abs(a - b)) / 2**n
    assert uneven_split_chance(a, b) == pytest.approx(plain, rel=1e-9)

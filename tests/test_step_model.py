"""The step-detector training job on built rows with a known relation: the
held-out error shows whether the model learned it."""

from __future__ import annotations

import random

from strata.plans.step_model import train_step_detector


def test_step_detector_learns_a_known_relation(spark):
    rng = random.Random(9)
    rows = []
    for i in range(3000):
        x, y, z = rng.uniform(-2, 2), rng.uniform(-2, 2), rng.uniform(-2, 2)
        rows.append((f"u{i % 7}@x", i, x, y, z, int(round(40 * x - 25 * y + 10 * z + 150))))
    training = spark.createDataFrame(
        rows, "user STRING, timestamp BIGINT, x FLOAT, y FLOAT, z FLOAT, distanceFromObject INT"
    )
    _, report = train_step_detector(training)
    r = report.first()
    assert r.train_rows + r.test_rows == 3000 and 400 < r.test_rows < 800
    # Distances are rounded to whole units, so held-out error stays under one
    # unit while predicting the mean is off by tens.
    assert r.rmse < 1.0 < 20 < r.baseline_rmse
    assert r.r2 > 0.99

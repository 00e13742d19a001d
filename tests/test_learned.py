"""The learned anomaly model, evaluated on held-out made-up samples with known outliers."""

import random

from halyard.plans import learned


def _samples(spark, n, outliers, seed):
    # Made-up readings: three operating modes plus a few far-off samples marked as outliers.
    rnd = random.Random(seed)
    modes = [(20, 40, 30, 2, 1, 0.05, 30, 0.1), (70, 60, 55, 5, 3, 0.1, 45, 0.5), (45, 85, 80, 8, 2, 0.2, 38, 0.2)]
    rows = []
    for i in range(n):
        m = modes[i % 3]
        rows.append((f"s{i % 20}", i, *[max(0.0, rnd.gauss(v, max(0.02, v * 0.05))) for v in m], False))
    for j in range(outliers):
        m = modes[j % 3]
        bent = [float(v * 3 + 5) for v in m]
        rows.append((f"s{j % 20}", n + j, *bent, True))
    cols = ", ".join(f"{f} double" for f in learned.FEATURES)
    return spark.createDataFrame(rows, f"server_key string, t long, {cols}, truth boolean")


def test_held_out_outliers_are_found(spark):
    model = learned.train(_samples(spark, 3000, 0, seed=1), k=3)
    scored = learned.score(model, _samples(spark, 900, 30, seed=2)).collect()
    found = sum(1 for r in scored if r.truth and r.is_anomaly)
    false_alarms = sum(1 for r in scored if not r.truth and r.is_anomaly)
    assert found >= 27
    assert false_alarms <= 0.02 * 900

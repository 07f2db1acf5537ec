import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tabml.operators.promotions import live_switches, switch_effects
from tabml.plans.production import leavers_ahead


def test_switches_equal_a_replay_of_the_log(spark):
    rng = np.random.default_rng(7)
    start = dt.datetime(2026, 3, 1)
    stages = ["Production", "Production", "production", "Staging", None]
    log = {(name, str(version), start + dt.timedelta(hours=int(hour))): str(stage) if stage else None
           for name in ("a", "b") for version, hour, stage in zip(rng.integers(7, 13, 150), rng.integers(0, 100, 150), rng.choice(stages, 150))}
    changes = spark.createDataFrame([(*key, stage) for key, stage in log.items()], "name string, version string, changed_at timestamp, stage string")
    want = []
    for name in ("a", "b"):
        state, live = {}, None
        for moment in sorted({t for n, _, t in log if n == name}):
            state.update({int(v): s for (n, v, t), s in log.items() if n == name and t == moment})
            now = max((v for v, s in state.items() if s == "Production"), default=None)
            if live is not None and now is not None and now != live:
                want.append((name, moment, str(live), str(now)))
            live = now
    assert sorted(map(tuple, live_switches(changes).collect())) == sorted(want) and len(want) > 10


def test_effects_count_rows_that_fit_both_versions(spark):
    versions = spark.createDataFrame([("m", "1", [1.0, 0.0], 0.0), ("m", "2", [-1.0, 0.0], 0.0), ("m", "3", [1.0], 0.0), ("m", "4", None, None)],
                                     "name string, version string, coefficients array<double>, intercept double")
    t = [dt.datetime(2026, 3, d) for d in (1, 2, 3)]
    switches = spark.createDataFrame([("m", t[0], "1", "2"), ("m", t[1], "2", "3"), ("m", t[2], "3", "4")],
                                     "name string, switched_at timestamp, old_version string, new_version string")
    rows = [[2.0, 1.0], [-3.0, 0.0], [0.0, 0.0], [float("nan"), 1.0], [1.0], None, [1.0, None]]
    requests = spark.createDataFrame([("m", rows), (None, rows), ("M", rows), ("m", None), ("m", [])], "model_name string, features array<array<double>>")
    got = {r.switched_at: r for r in switch_effects(switches, versions, requests, default_model="m").collect()}
    assert (got[t[0]].n_rows, got[t[0]].n_to_churn, got[t[0]].n_from_churn) == (6, 2, 2)
    chance = [1 / (1 + np.exp(-x)) for x in (2.0, -3.0, 0.0)]
    assert abs(got[t[0]].mean_change - np.mean([1 - 2 * p for p in chance])) < 1e-12
    assert all((got[k].n_rows, got[k].mean_change) == (0, None) for k in t[1:])
    assert switch_effects(switches, versions, requests.where("false")).agg(F.sum("n_rows")).first()[0] == 0


def test_leavers_are_seen_seven_days_ahead(spark):
    day = dt.date(2026, 3, 1)
    left = {"stays": None, "leaves": 9, "vanishes": None}
    rows = [(c, day + dt.timedelta(days=k), "Yes" if left[c] is not None and k >= left[c] else "No", dt.datetime(2026, 4, 1), "f", k)
            for c in left for k in range(20) if not (c == "vanishes" and k > 3)]
    rows.append(("stays", day, "Yes", dt.datetime(2026, 3, 2), "f", 0))  # loaded earlier, so it does not stand for the day
    snaps = spark.createDataFrame(rows, "customerID string, extract_date date, Churn string, loaded_at timestamp, source_file string, x int")
    got = {(r.customerID, (r.extract_date - day).days): r.leaves for r in leavers_ahead(snaps).collect()}
    assert got == {(c, k): c == "leaves" and k >= 2 for c in left for k in range(13)
                   if not (c == "vanishes" and k > 3) and not (c == "leaves" and k >= 9)}

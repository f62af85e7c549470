"""Intervals of campaign returns against drawing single jobs, on revenues made up for the test."""

from __future__ import annotations

from decimal import Decimal

import numpy as np

from touchledger.plans.uncertainty import roas_confidence_intervals

SCHEMA = "campaign string, job_id long, jobs_revenue decimal(38,9), media_spend decimal(38,9)"


def test_bounds_equal_those_of_drawing_single_jobs(spark):
    rnd = np.random.default_rng(3)
    revenues = {
        "few large": np.round(np.exp(rnd.normal(5, 2, 60)), 2),
        "many": np.round(rnd.gamma(2, 300, 5000), 2),
        "equal": np.full(70, 250.0),
        "refunds": np.round(rnd.normal(20, 400, 300), 2),
    }
    rows = []
    for name, values in revenues.items():
        # Each job's revenue is split over two touches; one has none.
        rows += [(name, i, Decimal(str(v)), Decimal(0)) for i, v in enumerate(values)]
        rows += [(name, 0, None, None), (name, None, None, Decimal(0 if name == "equal" else 1000))]
    rows += [("small", i, Decimal(5), Decimal(1)) for i in range(49)] * 2 + [(None, i, Decimal(5), Decimal(1)) for i in range(90)]
    found = {r.campaign: r for r in roas_confidence_intervals(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == set(revenues)
    for name, values in revenues.items():
        r = found[name]
        assert (r.jobs, float(r.revenue)) == (len(values), round(float(values.sum()), 2))
        totals = np.concatenate([rnd.choice(values, (500, len(values))).sum(axis=1) for _ in range(40)])
        low, high = np.quantile(totals, [0.05, 0.95])
        allowed = 0.1 * (high - low) + 1e-6
        assert abs(r.revenue_low - low) <= allowed and abs(r.revenue_high - high) <= allowed
        if name == "equal":
            assert r.roas is None and r.roas_low is None and r.roas_high is None
        else:
            assert np.allclose([r.roas, r.roas_low, r.roas_high], np.array([float(r.revenue), r.revenue_low, r.revenue_high]) / 1000)

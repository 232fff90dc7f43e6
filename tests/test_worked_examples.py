"""Tests that compare job output on small synthetic datasets with hand-calculated results."""

import hashlib
from itertools import combinations, count
from math import expm1, log, nan, sqrt
from typing import NamedTuple

import pytest

from spendlab.columns import BENEFICIARIES, CLAIMS, LABEL, NUMERIC_FEATURES, PAID
from spendlab.concurrency import run_concurrently
from spendlab.jobs import JOBS
from tests.made_up import START, line, make_payment
from tests.support import assert_same_rows, write_tables


class Case(NamedTuple):
    tables: dict
    expected: list
    options: dict = {}


def make_payment_in_split(split, *args, **overrides):
    """Build a payment using the first provider ID that hashes it into the given split."""
    for provider in map(str, count()):
        row = make_payment(*args, provider=provider, **overrides)
        digest = hashlib.md5(f"42:split:{'|'.join(row[:4])}".encode()).hexdigest()
        if (int(digest[:8], 16) % 10_000 < 8000) == (split == "train"):
            return row


def extract(*rows):
    return {"payments": rows}


def make_prediction_log(*entries):
    """Build a prediction log from (run ID, code, label, prediction) tuples."""
    rows = [
        (prediction_id, run_id, START, "P", code, "2024-01", expm1(label), prediction)
        for prediction_id, (run_id, code, label, prediction) in enumerate(entries)
    ]
    return {"predictions": rows}


# [1, 1, 1, 1, 1, 7] has mean 2 and sample variance 6, so 7 is just above mean + 2 * stddev.
THRESHOLD = 2 + 2 * sqrt(6)
PEARSON = {
    ("year", "month"): -1.0,
    ("year", BENEFICIARIES): 0.5,
    ("month", BENEFICIARIES): -0.5,
}

CASES = {
    "monthly_data_quality": Case(
        extract(
            *[make_payment()] * 3,
            make_payment(provider=" ", code=None),
            make_payment(people=None, claims=0),
            make_payment(paid=nan),
            make_payment(paid=-5.0),
            make_payment("bad"),
        ),
        [(2024, 1, 7, 1, 1, 1, 1, 1, 1, 5, 2), (None, None, 1, 0, 0, 0, 0, 0, 0, 0, 0)],
    ),
    "numeric_profile": Case(
        extract(
            make_payment("2020-01", 10.0, people=1, claims=2),
            make_payment("2022-03", 30.0, people=3, claims=2),
            make_payment("2024-05", nan, people=5, claims=None),
        ),
        [
            ("year", 3, 0, 2022.0, 2.0, 2020.0, 2024.0),
            ("month", 3, 0, 3.0, 2.0, 1.0, 5.0),
            (BENEFICIARIES, 3, 0, 3.0, 2.0, 1.0, 5.0),
            (CLAIMS, 2, 1, 2.0, 0.0, 2.0, 2.0),
            ("paid_per_claim", 3, 0, 20 / 3, sqrt(175 / 3), 0.0, 15.0),
            ("paid_per_beneficiary", 2, 1, 10.0, 0.0, 10.0, 10.0),
            (PAID, 2, 1, 20.0, sqrt(200), 10.0, 30.0),
            (LABEL, 2, 1, log(11 * 31) / 2, log(31 / 11) / sqrt(2), log(11), log(31)),
        ],
    ),
    "feature_correlations": Case(
        extract(
            make_payment("2020-03", 0.0, people=1),
            make_payment("2021-02", 0.0, people=3),
            make_payment("2022-01", 0.0, people=2),
            make_payment("2030-12", None),
        ),
        [
            (*pair, 3, PEARSON.get(pair))
            for pair in combinations([*NUMERIC_FEATURES, LABEL], 2)
        ],
    ),
    "provider_volume_anomalies": Case(
        extract(
            *(
                make_payment(f"2024-0{month}", provider="A")
                for month in [1, 2, 3, 4, 5, *[6] * 7]
            ),
            make_payment(provider="B"),
            make_payment(provider=None),
        ),
        [
            *(("A", 2024, month, 1, THRESHOLD, 0) for month in (1, 2, 3, 4, 5)),
            ("A", 2024, 6, 7, THRESHOLD, 1),
            ("B", 2024, 1, 1, None, 0),
        ],
    ),
    "top_codes_by_year": Case(
        extract(
            *(make_payment(paid=30.0, code=code) for code in ("A", "A", "B", None)),
            make_payment(paid=-20.0, code="C"),
            make_payment("2023-01", -5.0, code="A"),
        ),
        [
            (2024, 1, "A", 2, 60.0, 0.6),
            (2024, 2, None, 1, 30.0, 0.3),
            (2023, 1, "A", 1, -5.0, None),
        ],
        {"k": 2},
    ),
    "code_seasonal_cycle": Case(
        extract(
            make_payment("2023-01", 10.0),
            make_payment("2024-01", 30.0),
            make_payment("2024-02", 80.0),
            make_payment("2024-13", 999.0),
        ),
        [
            ("AA100", 1, 2, 20.0, log(11 * 31) / 2, 0.5),
            ("AA100", 2, 1, 80.0, log(81), 2.0),
        ],
    ),
    "unit_price_outliers": Case(
        extract(
            *[make_payment(paid=4.0)] * 5,
            make_payment(paid=28.0),
            make_payment(claims=0),
            make_payment(code="B"),
        ),
        [(*make_payment(paid=28.0), 7.0, THRESHOLD)],
    ),
    "code_regressions": Case(
        extract(
            *(
                make_payment(paid=3.0 * claims**2 - 1, claims=claims)
                for claims in (1, 2, 4)
            ),
            *(make_payment(paid=paid, code="equal claims") for paid in (1.0, 2.0, 3.0)),
            *(make_payment(claims=claims, code="too few") for claims in (1, 2)),
        ),
        [("AA100", 3, 2.0, log(3), 1.0)],
        {"min_records": 3},
    ),
    "run_scorecard": Case(
        make_prediction_log(
            (1, "A", 1, 2.0), (1, "A", 3, 3.0), (1, "A", 3, nan), (3, "A", 0, 2.0)
        )
        | {"runs": [(1, "tree", START, 9.5, "first"), (2, None, None, None, None)]},
        [
            (1, "tree", 9.5, "first", 2, 1, sqrt(0.5), 0.5),
            (2, None, None, None, 0, 0, None, None),
            (3, None, None, None, 1, 0, 2.0, None),
        ],
    ),
    "residual_histogram": Case(
        make_prediction_log(
            *((1, "A", 0, prediction) for prediction in (0.0, -0.2, -0.25, 0.1, -50.0))
        ),
        [(1, 0, 2, 0.4), (1, 1, 1, 0.2), (1, -1, 1, 0.2), (1, 39, 1, 0.2)],
    ),
    "residual_outliers": Case(
        make_prediction_log(
            *[(1, "A", 0, -1.0)] * 5, (1, "B", 0, -7.0), (2, "A", 0, -99.0)
        ),
        [(5, 1, "P", "B", "2024-01", 0.0, 7.0, THRESHOLD)],
    ),
    "worst_codes_by_run": Case(
        make_prediction_log(
            (1, "A", 0, -3.0), (1, "A", 0, 4.0), (1, "B", 0, -6.0), (1, "C", 0, 1.0)
        ),
        [(1, 1, "B", 1, 36.0, 6.0, 6.0), (1, 2, "A", 2, 25.0, sqrt(12.5), -0.5)],
        {"k": 2},
    ),
    # With additive smoothing of 0.5 per bin, the bin proportions 7/8 and 1/8 are swapped.
    "delivery_drift": Case(
        extract(*[make_payment()] * 3)
        | {"deliveries": [line(n, 0, make_payment(paid=400.0)) for n in (1, 2, 3, 3)]},
        [
            *((name, 3, 3, 0.0) for name in (BENEFICIARIES, CLAIMS)),
            *(
                (n, 3, 3, 1.5 * log(7))
                for n in ("paid_per_claim", "paid_per_beneficiary", PAID)
            ),
        ],
    ),
    "delivery_restatements": Case(
        {
            "payments": [
                make_payment(),
                make_payment(),
                make_payment(paid=50.0, code="B"),
            ],
            "deliveries": [
                line(2, 0, make_payment(paid=70.0)),
                line(1, 1, make_payment(paid=80.0)),
                line(3, 0, make_payment("2024-02", 5.0)),
            ],
        },
        [(2024, 1, 1, 2, 250.0, 130.0), (2024, 2, 1, 0, 0.0, 5.0)],
    ),
    # The mean training label is 4 overall and 2 for code A. Code C has no training rows.
    "mean_baselines": Case(
        extract(
            *(
                make_payment_in_split("train", paid=expm1(n), code=code)
                for n, code in ((1, "A"), (3, "A"), (8, "B"))
            ),
            *(
                make_payment_in_split("test", paid=expm1(n), code=code)
                for n, code in ((2, "A"), (6, "C"))
            ),
        ),
        [("overall_mean", 3, 2, 2.0, 0.0), ("code_mean", 3, 2, sqrt(2), 0.5)],
    ),
    "holdout_seasonal_cycle": Case(
        extract(
            make_payment_in_split("test", "2023-01", 10.0),
            make_payment_in_split("test", "2024-01", 30.0),
            make_payment_in_split("test", "2024-02", claims=None),
            make_payment_in_split("train", "2024-01", 999.0),
        ),
        [(1, 20.0, log(11 * 31) / 2, 2)],
    ),
    # The average cost per claim is 10 for code A and 4 for code B.
    "provider_expected_spend": Case(
        extract(
            make_payment(paid=30.0, provider="P", code="A", claims=1),
            make_payment(paid=8.0, provider="P", code="B", claims=2),
            make_payment(paid=10.0, provider="Q", code="A", claims=3),
            make_payment(paid=0.0, provider="", code="free"),
            make_payment(paid=999.0, provider=None, code="A"),
        ),
        [
            ("P", 2024, 2, 3, 38.0, 18.0, 38 / 18),
            ("Q", 2024, 1, 3, 10.0, 30.0, 1 / 3),
            ("", 2024, 1, 4, 0.0, 0.0, None),
        ],
    ),
    # Claim volume doubles, but all growth is in the cheaper code, whose unit price rises by 1.
    "spend_growth_drivers": Case(
        extract(
            make_payment("2023", 100.0, code="A", claims=10),
            make_payment("2023", 300.0, code=None, claims=10),
            make_payment("2023", 7.0, code="dropped"),
            make_payment("2024", 330.0, code="A", claims=30),
            make_payment("2024", 300.0, code=None, claims=10),
            make_payment("2024", 5.0, code="new"),
            make_payment("2026", 1.0, code="A"),
        ),
        [(2024, 407.0, 635.0, 400.0, -200.0, 30.0, 5.0, -7.0)],
    ),
    # The December spike does not leak into earlier forecasts and is capped at 20 for January's.
    "monthly_spend_forecast": Case(
        extract(
            *(
                make_payment(f"2024-{month}", 10.0)
                for month in ("07", "08", "08", "10", "11")
            ),
            make_payment("2024-12", 100.0),
            make_payment("1900-01"),
        ),
        [
            ("AA100", 2024, 8, 1, 20.0, 10.0),
            ("AA100", 2024, 9, 1, 0.0, 15.0),
            ("AA100", 2024, 10, 1, 10.0, 10.0),
            ("AA100", 2024, 11, 1, 10.0, 10.0),
            ("AA100", 2024, 12, 1, 100.0, 10.0),
            ("AA100", 2025, 1, 1, None, 70 / 6),
        ],
        {"horizons": 1},
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked")

    def run_job(name):
        data_dir = write_tables(base_dir / name, **CASES[name].tables)
        return JOBS[name](spark, data_dir, **CASES[name].options).collect()

    return run_concurrently(spark, list(CASES), run_job)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name], CASES[name].expected)

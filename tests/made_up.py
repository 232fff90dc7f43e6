"""Small synthetic input tables with deliberately malformed strings and numeric values.

A third of each table duplicates one row, so every key is skewed toward one value.
"""

import math
import random
from datetime import UTC, datetime, timedelta

START = datetime(2025, 3, 30, tzinfo=UTC)

_PROVIDERS = ["1000000001", "1000000002", "1000000003", "1000000004"]
_EDGE_CASE_PROVIDERS = [None, "", "  ", "0000000007", "1000000001 ", "x|y"]
_CODES = ["AA100", "BB200", "CC300", "DD400"]
# The last two sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_CODES = [None, "", "aa100", " AA100", 'A, "b" \\ é\r\nc', "Ａ", "\U0001f600"]
_MONTHS = [f"{year}-{month:02d}" for year in range(2021, 2026) for month in (1, 2, 12)]
_EDGE_CASE_MONTHS = [
    *(None, "", "UNKNOWN", "2022", "2021-3", "2021/13/05", "2021-02-01", "03/2021"),
    *(" 2020-06", "1900-01", "-021--1", "+202-+1", "20e1-1.", "2021-0x", "year-03"),
]
_EDGE_CASE_COUNTS = [None, 0, -3]
_EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    0.0,
    -250.5,
    -9e6,
    500.0,
]


def make_payment(
    month="2024-01", paid=100.0, provider="1000000001", code="AA100", people=2, claims=4
):
    """Build a payment row from valid defaults and any overrides."""
    return (provider, "2000000001", code, month, people, claims, paid)


def line(line_id, offset_hours, row):
    """Build a delivery row timestamped `offset_hours` after `START`."""
    return (line_id, START + timedelta(hours=offset_hours), *row)


def tables():
    """Generate the rows of all four input tables, keyed by table name."""
    rng = random.Random(7)
    payments = [_random_payment(rng) for _ in range(600)]
    payments += rng.sample(payments, 40) + [make_payment()] * 320 + [(None,) * 7] * 2

    keys = [row[:4] for row in rng.sample(payments, 40)] + [(None,) * 4]
    corrections = [key + _random_payment(rng)[4:] for key in keys * 2]
    rows = corrections + [_random_payment(rng) for _ in range(120)]
    deliveries = [line(n, 7 * rng.randrange(12), row) for n, row in enumerate(rows)]
    deliveries += (
        rng.sample(deliveries, 15) + [line(-1, 5, make_payment("2025-02"))] * 110
    )

    entries = [_random_log_entry(rng) for _ in range(500)]
    entries += [(1, START, "1000000001", "AA100", "2024-01", 100.0, 4.5)] * 250
    entries += [(5, START, None, None, None, 0.0, 0.25 * n) for n in range(4)]
    entries += [(6, START, "", "", "", 10.0, 2.0), (7, START, "", "", "", 10.0, None)]

    for table in (payments, deliveries, entries):
        rng.shuffle(table)
    return {
        "payments": payments,
        "deliveries": deliveries,
        "predictions": [(n, *entry) for n, entry in enumerate(entries)],
        "runs": [
            (1, "linear", START, 12.5, 'commas, "quotes"\nand a line break'),
            (2, " Tree", None, None, ""),
            (5, None, START, math.nan, " 再学習 "),
            (9, "forest", START, 3.0, None),
        ],
    }


def _maybe_edge_case(rng, value, edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.15 else value


def _random_payment(rng):
    code = rng.choice(_CODES)
    claims = rng.randint(5, 90)
    paid = round(claims * 3.0 ** _CODES.index(code) * rng.lognormvariate(2, 0.5), 2)
    return (
        _maybe_edge_case(rng, rng.choice(_PROVIDERS), _EDGE_CASE_PROVIDERS),
        _maybe_edge_case(rng, rng.choice(_PROVIDERS), _EDGE_CASE_PROVIDERS),
        _maybe_edge_case(rng, code, _EDGE_CASE_CODES),
        _maybe_edge_case(rng, rng.choice(_MONTHS), _EDGE_CASE_MONTHS),
        _maybe_edge_case(rng, rng.randint(1, claims), _EDGE_CASE_COUNTS),
        _maybe_edge_case(rng, claims, _EDGE_CASE_COUNTS),
        _maybe_edge_case(rng, paid, _EDGE_CASE_AMOUNTS),
    )


def _random_log_entry(rng):
    provider, _, code, month, _, _, paid = _random_payment(rng)
    run_id = rng.choice([1, 2, 3, None])
    value = float(rng.randint(5, 8)) if run_id == 2 else rng.gauss(7, 1.5)
    prediction = _maybe_edge_case(
        rng, value, [None, math.nan, math.inf, 40.0, -30.0, 0.0, -0.0]
    )
    scored_at = START + timedelta(hours=rng.randrange(72))
    return (run_id, scored_at, provider, code, month, paid, prediction)

"""Tests that PII pseudonyms are valid, format-preserving, deterministic and reversible by key.

All numbers, addresses, keys and secrets are synthetic test data.
"""

import ipaddress
import re
import time
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from spendlab.llm.feistel import Feistel, FormatCipher
from spendlab.llm.pii import pseudonymize, recode_text
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, get_physical_plan

KEY = b"test key"
PII_VALUES = [
    ("card", "4111111111111111"),
    ("card", "4111 1111 1111 1111"),
    ("card", "3782-822463-10005"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("iban", "MT84MALT011000012345MTLCAST001S"),
    ("ssn", "078-05-1120"),
    ("date", "2024-02-29"),
    ("date", "29.02.2024"),
    ("date", "02/29/2024"),
    ("date", "2024/02/29"),
    ("date", "31/12/2024"),
    ("ipv4", "192.0.2.45"),
    ("ipv6", "2001:db8::8a2e:370:7334"),
    ("ipv6", "2001:0DB8:85A3:0000:0000:8A2E:0370:7334"),
    ("phone", "+1 (202) 555-0147"),
    ("phone", "202-555-0147"),
    ("phone", "+44 20 7946 0958"),
    ("email", "Zoé.doe+77@mail3.example.com"),
]
NON_PII_VALUES = [
    *(
        "4111111111111112",
        "41111111111111111111111",
        "0.4111111111111111",
        "x4111111111111111",
    ),
    *(
        "DE88 3704 0044 0532 0130 00",
        "666-05-1120",
        "2023-02-29",
        "1066-10-14",
        "31/13/2024",
    ),
    *(
        "192.0.2.256",
        "1.2.3.4.5",
        "01.2.3.4",
        "version 4.0.",
        "+1 234",
        "user@localhost",
    ),
    *("token = short", "2024:10:15", " ".join(map(str, range(1950, 2050)))),
]


def pseudonym(value, key=KEY):
    return recode_text(value, FormatCipher(key))[0]


def extract_digits(value):
    return re.sub(r"\D", "", value)


def shape(text):
    return [(char.isdigit(), char.isupper(), char.isalnum() or char) for char in text]


@pytest.mark.parametrize("size", [2, 3, 10, 257, 1000])
def test_feistel_is_a_permutation_and_advance_has_no_fixed_points(size):
    feistel = Feistel(KEY, "test", size)
    numbers = list(range(size))
    assert sorted(map(feistel.encrypt, numbers)) == numbers
    assert [feistel.decrypt(feistel.encrypt(number)) for number in numbers] == numbers
    assert all(feistel.advance(number, 1) != number for number in numbers)


@pytest.mark.parametrize(("kind", "value"), PII_VALUES)
@pytest.mark.parametrize("sentence", ["{}", "é😀 ({}).\nnext line", "a\nb: {}$$$ c"])
def test_pseudonymization_is_format_preserving_and_reversible(kind, value, sentence):
    text = sentence.format(value)
    start = sentence.index("{")
    pseudonymized, spans = recode_text(text, FormatCipher(KEY))
    assert spans == [(kind, start, start + len(value))]
    assert pseudonymized == sentence.format(pseudonym(value))
    assert shape(pseudonymized) == shape(text)
    assert len({value, pseudonym(value), pseudonym(value, b"another key")}) == 3
    assert recode_text(pseudonymized, FormatCipher(KEY, -1)) == (text, spans)


@pytest.mark.parametrize("text", [*NON_PII_VALUES, *EDGE_CASE_TEXTS, prose(1)])
def test_invalid_numbers_and_non_pii_text_are_unchanged(text):
    assert recode_text(text, FormatCipher(KEY)) == (text, [])


@pytest.mark.parametrize(
    ("sentence", "value"),
    [
        ("order 2024 {}", "4111 1111 1111 1111"),
        ("pin 7312 {} 0928", "4111 1111 1111 1111"),
        ("{} 100 EUR", "BE68 5390 0754 7034"),
        ("{} 2500", "ES9121000418450200051332"),
    ],
)
def test_detects_pii_adjacent_to_other_numbers(sentence, value):
    assert pseudonym(value) != value
    assert pseudonym(sentence.format(value)) == sentence.format(pseudonym(value))


@pytest.mark.parametrize("value", ["2221000000000009", "13/01/1999"])
def test_pseudonyms_remain_detectable_and_reversible_across_keys(value):
    for key in (bytes([number]) for number in range(100)):
        pseudonymized = pseudonym(value, key)
        assert (
            pseudonymized
            != value
            == recode_text(pseudonymized, FormatCipher(key, -1))[0]
        )


def test_secret_assignment_preserves_variable_name_and_hex_format():
    line = 'my_api_key = "00ff11ee22dd33cc44bb55aa"'
    assert re.fullmatch('my_api_key = "[0-9a-f]{24}"', pseudonym(line))
    assert pseudonym(line) != line


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonym("4111111111111111") == extract_digits(
        pseudonym("4111 1111 1111 1111")
    )
    assert extract_digits(pseudonym("+1 (202) 555-0147")) == "1" + extract_digits(
        pseudonym("202-555-0147")
    )
    day = datetime.strptime(pseudonym("29.02.2024"), "%d.%m.%Y")
    assert pseudonym("2024-02-29T10:00") == f"{day:%Y-%m-%d}T10:00"


@given(
    st.dates(date(1900, 1, 1), date(2099, 12, 31)),
    st.ip_addresses(v=4),
    st.binary(min_size=1),
)
@settings(deadline=None)
def test_pseudonyms_pass_independent_validation(day, address, key):
    assert date.fromisoformat(pseudonym(day.isoformat(), key)) != day
    assert ipaddress.ip_address(pseudonym(str(address), key)) != address
    card = pseudonym("4111111111111111", key)
    luhn_digits = "".join(str(int(digit) * (2 - i % 2)) for i, digit in enumerate(card))
    assert sum(map(int, luhn_digits)) % 10 == 0
    iban = extract_digits(pseudonym("DE89370400440532013000", key))
    assert int(f"{iban[2:]}1314{iban[:2]}") % 97 == 1


@pytest.mark.parametrize("unit", ["a", "1", "a.", "1 ", "a@", "token-", "+1"])
def test_adversarial_texts_take_linear_time(unit):
    start = time.process_time()
    pseudonym(unit * 100_000 + "@")
    assert time.process_time() - start < 5


@pytest.mark.parametrize("unit", ["4112 ", "DE88 ", "2001:"])
def test_repeated_invalid_values_take_linear_time(unit):
    start = time.process_time()
    pseudonym(unit * 20_000)
    assert time.process_time() - start < 5


def test_dataframe_round_trip_preserves_rows_and_columns(spark):
    pii_text = "; ".join(value for _, value in PII_VALUES)
    long_text = f"{prose('long', 50_000)} {pii_text}"
    docs = documents(
        spark,
        [(1, pii_text), (1, pii_text), (None, long_text), *enumerate(EDGE_CASE_TEXTS)],
    )
    pseudonymized_df = pseudonymize(docs.withColumn("pii_spans", lit(0)), KEY)
    changed_rows = [row for row in pseudonymized_df.collect() if row.pii_spans]
    assert [row.text[-len(pii_text) :] for row in changed_rows] == [
        pseudonym(pii_text)
    ] * 3
    assert {len(row.pii_spans) for row in changed_rows} == {len(PII_VALUES)}

    restored_df = pseudonymize(
        pseudonymized_df.drop("pii_spans"), KEY, reveal=True, with_spans=False
    )
    assert_same_rows(restored_df.collect(), docs.collect())
    assert pseudonymize(documents(spark, []), KEY).collect() == []


def test_plan_has_one_python_udf_and_no_shuffle(spark):
    plan = get_physical_plan(
        pseudonymize(spark.range(3).selectExpr("string(id) AS text"), KEY)
    )
    assert (plan.count("recode("), plan.count("Exchange")) == (1, 0)

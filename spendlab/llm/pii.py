"""Pseudonymize PII with keyed, format-preserving encryption.

Only valid values are replaced, and their pseudonyms are also valid: card numbers pass the Luhn
check and dates are real calendar dates. For a given key, the mapping is deterministic and
one-to-one across documents and runs, with no lookup table to shuffle or secure.
"""

import re
from collections.abc import Iterator
from contextlib import suppress
from datetime import date, datetime
from ipaddress import IPv6Address
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from spendlab.llm.batches import bounded_slices
from spendlab.llm.feistel import FormatCipher

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})

# Country codes by IBAN length. The length determines where an IBAN ends and trailing text begins.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
}
_KNOWN_IBAN_PATTERN = "|".join(
    rf"(?:{countries})\d\d(?:\ ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# One named group per PII type. Numbers embedded in a word or a dotted number are not matched.
_CANDIDATE_PATTERN = re.compile(
    r"""(?<!\w)(?:
        (?<![.%+-])(?P<email>[\w.%+-]{1,254}+@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})
      | (?=[\w-]{5,64}+["']?\ ?[=:])(?i:[\w-]*?(?:token|secret|password|api[_-]?key))
        ["']?\ ?[=:]\ ?["']?(?P<secret>[A-Za-z0-9_+/-]{16,1024}+)
      | (?=[A-Z0-9+(])(?<![0-9]\.)(?a:
            (?=[A-Z]{2}\d\d)(?P<iban>KNOWN_IBAN
              | \w{4}(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?(?<=\d))
          | (?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})
          | (?P<ssn>\d{3}-\d\d-\d{4})
          | (?P<date>\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})
          | (?P<ipv4>\d{1,3}(?:\.\d{1,3}){3})
          | (?P<ipv6>[23](?i:[0-9a-f]{3}(?:::?[0-9a-f]{1,4}){1,7})(?:::)?)
          | (?P<phone>(?:\+1[ .-]?)?(?:\(\d{3}\)\ ?|\d{3}[.-])\d{3}[.-]\d{4}
              | \+\d{1,3}(?:[ -]?\(\d{1,4}\))?(?:[ -]?\d){6,12})
        )(?!(?!T\d)\w|\.[0-9])
    )""".replace("KNOWN_IBAN", _KNOWN_IBAN_PATTERN),
    re.VERBOSE,
)
# Values never span lines and always contain one of these characters, so other lines are skipped.
_PREFILTER_PATTERN = re.compile(r"[0-9@=:]")

_LETTERS_AND_DIGITS = (
    digits,
    ascii_lowercase,
    ascii_uppercase,
    "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "ẞÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
)
_HEX_AND_OTHERS = (digits, "abcdef", "ABCDEF", ascii_lowercase[6:], ascii_uppercase[6:])
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for US Social Security numbers.
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Formats are tried in order, and the first one that parses is used.
_DATE_FORMATS = ("%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y")
# These prefixes indicate years and timestamps rather than payment cards.
_NON_CARD_PREFIXES = ("0", "1", "20")


def pseudonymize(
    docs: DataFrame, key: bytes, reveal: bool = False, with_spans: bool = True
) -> DataFrame:
    """Pseudonymize the PII in ``text``, optionally recording its positions in ``pii_spans``.

    Detects card numbers, IBANs, US Social Security numbers, dates from 1900 to 2099 (as
    2024-03-31, 2024/03/31, 31.03.2024, 03/31/2024 or 31/03/2024), IPv4 and global IPv6 addresses,
    phone numbers, email addresses and secrets in assignments. Letters outside Latin-1 are left
    unchanged. Each span has ``kind``, ``start`` and ``end``, with offsets in code points. Text
    length is preserved.

    With ``reveal``, the same key restores the original values. When valid matches overlap, the
    leftmost takes precedence, so a pseudonym is decoded incorrectly if it happens to form another
    valid value with the preceding digits.

    Null and empty texts are returned unchanged, with no spans. Long texts are scanned in full. All
    rows and other columns are preserved, except that ``with_spans`` overwrites an existing
    ``pii_spans``. Empty input returns no rows. No shuffle is required.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    cipher = FormatCipher(key, -1 if reveal else 1)

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def recode_batch(texts: pa.Array) -> pa.Array:
        chunks = (texts[row_slice].to_pylist() for row_slice in bounded_slices(texts))
        results = [
            pa.array([recode_text(t, cipher) for t in chunk], _RESULT_TYPE)
            for chunk in chunks
        ]
        return pa.chunked_array(results, _RESULT_TYPE).combine_chunks()

    result = recode_batch("text")
    span_columns = {"pii_spans": result["spans"]} if with_spans else {}
    return docs.withColumns({"text": result["text"], **span_columns})


def recode_text(
    text: str | None, cipher: FormatCipher
) -> tuple[str | None, list[tuple]]:
    """Return the text with valid PII values recoded, and their ``(kind, start, end)`` spans."""
    if not text:
        return text, []
    segments, spans, prev_end = [], [], 0
    for kind, start, end, recoded in _iter_recoded_values(text, cipher):
        segments += [text[prev_end:start], recoded]
        spans.append((kind, start, end))
        prev_end = end
    return "".join([*segments, text[prev_end:]]), spans


def _iter_recoded_values(
    text: str, cipher: FormatCipher
) -> Iterator[tuple[str, int, int, str]]:
    line_end = 0
    while prefilter_match := _PREFILTER_PATTERN.search(text, line_end):
        search_start = max(
            line_end, text.rfind("\n", line_end, prefilter_match.start())
        )
        line_end = text.find("\n", prefilter_match.start()) + 1 or len(text)
        while match := _CANDIDATE_PATTERN.search(text, search_start, line_end):
            kind = match.lastgroup
            if recoded := _RECODERS[kind](match[kind], cipher):
                yield kind, *match.span(kind), recoded
            # A valid value may start inside an invalid match, e.g. a card number after a year.
            search_start = match.end() if recoded else match.start() + 1


def _recode_email(value: str, cipher: FormatCipher) -> str:
    address, _, tld = value.rpartition(".")
    return f"{cipher.recode_text('email', address, _LETTERS_AND_DIGITS)}.{tld}"


def _recode_secret(value: str, cipher: FormatCipher) -> str:
    return cipher.recode_text("secret", value, _HEX_AND_OTHERS)


def _recode_iban(value: str, cipher: FormatCipher) -> str | None:
    def with_check_digits(account: str) -> str:
        number = "".join(
            str(int(char, 36)) for char in account.replace(" ", "") + value[:2]
        )
        return f"{value[:2]}{98 - int(number) * 100 % 97:02d}{account}"

    if with_check_digits(value[4:]) != value:
        return None
    return with_check_digits(
        cipher.recode_text(value[:2], value[4:], (digits, ascii_uppercase))
    )


def _recode_card(value: str, cipher: FormatCipher) -> str | None:
    """Recode a card number, preserving the first digit, which identifies the card network."""

    def with_luhn_digit(number: str) -> str:
        rev_digits = [int(char) for char in reversed(number) if char in digits]
        total = sum(sum(divmod(2 * digit, 10)) for digit in rev_digits[::2]) + sum(
            rev_digits[1::2]
        )
        return f"{number}{-total % 10}"

    if value.startswith(_NON_CARD_PREFIXES) or with_luhn_digit(value[:-1]) != value:
        return None
    network, account = value[0], value[1:-1]
    while True:
        account = cipher.recode_text(f"card{network}", account, [digits])
        if not (network + account).startswith(_NON_CARD_PREFIXES):
            return with_luhn_digit(network + account)


def _recode_ssn(value: str, cipher: FormatCipher) -> str | None:
    fields = [int(field) for field in value.split("-")]
    if not all(field in domain for field, domain in zip(fields, _SSN_FIELDS)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(*cipher.recode("ssn", fields, _SSN_FIELDS))


def _recode_date(value: str, cipher: FormatCipher) -> str | None:
    """Recode a date, cycle-walking until the result parses with the same format as the input.

    For example, day-first 31/12 can't map to 01/02, which would be parsed as month-first.
    """
    ordinal, date_format = _parse_date(value)
    while ordinal in _DATE_ORDINALS:
        (ordinal,) = cipher.recode("date", [ordinal], [_DATE_ORDINALS])
        recoded = date.fromordinal(ordinal).strftime(date_format)
        if _parse_date(recoded) == (ordinal, date_format):
            return recoded
    return None


def _parse_date(value: str) -> tuple[int, str]:
    """Return a date's ordinal and format. The ordinal is 0 if the date is invalid."""
    for date_format in _DATE_FORMATS:
        with suppress(ValueError):
            return datetime.strptime(value, date_format).toordinal(), date_format
    return 0, ""


def _recode_ipv4(value: str, cipher: FormatCipher) -> str | None:
    octets = [int(octet) for octet in value.split(".")]
    domains = [_OCTETS_BY_LENGTH[len(octet)] for octet in value.split(".")]
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, cipher.recode("ipv4", octets, domains)))


def _recode_ipv6(value: str, cipher: FormatCipher) -> str | None:
    """Recode an IPv6 address, preserving the first digit, which marks it as global unicast."""
    try:
        IPv6Address(value)
    except ValueError:
        return None
    return value[0] + cipher.recode_text("ipv6", value[1:], _HEX_AND_OTHERS)


def _recode_phone(value: str, cipher: FormatCipher) -> str | None:
    """Recode a phone number, preserving the world numbering zone digit after a leading plus."""
    if not 8 <= sum(char in digits for char in value) <= 15:
        return None
    prefix_length = 2 if value.startswith("+") else 0
    return value[:prefix_length] + cipher.recode_text(
        "phone", value[prefix_length:], [digits]
    )


_RECODERS = {
    "email": _recode_email,
    "secret": _recode_secret,
    "iban": _recode_iban,
    "card": _recode_card,
    "ssn": _recode_ssn,
    "date": _recode_date,
    "ipv4": _recode_ipv4,
    "ipv6": _recode_ipv6,
    "phone": _recode_phone,
}

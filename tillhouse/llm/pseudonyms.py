"""Pseudonymise PII (personal numbers, dates and addresses) with format-preserving encryption.

A candidate is replaced only if it passes checksum, numbering plan or calendar validation. A keyed
permutation then maps it to a valid value of the same format, so a card number remains a valid card
number. Distinct values stay distinct, and equal values stay equal across documents regardless of
punctuation. No lookup table of originals or shuffle is required.
"""

import re
from collections.abc import Callable, Iterator
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.feistel import Feistel
from tillhouse.llm.texts import iter_chunks

FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()

_RESULT_SCHEMA = """doc_id bigint, text string, n_replaced bigint,
    spans array<struct<kind: string, start: bigint, end: bigint>>"""
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_characters(value: str, replacements: str, pattern: str = "[0-9]") -> str:
    """Replace each match of `pattern` with the next replacement, preserving punctuation."""
    replacement_iter = iter(replacements)
    return re.sub(pattern, lambda _: next(replacement_iter), value)


def _luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"


def _encrypt_preserving_format(value: str, cipher: Feistel, tweak: str) -> str:
    """Encrypt digits to digits and letters to same-case letters. Other characters are unchanged."""
    charsets = (digits, ascii_lowercase, ascii_uppercase)
    alphabets = [
        next((charset for charset in charsets if char in charset), char)
        for char in value
    ]
    return cipher.permute_text(value, alphabets, tweak)


def _pseudonymise_card(value: str, cipher: Feistel) -> str | None:
    number = _extract_digits(value)
    if not 13 <= len(number) <= 19 or _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _encrypt_preserving_format(
        number[1:-1], cipher, f"card {number[0]}"
    )
    return _replace_characters(value, payload + _luhn_check_digit(payload))


def _pseudonymise_iban(value: str, cipher: Feistel) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:].replace(" ", "")
    if (
        not 11 <= len(account) <= 30
        or _iban_check_digits(country, account) != check_digits
    ):
        return None
    account = _encrypt_preserving_format(account, cipher, f"iban {country}")
    return _replace_characters(
        value, country + _iban_check_digits(country, account) + account, "[0-9A-Z]"
    )


def _pseudonymise_ssn(value: str, cipher: Feistel) -> str | None:
    def is_valid_ssn(number: str) -> bool:
        area = int(number[:3])
        group = int(number[3:5])
        serial = int(number[5:])
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    number = _extract_digits(value)
    if not is_valid_ssn(number):
        return None
    while not is_valid_ssn(number := _encrypt_preserving_format(number, cipher, "ssn")):
        pass
    return _replace_characters(value, number)


def _pseudonymise_nanp_phone(value: str, cipher: Feistel) -> str | None:
    """Pseudonymise a North American phone number.

    Area codes and exchanges starting with 0 or 1 are invalid, but are accepted after a `+1` prefix.
    """
    prefix = _extract_digits(value)[:-10]
    number = _extract_digits(value)[-10:]
    alphabets = [digits] * 10
    for i in (0, 3):
        alphabets[i] = digits[:2] if number[i] < "2" else digits[2:]
    if digits[:2] in alphabets and not value.startswith("+"):
        return None
    return _replace_characters(
        value, prefix + cipher.permute_text(number, alphabets, "phone 1")
    )


def _pseudonymise_international_phone(value: str, cipher: Feistel) -> str | None:
    prefix = _extract_digits(value)[:2]
    number = _extract_digits(value)[2:]
    if not 6 <= len(number) <= 13:
        return None
    return _replace_characters(
        value, prefix + _encrypt_preserving_format(number, cipher, f"phone {prefix}")
    )


def _pseudonymise_ip_address(value: str, cipher: Feistel) -> str | None:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    ranges_by_width = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
    octets = value.split(".")
    if any(int(octet) not in ranges_by_width[len(octet)] for octet in octets):
        return None
    alphabets = ["".join(map(chr, ranges_by_width[len(octet)])) for octet in octets]
    permuted = cipher.permute_text(
        "".join(chr(int(octet)) for octet in octets), alphabets, "ip"
    )
    return ".".join(str(ord(octet)) for octet in permuted)


def _pseudonymise_date(value: str, cipher: Feistel) -> str | None:
    """Pseudonymise a date, preserving its format.

    Accepts `2024-12-31`, `31.12.2024` and `12/31/2024`, with `31/12/2024` as a fallback.
    """
    formats = ["Ymd"] if "-" in value else ["dmY"] if "." in value else ["mdY", "dmY"]
    for fmt in formats:
        fields = dict(zip(fmt, map(int, re.split("[-./]", value))))
        try:
            day = date(fields["Y"], fields["m"], fields["d"]).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            day = FIRST_DAY + cipher.permute(
                day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"
            )
            return _replace_characters(
                value, date.fromordinal(day).strftime("%" + "%".join(fmt))
            )
    return None


def _pseudonymise_email(value: str, cipher: Feistel) -> str:
    """Pseudonymise only the local part. Case variants get pseudonyms that differ only in case."""
    local_part, domain = value.split("@")
    permuted = _encrypt_preserving_format(
        local_part.lower(), cipher, f"email {domain.lower()}"
    )
    cased = (
        new.upper() if old.isupper() else new for old, new in zip(local_part, permuted)
    )
    return f"{''.join(cased)}@{domain}"


def _pseudonymise_credential(value: str, cipher: Feistel) -> str:
    """Pseudonymise a credential, preserving its label or vendor prefix."""
    prefix = re.match(r"""AKIA|[^=:]+[=:] ?["']?""", value)[0]
    return prefix + _encrypt_preserving_format(
        value[len(prefix) :], cipher, "credential"
    )


# (PII kind, candidate regex, handler). A handler returns None if the candidate is invalid.
PII_FORMATS: tuple[tuple[str, str, Callable[[str, Feistel], str | None]], ...] = (
    (
        "email",
        r"\w[\w.%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    ("credential", r"AKIA[0-9A-Z]{16}", _pseudonymise_credential),
    (
        "credential",
        r"""(?i:password|secret|token|api_key)(?: ?= ?|: (?=["']))["']?\w{8,512}""",
        _pseudonymise_credential,
    ),
    (
        "iban",
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    (
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    ("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    ("date", r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}", _pseudonymise_date),
    ("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ip_address),
    (
        "phone",
        r"\+1\d{10}|(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _pseudonymise_nanp_phone,
    ),
    ("phone", r"\+[2-9](?:[ -]?\d){7,14}", _pseudonymise_international_phone),
)
# A match must not be part of a longer word or dotted number, but a date may be followed by a time.
_CANDIDATE_PATTERN = re.compile(
    r"(?<!\w)(?<!\d\.)(?:{})(?:(?!\w)(?!\.\d)|(?=T\d\d:))".format(
        "|".join(f"({pattern})" for _, pattern, _ in PII_FORMATS)
    ),
    re.ASCII,
)
# Cheap prefilter: every candidate matches this pattern, while most lines of prose do not.
_PREFILTER_PATTERN = """[0-9@=]|AKIA|: ["']"""


def pseudonymise_text(
    text: str, cipher: Feistel
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymised text and a (kind, start, end) span for each replacement."""
    spans, offset = [], 0

    def replace_match(match: re.Match) -> str:
        kind, _, handler = PII_FORMATS[match.lastindex - 1]
        if (pseudonym := handler(match[0], cipher)) is None:
            return match[0]
        spans.append((kind, offset + match.start(), offset + match.end()))
        return pseudonym

    lines = text.split("\n")
    for i, line in enumerate(lines):
        if re.search(_PREFILTER_PATTERN, line):
            lines[i] = _CANDIDATE_PATTERN.sub(replace_match, line)
        offset += len(line) + 1
    return "\n".join(lines), spans


def pseudonymise(docs: DataFrame, key: bytes, restore: bool = False) -> DataFrame:
    """Pseudonymise PII in each document, returning `doc_id`, `text`, `n_replaced` and `spans`.

    Pseudonyms preserve length, so the spans (code point offsets, end exclusive) apply to both the
    input and output text. With `restore`, the same key recovers the original values. The exception
    is a day-first date with slashes, which may be restored to a different date because its
    pseudonym can be parsed as month-first.

    Null text and text without PII are returned unchanged. Null ids and duplicate rows pass through.
    Other columns are ignored, and empty input produces empty output.
    """
    cipher = Feistel(key, inverse=restore)

    def pseudonymise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            texts = batch["text"].to_pylist()
            spans = [[]] * len(batch)
            may_have_pii = pc.match_substring_regex(
                batch["text"], _PREFILTER_PATTERN
            ).fill_null(False)
            for row in np.flatnonzero(may_have_pii):
                texts[row], spans[row] = pseudonymise_text(texts[row], cipher)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.array(texts, pa.string()),
                    "n_replaced": pa.array(map(len, spans), pa.int64()),
                    "spans": pa.array(spans, _SPANS_TYPE),
                }
            )

    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        pseudonymise_batches, _RESULT_SCHEMA
    )

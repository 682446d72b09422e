"""Tests for consistent, format-preserving pseudonymisation. All PII and credentials are synthetic."""

import re
from datetime import date

import pytest

from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.support import assert_rows, collect_tuples
from tillhouse.llm.feistel import Feistel
from tillhouse.llm.pseudonyms import pseudonymise, pseudonymise_text

KEY = b"made up for the test"
VALID_PII = [
    ("card", "4111 1111 1111 1111"),
    ("card", "378282246310005"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("ssn", "123-45-6789"),
    ("phone", "+1 (316) 555-0121"),
    ("phone", "316.555.0121"),
    ("phone", "+49 30 5550123"),
    ("ip", "203.0.113.42"),
    ("date", "2024-02-29"),
    ("date", "31.12.1999"),
    ("date", "12/31/1999"),
    ("email", "Ana.Ejemplo7@mail.example.com"),
    ("credential", "password=0a1b2c3d4e5f"),
]
INVALID_PII = """4111 1111 1111 1112, DE88 3704 0044 0532 0130 00, 666-45-6789, (116) 555-0121,
    256.1.1.1, 1.2.3.4.5, 2023-02-29, version 2.0, 12345, 94111111111111111x, a@b"""


def pseudonym(value: str, key: bytes = KEY) -> str:
    return pseudonymise_text(value, Feistel(key))[0]


def shape(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", value)))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 257, 1000])
def test_feistel_network_is_an_invertible_permutation(size):
    permuted = [Feistel(KEY).permute(value, size, "t") for value in range(size)]
    assert sorted(permuted) == list(range(size))
    assert [Feistel(KEY, inverse=True).permute(v, size, "t") for v in permuted] == list(
        range(size)
    )


@pytest.mark.parametrize("kind, value", VALID_PII)
def test_replaces_valid_pii_with_valid_pseudonym(kind, value):
    text = f"é\nSee {value}. Or not"
    pseudonymised, spans = pseudonymise_text(text, Feistel(KEY))
    assert spans == [(kind, 6, 6 + len(value))]
    assert value not in pseudonymised and shape(pseudonymised) == shape(text)
    assert pseudonymised != pseudonym(text, b"another key")
    assert pseudonymise_text(pseudonymised, Feistel(KEY, inverse=True)) == (text, spans)


def test_invalid_pii_is_unchanged():
    assert pseudonymise_text(INVALID_PII, Feistel(KEY)) == (INVALID_PII, [])


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonym("4111-1111-1111-1111").replace("-", "") == pseudonym(
        "4111111111111111"
    )
    assert pseudonym("+13165550121")[2:] == pseudonym("316-555-0121").replace("-", "")
    assert pseudonym("ANA@Example.com").lower() == pseudonym("ana@example.com")
    expected_date = date.fromisoformat(
        pseudonym("1999-12-31T08:00").removesuffix("T08:00")
    )
    assert pseudonym("31.12.1999") == f"{expected_date:%d.%m.%Y}"
    assert pseudonym("31/12/1999") == f"{expected_date:%d/%m/%Y}"


def test_pseudonyms_are_consistent_across_documents_and_reversible(spark):
    pii_rows = [
        (i, f"{i}: call 316-555-0121 or write to ana@example.com") for i in range(9)
    ]
    rows = [*pii_rows, *make_edge_case_rows()]
    result = pseudonymise(make_documents_df(spark, rows), KEY)
    assert len({row.text[1:] for row in result.filter("n_replaced = 2").collect()}) == 1
    assert_rows(
        result.filter("n_replaced = 0").select("doc_id", "text"), make_edge_case_rows()
    )
    assert_rows(pseudonymise(result, KEY, restore=True).select("doc_id", "text"), rows)


def test_empty_input(spark):
    assert collect_tuples(pseudonymise(make_documents_df(spark, []), KEY)) == []

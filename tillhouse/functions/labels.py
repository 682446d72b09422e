"""Normalize labels and other free text."""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.sql import literal, quoted


def _map_values(column: str, mapping: Mapping[str, str], otherwise: str) -> Column:
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return F.expr(
        f"CASE {quoted(column)} {cases} ELSE {otherwise} END" if cases else otherwise
    )


def recode(column: str, *mappings: Mapping[str, str]) -> Column:
    """Replace exact matches using each mapping in order, leaving other values and nulls unchanged.

    The mappings are composed up front, so each row needs only one lookup.
    """
    composed: dict[str, str] = {}
    for mapping in mappings:
        composed = {
            **mapping,
            **{old: mapping.get(new, new) for old, new in composed.items()},
        }
    return _map_values(column, composed, otherwise=quoted(column))


def bucket_values(
    column: str, groups: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Map each value to its group name, using `default` for unlisted values and nulls."""
    group_by_value = {
        value: name for name, values in groups.items() for value in values
    }
    return _map_values(column, group_by_value, otherwise=literal(default))


def sentinel_to_null(column: str, sentinel: str = "NA") -> Column:
    """Replace exact matches of the missing-value sentinel with null."""
    return F.expr(f"nullif({quoted(column)}, {literal(sentinel)})")


def full_name(first: str, last: str) -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return F.expr(f"{quoted(first)} || ' ' || {quoted(last)}")


def normalize_key(column: str, capitals: bool = False) -> Column:
    """Trim text and lowercase its ASCII letters (uppercase if `capitals`); blanks become null."""
    from_chars = ascii_uppercase
    to_chars = ascii_lowercase
    if capitals:
        from_chars, to_chars = to_chars, from_chars
    return F.expr(
        f"translate(nullif(trim({quoted(column)}), ''), '{from_chars}', '{to_chars}')"
    )


def stem_label(column: str) -> Column:
    """Lowercase ASCII letters and strip spaces, hyphens, apostrophes and one trailing "s"."""
    from_chars = literal(ascii_uppercase + " -'")
    normalized = f"translate({quoted(column)}, {from_chars}, '{ascii_lowercase}')"
    return F.expr(rf"regexp_replace({normalized}, r's\z', '')")

"""Parse exported string columns into typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.functions.sql import literal, quoted

# Spark's casts also accept strings such as NaN, 0x1p3, 5d or a bare year. These are invalid in an
# export, so a string must match one of the following patterns before it is cast.
_INTEGER_PATTERN = r"[+-]?\d++"
_SHORT_NUMBER_PATTERN = r"-?\d{1,18}+(?:\.\d++)?"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_LOCAL_TIME_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A *+{pattern} *+\z'"


def _try_parse_sql(text: str, data_type: str) -> str:
    cast = f"try_cast({text} AS {data_type})"
    match data_type:
        case "int" | "bigint":
            return (
                f"CASE WHEN {_full_match_sql(text, _INTEGER_PATTERN)} THEN {cast} END"
            )
        case "double":
            # Only strings with an exponent or hundreds of digits can overflow to infinity.
            return f"""CASE
                WHEN {_full_match_sql(text, _SHORT_NUMBER_PATTERN)} THEN {cast}
                WHEN {_full_match_sql(text, _NUMBER_PATTERN)} AND abs({cast}) < double('inf') THEN {cast}
            END"""
        case "date":
            return f"CASE WHEN {_full_match_sql(text, _DATE_PATTERN)} THEN {cast} END"
        case "timestamp":
            return f"""CASE
                WHEN {_full_match_sql(text, _LOCAL_TIME_PATTERN + _ZONE_PATTERN)} THEN {cast}
                WHEN {_full_match_sql(text, _LOCAL_TIME_PATTERN)} THEN try_cast(trim({text}) || 'Z' AS timestamp)
            END"""
    raise ValueError(f"text cannot be read as {data_type}")


def parse(column: str, data_type: str, strict: bool = False) -> Column:
    """Parse a string column as an int, bigint, double, date or timestamp.

    Surrounding spaces are ignored, and timestamps without an offset are UTC regardless of the
    session time zone. Unparseable values become null, or fail the job if `strict` is set.
    """
    text = quoted(column)
    parsed = _try_parse_sql(text, data_type)
    if strict:
        error_prefix = literal(f"unreadable {data_type} in {column}: ")
        parsed = f"coalesce({parsed}, if({text} IS NULL, NULL, raise_error({error_prefix} || {text})))"
    return F.expr(parsed)


def parse_json_array(column: str, element_type: str, strict: bool = False) -> Column:
    """Parse a single- or double-quoted JSON array of objects as an array of `element_type`.

    A bare object becomes a one-element array. A field of the wrong type becomes null and its object
    is kept. Malformed JSON yields null. With `strict`, either error fails the job.
    """
    if strict:
        return _parse_json_array_strict(column, element_type)
    text = quoted(column)
    # from_json ignores trailing content after the first complete value. An array ending in its only
    # closing bracket has none; check other, rarer inputs by parsing a sentinel field after them.
    is_simple_array = f"""startswith({text}, '[') AND endswith({text}, ']')
        AND octet_length(replace({text}, ']', '')) + 1 = octet_length({text})"""
    reaches_sentinel = (
        f"""from_json('{{"text":' || {text} || ',"mark":true}}', 'mark boolean').mark"""
    )
    return F.expr(f"""from_json(
        CASE WHEN {is_simple_array} OR {reaches_sentinel} THEN {text} END,
        'array<{element_type}>',
        map('allowNonNumericNumbers', 'false')
    )""")


def _parse_json_array_strict(column: str, element_type: str) -> Column:
    """Parse with both typed and all-string schemas, failing unless the same fields are non-null."""
    fields = DataType.fromDDL(element_type).names

    def non_null_mask(items: Column) -> Column:
        return F.transform(
            items, lambda item: F.array(*(item[f].isNotNull() for f in fields))
        )

    typed_items = parse_json_array(column, element_type)
    string_items = parse_json_array(
        column, f"struct<{', '.join(f'{name}: string' for name in fields)}>"
    )
    text = F.col(quoted(column))
    parse_error = F.raise_error(
        F.concat(F.lit(f"unreadable array in {column}: "), text)
    )
    return F.when(
        text.isNull() | (non_null_mask(typed_items) == non_null_mask(string_items)),
        typed_items,
    ).otherwise(parse_error)

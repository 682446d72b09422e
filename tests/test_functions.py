"""Test column expressions. The unparseable and malformed inputs are synthetic test data."""

from datetime import date

import pytest

from tests.support import at, make_df, collect_tuples
from tillhouse import schemas
from tillhouse.functions import dates, geo, labels
from tillhouse.functions.parsing import parse, parse_json_array


def evaluate_column(spark, column, values, data_type="string") -> dict:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(collect_tuples(df.select("value", column.alias("result"))))


PARSE_CASES = {
    "bigint": {"007": 7, " -7 ": -7, "+7": 7, str(2**63 - 1): 2**63 - 1}
    | dict.fromkeys(
        [None, "", "NA", "#12", "2021.0", "7\n", "\t7", "1 2", "٧", str(2**63)]
    ),
    "int": {"2147483647": 2**31 - 1, "2147483648": None},
    "double": {
        " 1.5 ": 1.5,
        "-.5": -0.5,
        "5.": 5.0,
        "+1E3": 1000.0,
        "1" + "0" * 30: 1e30,
    }
    | dict.fromkeys(
        ["NaN", "inf", "1e999", "9" * 400, "1,200.00", "5d", "0x1p3", ".", ""]
    ),
    "date": {" 2024-02-29 ": date(2024, 2, 29)}
    | dict.fromkeys(
        ["1990-02-30", "31/12/2024", "2024", "2024-01-01 junk", "0000-01-01"]
    ),
    "timestamp": {
        "2024-03-05T10:00:00.123456Z": at("2024-03-05 10:00:00.123456"),
        " 2024-03-05 10:00:00 ": at("2024-03-05 10:00:00"),
        "2024-03-05T20:00:00-08:00": at("2024-03-06 04:00:00"),
    }
    | dict.fromkeys(
        ["now", "10:00:00", "2024-03-05T25:00:00Z", "2024-03-05T10:00:00 CET"]
    ),
}


@pytest.mark.parametrize("data_type", PARSE_CASES)
def test_parse_accepts_only_documented_formats(spark, data_type):
    expected = PARSE_CASES[data_type]
    assert evaluate_column(spark, parse("value", data_type), expected) == expected


def test_strict_parse_reports_invalid_value_and_allows_null(spark):
    parsed = parse("value", "bigint", strict=True)
    assert evaluate_column(spark, parsed, ["7", None]) == {"7": 7, None: None}
    with pytest.raises(Exception, match="unreadable bigint in value: #12"):
        evaluate_column(spark, parsed, ["7", "#12"])


def test_basket_parsing_is_lenient_but_rejects_malformed_json(spark):
    expected = {
        "[{'product_id': 1, 'quantity': 2, 'item_price': 3}]": ((1, 2, 3),),
        '[{"quantity": 2, "note": "a ] b"}, {}]\n': (
            (None, 2, None),
            (None, None, None),
        ),
        "{'product_id': 1, 'item_price': 1.5}": ((1, None, None),),
        "[]": (),
    } | dict.fromkeys(
        [
            None,
            "",
            "[{'quantity': None}]",
            "[{'quantity': NaN}]",
            "[{'quan",
            "[{}] x",
            "[{}],[{}]",
        ]
    )
    assert (
        evaluate_column(
            spark, parse_json_array("value", schemas.BASKET_ITEM_SCHEMA), expected
        )
        == expected
    )


def test_recode_applies_mappings_in_order_with_exact_matching(spark):
    recoded = labels.recode(
        "value", {"a": "b", "it's": "x\\"}, {"b": "c", "a": "never"}
    )
    expected = {"a": "c", "b": "c", "A": "A", "a ": "a ", "it's": "x\\", None: None}
    assert evaluate_column(spark, recoded, expected) == expected
    assert evaluate_column(spark, labels.recode("value"), ["a"]) == {"a": "a"}


def test_unmapped_and_null_values_use_default_bucket(spark):
    bucketed = labels.bucket_values("value", {"M": ["Men", "Boys"]}, "other")
    expected = {"Boys": "M", "men": "other", None: "other"}
    assert evaluate_column(spark, bucketed, expected) == expected


def test_key_normalization_and_stemming_lowercase_only_ascii(spark):
    expected_keys = {" AÉ ": "aÉ", "  ": None, "\ta": "\ta"}
    assert (
        evaluate_column(spark, labels.normalize_key("value"), expected_keys)
        == expected_keys
    )
    expected_stems = {"Men's T-Shirts": "menstshirt", "DRESS ": "dres", "És\n": "És\n"}
    assert (
        evaluate_column(spark, labels.stem_label("value"), expected_stems)
        == expected_stems
    )


@pytest.mark.parametrize(
    "function, late, before_1970",
    [
        (dates.utc_hour, at("2024-12-31 23:00"), at("1969-12-31 23:00")),
        (dates.utc_date, date(2024, 12, 31), date(1969, 12, 31)),
        (dates.utc_month, date(2024, 12, 1), date(1969, 12, 1)),
        (dates.utc_year, 2024, 1969),
    ],
)
def test_date_functions_use_utc(spark, function, late, before_1970):
    expected = {
        at("2024-12-31 23:59:59.999999"): late,
        at("1969-12-31 23:30"): before_1970,
    }
    assert evaluate_column(spark, function("value"), expected, "timestamp") == expected


def test_days_since_uses_reference_date_or_defaults_to_today(spark):
    days_elapsed = dates.days_since("value", date(2026, 2, 26))
    expected = {date(2022, 7, 31): 1306, date(2026, 2, 27): -1, None: None}
    assert evaluate_column(spark, days_elapsed, expected, "date") == expected
    today = dates.utc_today()
    assert evaluate_column(spark, dates.days_since("value"), [today], "date")[
        today
    ] in (0, 1)


def test_distance_requires_two_valid_points(spark):
    coordinates_df = make_df(
        spark, "lat double, long double", [(0.0, 180.0), (1.0, 0.0), (91.0, 0.0), ()]
    )
    points_df = coordinates_df.selectExpr("*", "0D AS zero").withColumns(
        {
            "start": geo.valid_point("zero", "zero"),
            "end": geo.valid_point("lat", "long"),
        }
    )
    distances = [
        km
        for (km,) in collect_tuples(points_df.select(geo.distance_km("start", "end")))
    ]
    assert distances == [pytest.approx(20015.087), pytest.approx(111.19493), None, None]

"""Tests for the CSV and feed readers. The ragged and badly quoted lines are synthetic."""

import pytest

from tests.support import assert_rows, make_export_df, settings
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.feed import select_columns_by_header, read_feed


def test_read_csv_preserves_fields_as_strings(spark, tmp_path):
    lines = [
        "id;Name",
        "007; NA ",
        ";",
        '#1;"a;\\"b\\\\"',
        "2",
        "3;cut;off",
        '4;""',
        "id;Name",
    ]
    (tmp_path / "things.csv").write_text("\n".join(lines))
    df = read_csv(spark, str(tmp_path / "things.csv"), sep=";")
    assert df.dtypes == [("id", "string"), ("Name", "string")]
    expected = [
        ("007", " NA "),
        (None, None),
        ("#1", 'a;"b\\'),
        ("2", None),
        ("3", "cut"),
    ]
    assert_rows(df, [*expected, ("4", None), ("id", "Name")])


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("id,name\n1,a")
    (tmp_path / "two.csv").write_text("name,id\nb,2")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path)).collect()


def test_each_feed_file_is_parsed_with_its_own_header(spark, tmp_path, cluster_like):
    (tmp_path / "large.csv").write_text(
        "id,name\n" + "".join(f"{n},a\n" for n in range(300))
    )
    (tmp_path / "new+ 5%.csv").write_text('name,extra,id\r\n"b,c",x,1\r\n\r\nd\r\n')
    (tmp_path / "no header.csv").write_text("\n1,lost\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        df = select_columns_by_header(read_feed(spark, str(tmp_path)), ["id", "name"])
        expected = [("new+ 5%.csv", "1", "b,c"), ("new+ 5%.csv", None, "d")]
        assert_rows(df, expected + [("large.csv", str(n), "a") for n in range(300)])


def test_long_or_malformed_quoted_fields_do_not_drop_rows(spark):
    lines = ["a,b", '"' + '\\"x' * 20_000 + '",1', '"open,2', '"closed"early,3']
    feed_df = make_export_df(
        spark, "product_feed", [("f", n, line) for n, line in enumerate(lines, 1)]
    )
    expected = [('"x' * 20_000, "1"), ('"open', "2"), ('"closed"early', "3")]
    assert_rows(
        select_columns_by_header(feed_df, ["a", "b"]).drop("file_name"), expected
    )

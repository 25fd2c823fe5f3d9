"""Tests for the date, map and text column expressions."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from snapfold.functions import dates, maps, text
from tests.helpers import may_date, table


def evaluate_expression(spark, expression, data_type: str, values) -> list:
    result_df = table(spark, f"value {data_type}", zip(values)).select(
        expression(F.col("value"))
    )
    return [row[0] for row in result_df.collect()]


def test_parse_day_accepts_only_valid_iso_dates(spark):
    values = ["2024-02-29", "2025-02-29", "2025-2-3", "2025-02-03\n", "2025", "", None]
    assert evaluate_expression(spark, dates.parse_day, "string", values) == [
        date(2024, 2, 29),
        *[None] * 6,
    ]


def test_folder_labels_and_week_starts(spark):
    assert evaluate_expression(
        spark, dates.folder_label, "date", [may_date(4), None]
    ) == ["date=2025-05-04", None]
    assert evaluate_expression(
        spark, dates.week_start, "date", [may_date(5), may_date(11)]
    ) == [may_date(5), may_date(5)]


def test_explode_date_range_is_inclusive_and_skips_reversed_ranges(spark):
    def explode_until(end_date):
        return dates.explode_date_range(F.lit(may_date(2)), end_date)

    assert evaluate_expression(
        spark, explode_until, "date", [may_date(4), may_date(1), None]
    ) == [may_date(2), may_date(3), may_date(4)]


@pytest.mark.parametrize("offsets", [[], [4], [1, 2, 6, 7, 10], range(-3000, 9, 2)])
def test_forward_and_backward_as_of_date_lookups(spark, configure, offsets):
    configure("spark.sql.codegen.fallback", False)
    boundaries = [may_date(1) + timedelta(n) for n in offsets]
    days = [may_date(day) for day in range(1, 13)]
    following = evaluate_expression(
        spark, lambda day: dates.first_on_or_after(day, boundaries), "date", days
    )
    preceding = evaluate_expression(
        spark, lambda day: dates.last_on_or_before(day, boundaries), "date", days
    )
    assert following == [
        min((b for b in boundaries if b >= day), default=None) for day in days
    ]
    assert preceding == [
        max((b for b in boundaries if b <= day), default=None) for day in days
    ]


def test_sorted_json_ignores_map_entry_order(spark):
    values = [
        {"é": "1", "b": None, "Z": 'a"b'},
        {"Z": 'a"b', "é": "1", "b": None},
        {},
        None,
    ]
    expected = ['{"Z":"a\\"b","b":null,"é":"1"}'] * 2 + ["{}", None]
    assert (
        evaluate_expression(spark, maps.sorted_json, "map<string,string>", values)
        == expected
    )


def test_map_from_pairs_drops_null_keys_and_keeps_last_value_per_key(spark):
    def to_map(pairs):
        return maps.map_from_pairs(pairs, "k", "v")

    values = [[("a", "1"), (None, "2"), ("b", "3"), ("a", None)], [], None]
    actual = evaluate_expression(
        spark, to_map, "array<struct<k:string,v:string>>", values
    )
    assert actual == [{"a": None, "b": "3"}, {}, None]


def test_whole_number_accepts_only_up_to_nine_ascii_digits(spark):
    values = ["007", "999999999", "1000000000", "-1", " 1", "1\n", "１", "", None]
    assert evaluate_expression(spark, text.whole_number, "string", values) == [
        7,
        999_999_999,
        *[None] * 7,
    ]

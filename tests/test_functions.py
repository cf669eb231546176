from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyward.functions import addresses, json_values, text, times, vectors
from tallyward.functions.numbers import ratio
from tallyward.functions.times import Period
from tests.support import evaluate


def assert_expression_results(spark, expression, schema: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, schema, cases))) == cases


def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = {
        ("201", "200"): 1.01,
        ("-201", "200"): -1.01,
        ("10049996", "10000000"): 1.0,
        ("0.000001", "0.000003"): 0.33,
        ("5e20", "2e20"): 2.5,
        ("1", "0"): None,
    }
    decimal_cases = {
        tuple(map(Decimal, pair)): quotient for pair, quotient in cases.items()
    }
    assert_expression_results(
        spark, ratio("a", "b", 2), "a decimal(38,6), b decimal(38,6)", decimal_cases
    )


def test_timestamp_alignment_is_timezone_independent(spark):
    half_hour = timedelta(minutes=30)
    in_dst_gap = datetime(2025, 10, 5, 2, 40)
    before_epoch = datetime(1969, 12, 31, 23, 59)
    floor_cases = {
        in_dst_gap: datetime(2025, 10, 5, 2, 30),
        before_epoch: datetime(1969, 12, 31, 23, 30),
    }
    assert_expression_results(
        spark, times.floor_time("t", half_hour), "t timestamp_ntz", floor_cases
    )
    ceil_cases = {
        before_epoch: datetime(1970, 1, 1),
        datetime(2026, 1, 1): datetime(2026, 1, 1),
    }
    assert_expression_results(
        spark, times.ceil_time("t", half_hour), "t timestamp_ntz", ceil_cases
    )
    instant = F.timestamp_micros(times.epoch_micros("t"))
    assert_expression_results(
        spark,
        times.to_utc_ntz(instant),
        "t timestamp_ntz",
        {time: time for time in floor_cases},
    )


def test_periods_handle_month_and_year_boundaries():
    assert Period.last_months(date(2024, 3, 31), 1).first == date(2024, 2, 29)
    assert Period.previous_month(date(2026, 1, 15)) == Period(
        date(2025, 12, 1), date(2025, 12, 31)
    )
    assert Period.quarter_to_date(date(2026, 12, 31)).first == date(2026, 10, 1)


def test_term_counts_handles_empty_unicode_and_long_text(spark):
    texts = ["", "?!", "Don't a_b GRÖSSE größe 広告 a", "word " * 20000 + "last"]
    term_counts = evaluate(spark, text.term_counts("t"), "t string", texts)
    assert [
        {entry["term"]: entry["term_count"] for entry in entries}
        for entries in term_counts
    ] == [
        {},
        {},
        Counter(["don", "t", "a", "b", "grösse", "größe", "広告", "a"]),
        {"word": 20000, "last": 1},
    ]


def test_normalize_sql_masks_only_literals(spark):
    cases = {
        "SELECT a1, 12,\n 1.5 FROM t_9 WHERE x = 'it''s' ": "select a1, ?, ?.? from t_9 where x = ?",
        "select 'never closed": "select 'never closed",
        "select '" + "a''" * 30000 + "'": "select ?",
    }
    assert_expression_results(spark, text.normalize_sql("t"), "t string", cases)


def test_json_parsing_returns_null_for_malformed_input_or_schema_mismatch(spark):
    # The malformed records are synthetic.
    malformed = [
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1}{"n": 2}',
        '{"n": 1}]',
        '{"n": 1}, 2',
        "{'n': 1}",
        "[1]",
        "",
        None,
    ]
    schema_mismatches = [
        '{"n": "1"}',
        '{"n": 1.0}',
        '{"n": true}',
        '{"n": 99999999999999999999}',
        '{"N": 1}',
    ]
    cases = {' {"other": [], "n": -1} ': -1} | dict.fromkeys(
        malformed + schema_mismatches
    )
    assert_expression_results(
        spark,
        json_values.parse_to_columns("t", {"n": json_values.integer}),
        "t string",
        cases,
    )


def test_parses_ipv4_addresses_and_cidr_ranges(spark):
    invalid_addresses = [
        "256.0.0.1",
        "1.2.3",
        "1.2.3.4.5",
        " 1.2.3.4",
        "1.2.3.4\n",
        "0001.2.3.4",
        "١.2.3.4",
        "::1",
        None,
    ]
    cases = {
        "0.0.0.0": 0,
        "010.0.0.1": 10 * 2**24 + 1,
        "255.255.255.255": 2**32 - 1,
    } | dict.fromkeys(invalid_addresses)
    assert_expression_results(spark, addresses.ipv4_to_long("t"), "t string", cases)
    cidr_cases = {
        "10.9.9.9/8": 10,
        "1.2.3.4/0": 0,
        "0.0.1.1": 257,
        "1.2.3.4/33": None,
        "1.2.3.4/": None,
    }
    assert_expression_results(
        spark, addresses.ipv4_range("t")["prefix"], "t string", cidr_cases
    )


def test_great_circle_distance_between_antipodal_points(spark):
    point = F.struct(F.col("y").alias("latitude"), F.lit(0.0).alias("longitude"))
    antipode = F.struct(
        (-F.col("y")).alias("latitude"), F.lit(180.0).alias("longitude")
    )
    distances = evaluate(
        spark, addresses.great_circle_km(point, antipode), "y double", [0.0, 48.1, 90.0]
    )
    assert distances == pytest.approx([20015.087] * 3)


def test_unit_vector_requires_finite_nonzero_embedding_of_expected_dimension(spark):
    embeddings = [
        [3.0, 4.0],
        [0.0, 0.0],
        [1.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        None,
    ]
    assert (
        evaluate(spark, vectors.unit_vector("e", 2), "e array<float>", embeddings)
        == [[0.6, 0.8]] + [None] * 6
    )

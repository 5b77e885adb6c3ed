import math
from datetime import datetime

from pyspark.sql.functions import col

from feedtide.functions import clock, strict_json, text
from feedtide.functions.votes import estimated_downvotes
from feedtide.schemas import DOUBLE, INT, TEXT, TIMESTAMP, build_schema
from tests.support.rows import make_df


def assert_maps(spark, data_type, column_fn, expected):
    input_df = make_df(
        spark, build_schema(value=data_type), [{"value": value} for value in expected]
    )
    results = [
        result for (result,) in input_df.select(column_fn(col("value"))).collect()
    ]
    assert dict(zip(expected, results)) == expected


def test_estimated_downvotes_preserves_order_of_operations(spark):
    expected = {
        (100, 0.8): 25,
        (4, 0.8): 0,
        (10, 0.6): 6,
        (7, 1.0): 0,
        (-10, 0.6): -6,
        (5, 0.0): None,
        (5, math.nan): None,
        (None, 0.5): None,
        (2**31 - 1, 0.01): None,
    }
    votes_schema = build_schema(ups=INT, ratio=DOUBLE)
    assert_maps(
        spark,
        votes_schema,
        lambda votes: estimated_downvotes(votes.ups, votes.ratio),
        expected,
    )


def test_estimated_downvotes_matches_python_float_arithmetic(spark):
    grid_df = spark.range(50_000).selectExpr(
        "id div 100 AS ups", "(id % 100 + 1) / 100 AS ratio"
    )
    estimates = grid_df.withColumn(
        "downs", estimated_downvotes(grid_df.ups, grid_df.ratio)
    ).collect()
    assert all(
        downs == math.trunc((ups - ups * ratio) / ratio)
        for ups, ratio, downs in estimates
    )


def test_formats_epoch_seconds_as_utc_string(spark):
    expected = {
        1704067200.9: "2024-01-01 00:00:00",
        1710037800.0: "2024-03-10 02:30:00",
        -0.5: "1969-12-31 23:59:59",
        253402300799.0: "9999-12-31 23:59:59",
        253402300800.0: None,
        -math.inf: None,
        math.nan: None,
    }
    assert_maps(spark, DOUBLE, clock.date_time_text, expected)


def test_preserves_time_in_session_timezone_dst_gap(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 59, 999999)
    assert_maps(spark, TIMESTAMP, clock.time_text, {dst_gap_timestamp: "02:30:59"})


def test_parses_only_complete_and_valid_timestamps(spark):
    invalid = [
        "2024-02-30 00:00:00",
        "2024-03-10",
        "2024-3-1 1:2:3",
        "2024-03-10 02:30:00\n",
        "",
    ]
    expected = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(invalid),
    }
    assert_maps(spark, TEXT, clock.parse_date_time, expected)


def test_clean_title_trims_unicode_whitespace_without_collapsing_spaces(spark):
    expected = {
        "\xa0\x1c　 a \x85 ": "a",
        "\n x\n\ny\t\r z\n": "x  y\t\r z",
        "​zero width﻿": "​zero width﻿",
        " \n ": "",
    }
    assert_maps(spark, TEXT, text.clean_title, expected)


def test_tokenizes_text_into_alphanumeric_words(spark):
    expected = {
        "Oak's 2nd_TRY – ½": ["oak", "s", "2nd", "try", "½"],
        "СОСНА\xa0松\U0001f300élan": ["сосна", "松", "e", "lan"],
        "İz": ["i̇z"],
        "?!": [],
    }
    assert_maps(spark, TEXT, text.words, expected)


def test_json_must_be_exactly_one_standard_value(spark):
    valid = ["{}", " [1] ", '"text"', "null", '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        " ",
        "1,2",
        "{} {}",
        "{}}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": [1',
    ]
    invalid += [
        '{}],"x":[1',
        '{}],"complete":true} junk',
        "1,2]} x",
        '1],"values":[1,2',
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(spark, TEXT, strict_json.is_valid, expected)

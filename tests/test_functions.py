import uuid
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from afterbell import Run
from afterbell.functions.numbers import exact_mean, exact_sum, parse_double, parse_long
from afterbell.functions.payloads import is_json_object, results_array, results_object
from afterbell.functions.signals import sentiment_confidence, sentiment_signal
from afterbell.functions.text import digest, stable_uuid, words
from afterbell.functions.times import parse_timestamp, utc_date
from afterbell.functions.vectors import cosine_similarity, is_valid_vector
from tests.support import values


def assert_column_mapping(spark, column_fn, expected, data_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"given {data_type}"
    )
    assert (
        dict(values(input_df.withColumn("result", column_fn(F.col("given")))))
        == expected
    )


def test_parse_double_accepts_only_finite_decimal_numbers(spark):
    invalid_cases = dict.fromkeys(
        ["", "3%", "2d", "0x1p3", "NaN", "Infinity", "1e999", "1,5", None]
    )
    assert_column_mapping(
        spark,
        parse_double,
        {
            "1.5": 1.5,
            " -2 ": -2.0,
            ".5": 0.5,
            "5.": 5.0,
            "+1E2": 100.0,
            **invalid_cases,
        },
    )


def test_parse_long_accepts_integers_in_float_notation(spark):
    valid_cases = {
        "3": 3,
        "3.0": 3,
        "1.74069E12": 1_740_690_000_000,
        "9007199254740993": 2**53 + 1,
    }
    invalid_cases = dict.fromkeys(
        ["3.5", "1e30", "1e19", "1e-999999999", "1e999999999", "many", "", None]
    )
    assert_column_mapping(spark, parse_long, valid_cases | invalid_cases)


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_timestamp_parsing_is_independent_of_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    valid_cases = {
        "2025-02-03T14:05:00Z": datetime(2025, 2, 3, 14, 5, tzinfo=UTC),
        "2025-02-03T23:05:00": datetime(2025, 2, 3, 23, 5, tzinfo=UTC),
        "2025-02-03T01:05+09:00": datetime(2025, 2, 2, 16, 5, tzinfo=UTC),
        "1969-12-31T23:59:59.999999Z": datetime(
            1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC
        ),
        "20250301": datetime(2025, 3, 1, tzinfo=UTC),
        "20250301T120000Z": datetime(2025, 3, 1, 12, tzinfo=UTC),
        "20250301T1230+0100": datetime(2025, 3, 1, 11, 30, tzinfo=UTC),
        "2025-03-01T12:00:00,5Z": datetime(2025, 3, 1, 12, 0, 0, 500_000, tzinfo=UTC),
        " 2025-02-03 ": datetime(2025, 2, 3, tzinfo=UTC),
    }
    invalid_cases = dict.fromkeys(
        [
            "2025",
            "202503011",
            "2025-2-3",
            "12:30",
            "2025-02-30",
            "2025-02-03T25:00:00Z",
            "today",
            "",
        ]
    )
    assert_column_mapping(
        spark, parse_timestamp, valid_cases | invalid_cases | {None: None}
    )
    expected_dates = {text: timestamp.date() for text, timestamp in valid_cases.items()}
    assert_column_mapping(
        spark, lambda column: utc_date(parse_timestamp(column)), expected_dates
    )


def test_run_uses_utc_date_and_rejects_naive_datetime():
    assert Run.at("2025-03-05T01:00+09:00").day == date(2025, 3, 4)
    with pytest.raises(ValueError, match="time zone"):
        Run(datetime(2025, 3, 5))


@pytest.mark.parametrize(
    ("numbers", "total", "mean"),
    [
        ([0.0001, 0.0002, None], 0.0003, 0.0002),
        ([-0.0001, -0.0002], -0.0003, -0.0002),
        ([0.0001] * 499 + [0.0] * 501, 0.0499, 0.0),
        ([1e15, 0.0003, -1e15], 0.0003, 0.0001),
        ([1e30, 3e30], 4e30, 2e30),
        ([None], None, None),
    ],
)
def test_sums_and_means_are_exact_and_round_half_away_from_zero(
    spark, numbers, total, mean
):
    df = spark.createDataFrame([(number,) for number in numbers], "x double")
    assert tuple(df.agg(exact_sum("x", 4), exact_mean("x", 4)).first()) == (total, mean)


def test_is_json_object_requires_single_well_formed_object(spark):
    # Synthetic examples of malformed JSON.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}, "b": 2',
        '{"a": ',
        "{'a': 1}",
        '{"a": NaN}',
        "{},{}",
    ]
    valid_cases = dict.fromkeys(["{}", ' {"a": 1, "a": 2}\n'], True)
    assert_column_mapping(
        spark,
        is_json_object,
        valid_cases | dict.fromkeys([*malformed, "[]", "null", "3", "", None], False),
    )


def test_results_parsers_return_null_for_wrong_json_type(spark):
    array_body = '{"results": [{"a": 1}, null]}'
    object_body = '{"results": {"a": [1]}}'
    string_body = '{"results": "{}"}'
    assert_column_mapping(
        spark,
        results_array,
        {array_body: ('{"a":1}', None), object_body: None, string_body: None},
    )
    assert_column_mapping(
        spark,
        results_object,
        {array_body: None, object_body: ('{"a":[1]}',), string_body: None},
    )


def test_signal_and_confidence_boundaries(spark):
    signals = {
        0.3: "NEUTRAL",
        -0.3: "NEUTRAL",
        0.3001: "BULLISH",
        -0.3001: "BEARISH",
        None: "NEUTRAL",
    }
    assert_column_mapping(spark, sentiment_signal, signals, "double")
    assert_column_mapping(
        spark,
        sentiment_confidence,
        {None: "LOW", 3: "LOW", 4: "MEDIUM", 7: "MEDIUM", 8: "HIGH"},
        "int",
    )


def test_words_returns_lowercase_alphanumeric_tokens(spark):
    assert_column_mapping(
        spark,
        words,
        {"CAFÉ q_4, 東京😀5%": ("café", "q", "4", "東京", "5"), "?!": (), None: ()},
    )


def test_digest_distinguishes_similar_values_and_stable_uuid_is_valid(spark):
    pairs = [
        ("a", "bc"),
        ("ab", "c"),
        ("", None),
        (None, ""),
        ("-", None),
        (None, None),
        ("1:a", ""),
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    assert df.select(digest("a", "b")).distinct().count() == len(pairs)
    for (uuid_str,) in values(df.select(stable_uuid("a", "b"))):
        assert (str(uuid.UUID(uuid_str)), uuid.UUID(uuid_str).version) == (uuid_str, 8)


def test_valid_vectors_are_complete_finite_and_nonzero(spark):
    invalid_vectors = [
        [1.0, value] for value in (float("nan"), float("inf"), float("-inf"), None)
    ]
    vectors = [
        [0.0, -1.0],
        [1e-40, 0.0],
        [0.0, -0.0],
        [1.0],
        [1.0] * 3,
        [],
        None,
        *invalid_vectors,
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    assert [is_valid for (is_valid,) in values(df.select(is_valid_vector("v", 2)))] == [
        True,
        True,
    ] + [False] * 9


def test_cosine_similarity_ignores_magnitude_and_propagates_nulls(spark):
    pairs = [
        ([3.0, 4.0], [8.0, 6.0]),
        (None, [1.0, 0.0]),
        ([1.0, 0.0], [-2.0, 0.0]),
        ([1.0, 0.0], None),
    ]
    df = spark.createDataFrame(pairs, "a array<float>, b array<float>")
    for partitioned_df in (df, df.coalesce(1)):
        scores = [
            score
            for (score,) in values(
                partitioned_df.select(F.round(cosine_similarity(df.a, df.b), 9))
            )
        ]
        assert scores == [0.96, None, -1.0, None]


def test_is_json_object_rejects_body_that_closes_wrapper_array(spark):
    # These response bodies are intentionally invalid.
    invalid_cases = dict.fromkeys(
        ['{"results":[{"c":1}]}],"x":[1', '{},{}],"x":[1', "{},{}", "", "null"], False
    )
    assert_column_mapping(
        spark, is_json_object, {'{"results":[{"c":1}]}': True} | invalid_cases
    )

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit, parse_json

from airstrata.functions import clock, json_values, text
from airstrata.functions.clock import HOUR, MICROSECOND, MINUTE, at
from airstrata.functions.numeric import exceeds
from tests.rows import hour


@pytest.fixture
def evaluate(spark):
    return lambda *expressions: list(spark.range(1).select(*expressions).first())


def test_elapsed_floors_positive_and_negative_durations(evaluate):
    end_times = [
        hour(0) + offset
        for offset in (-MICROSECOND, MINUTE - MICROSECOND, MINUTE, -HOUR)
    ]
    elapsed_minutes = [clock.elapsed(at(hour(0)), at(end), MINUTE) for end in end_times]
    assert evaluate(*elapsed_minutes) == [-1, 0, 1, -60]


def test_elapsed_ignores_dst_in_session_time_zone(evaluate):
    assert evaluate(
        clock.elapsed(at(date(2025, 3, 9)), at(date(2025, 3, 10)), HOUR)
    ) == [24]


def test_nonexistent_and_ambiguous_local_times_use_pre_transition_offset(evaluate):
    nonexistent = datetime(2025, 3, 30, 2, 30)
    ambiguous = datetime(2025, 10, 26, 2, 30)
    actual = evaluate(clock.to_utc(at(nonexistent)), clock.to_utc(at(ambiguous)))
    assert actual == [nonexistent - HOUR, ambiguous - 2 * HOUR]
    assert (
        evaluate(*(clock.to_local(at(ambiguous - n * HOUR)) for n in (1, 2)))
        == [ambiguous] * 2
    )


def test_seasons_and_weekends_use_local_date(evaluate):
    local_friday = at(datetime(2025, 2, 28, 22))
    local_saturday = at(datetime(2025, 2, 28, 23))
    assert evaluate(*map(clock.season, (local_friday, local_saturday))) == [
        "winter",
        "spring",
    ]
    assert evaluate(*map(clock.is_weekend, (local_friday, local_saturday))) == [
        False,
        True,
    ]


def test_month_chunks_may_be_partial_at_both_ends():
    start, end = date(2024, 12, 15), date(2025, 2, 2)
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    expected = [(start, january), (january, february), (february, end)]
    assert clock.month_chunks(start, end) == expected
    assert clock.month_chunks(january, february) == [(january, february)]
    assert clock.month_chunks(end, start) == []


def test_json_accessors_do_not_coerce_types(evaluate):
    documents = [
        parse_json(lit(json.dumps(v))) for v in (5, 5.5, "5", "1e2", True, None, [5])
    ]
    assert evaluate(*map(json_values.as_integer, documents)) == [5] + [None] * 6
    assert evaluate(*map(json_values.as_number, documents)) == [5.0, 5.5] + [None] * 5
    assert (
        evaluate(*map(json_values.as_measurement, documents))
        == [5.0, 5.5, 5.0] + [None] * 4
    )
    assert (
        evaluate(*map(json_values.as_string, documents))
        == [None, None, "5", "1e2"] + [None] * 3
    )


def test_pollutant_names_are_normalized_to_codes(evaluate):
    raw_names = [lit(name) for name in ("PM2.5", " NO₂\t", "o_3", "µ")]
    assert evaluate(*map(text.pollutant_code, raw_names)) == ["pm25", "no2", "o3", ""]


def test_exceeds_tolerates_floating_point_error(evaluate):
    means = [lit(mean) for mean in (49.0, 50.0, 50.0000000001, 50.000001)]
    assert evaluate(*(exceeds(mean, 50.0) for mean in means)) == [
        False,
        False,
        False,
        True,
    ]

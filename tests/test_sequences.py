"""Bucketed sequence operators equal their single-partition definitions."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from compare import spark_rows
from pluvio.functions.calendar import MICROS_PER_HOUR, MICROS_PER_MINUTE
from pluvio.operators import sequences as S
from pluvio.sources.tables import READINGS

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 3 * 24 * 60), st.integers(0, 3)),
    min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1]),
)


def _frame(spark, rows):
    data = [(s, v, BASE + dt.timedelta(minutes=m), None) for s, m, v in rows]
    return spark.createDataFrame(data, READINGS)


@settings(max_examples=8, deadline=None)
@given(rows_strategy)
def test_bucket_width_does_not_change_results(spark, rows):
    df = _frame(spark, rows)
    year = 366 * 24 * MICROS_PER_HOUR
    for small in (MICROS_PER_HOUR, 7 * MICROS_PER_MINUTE):
        assert spark_rows(S.reporting_gaps(df, 60, small)) == spark_rows(S.reporting_gaps(df, 60, year))
        assert spark_rows(S.rain_events(df, 30, small)) == spark_rows(S.rain_events(df, 30, year))
        assert spark_rows(S.repeated_value_runs(df, 2, small)) == spark_rows(S.repeated_value_runs(df, 2, year))


def test_rain_events_gap_is_inclusive(spark):
    rows = [("A", 0, 1), ("A", 30, 1), ("A", 61, 2), ("A", 200, 0)]
    ev = [(r.event_start, r.n_wet, r.total_value) for r in S.rain_events(_frame(spark, rows), 30).orderBy("event_start").collect()]
    assert [(n, t) for _, n, t in ev] == [(2, 2), (1, 2)]


def test_rolling_window_crosses_midnight(spark):
    from pluvio.functions.calendar import LOCAL

    late = LOCAL.local_datetime("2024-06-01", 23, 30)
    rows = [("A", 1, late, None), ("A", 5, late + dt.timedelta(minutes=40), None)]
    df = spark.createDataFrame(rows, READINGS)
    got = {r.local_date.isoformat(): r.max_sum for r in S.max_rolling_intensity(df, 60).collect()}
    assert got == {"2024-06-01": 6, "2024-06-02": 5}


def test_rolling_sums_only_add_readings(spark, capsys):
    # A frame that also loses readings is summed up anew for each row, which takes too long for a busy gauge.
    rows = _frame(spark, [("A", 0, 1), ("A", 30, 2), ("A", 60, 4), ("A", 61, 1)])
    best = S.max_rolling_intensity(rows, 60)
    assert [(r.max_sum, r.window_start.minute) for r in best.collect()] == [(7, 30)]
    best.explain()
    plan = capsys.readouterr().out
    assert "unboundedpreceding" in plan and "RangeFrame, currentrow" not in plan


def test_spans_put_time_slots_in_order_not_readings(spark, monkeypatch):
    # Two hours with a reading every second, and one reading five hours later.
    seconds = [*range(7200), 25200]
    rows = spark.createDataFrame([("K1", 1, BASE + dt.timedelta(seconds=s), None) for s in seconds], READINGS)
    ordered, merge = [], S.merge_spans
    monkeypatch.setattr(S, "merge_spans", lambda spans, *how: ordered.append(spans.count()) or merge(spans, *how))
    got = [(r.span_end - r.span_start, r.n_readings, r.total_value) for r in S.reading_spans(rows, 60).orderBy("span_start").collect()]
    assert got == [(dt.timedelta(seconds=7199), 7200, 7200), (dt.timedelta(0), 1, 1)]
    assert ordered and max(ordered) <= 4

"""Compare sessionization with a sequential scan of the sorted events."""

import random
from itertools import accumulate

from quotelake.operators.sessions import build_sessions, with_session
from tests.builders import at, make_dataframe
from tests.comparison import assert_same_rows

GAP_SECONDS = 600


def test_gap_equal_to_timeout_does_not_end_session(spark):
    gaps_us = random.Random(6).choices(
        [0, 1, 599_999_999, 600_000_000, 600_000_001], k=300
    )
    times = [at(microseconds=offset) for offset in accumulate(gaps_us)]
    sessions = [[times[0]]]
    for time in times[1:]:
        if (time - sessions[-1][-1]).total_seconds() > GAP_SECONDS:
            sessions.append([])
        sessions[-1].append(time)

    schema = {"key": "string", "time": "timestamp_ntz"}
    events_df = make_dataframe(
        spark, schema, ({"key": None, "time": time} for time in times)
    )
    assert_same_rows(
        build_sessions(events_df, ["key"], "time", GAP_SECONDS),
        [(None, session[0], session[-1]) for session in sessions],
    )
    assert_same_rows(
        with_session(events_df, ["key"], "time", GAP_SECONDS),
        [
            (None, time, session[0], session[-1])
            for session in sessions
            for time in session
        ],
    )

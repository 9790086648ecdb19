from tests.support import at, create_df, collect_sorted_rows
from tremorlake.analyses.visits import build_visitor_sessions
from tremorlake.schemas import FORM_SCHEMA, REQUEST_SCHEMA

HALF_HOUR_SECONDS = 1800


def compute_sessions(spark, forms: list[tuple], lookups: list[tuple]) -> list[tuple]:
    """Sessionize form and lookup logs, each given as (seconds, visitor, region, year) tuples."""
    form_rows = [
        (i, at(seconds), *fields, "5") for i, (seconds, *fields) in enumerate(forms)
    ]
    lookup_rows = [
        (i, at(seconds), *fields) for i, (seconds, *fields) in enumerate(lookups)
    ]
    log_dfs = create_df(spark, form_rows, FORM_SCHEMA), create_df(
        spark, lookup_rows, REQUEST_SCHEMA
    )
    return collect_sorted_rows(build_visitor_sessions(*log_dfs))


def test_session_ends_only_when_gap_exceeds_30_minutes(spark):
    lookups = [(i * HALF_HOUR_SECONDS, 1, "", "") for i in range(100)] + [
        (0, None, "Arda", "2019")
    ]
    after_timeout = 100 * HALF_HOUR_SECONDS + 1e-6
    assert compute_sessions(spark, [(after_timeout, 1, None, None)], lookups) == [
        (1, at(0), at(99 * HALF_HOUR_SECONDS), 0, 100, 0),
        (1, at(after_timeout), at(after_timeout), 1, 0, 0),
    ]


def test_own_lookups_require_earlier_accepted_form_in_same_session(spark):
    forms = [(10, 1, "Tarn_Hollow", "02019x")] * 2 + [(10, 1, "Bel", "x")]
    own_lookups = [(11, 1, "Tarn_Hollow", "2019"), (1805, 1, "Tarn", "Hollow_2019")]
    unmatched_lookups = [
        (10, 1, "Tarn_Hollow", "2019"),
        (12, 1, "Tarn_Hollow", "02019"),
        (12, 1, "Bel", "x"),
    ]
    other_session_lookups = [
        (9000, 1, "Tarn_Hollow", "2019"),
        (11, 2, "Tarn_Hollow", "2019"),
    ]
    sessions = compute_sessions(
        spark, forms, own_lookups + unmatched_lookups + other_session_lookups
    )
    assert [row[3:] for row in sessions] == [(3, 5, 2), (0, 1, 0), (0, 1, 0)]

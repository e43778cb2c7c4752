"""Per-row watermarks equal their definition on random rows, whatever the arrival ranges."""

from hypothesis import given, settings
from hypothesis import strategies as st

from termpulse.operators.windows import late_rows

from .helpers import posts

ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 600)), st.integers(0, 40)),
    min_size=1,
    max_size=40,
)


def brute_force_late(rows, lateness):
    late = []
    for i, (ts, ra) in enumerate(rows):
        if ts is None:
            continue
        earlier = [t for t, r in rows if t is not None and r < ra]
        if earlier and ts < max(earlier) - lateness:
            late.append(i)
    return sorted(late)


@settings(max_examples=20, deadline=None)
@given(ROWS, st.sampled_from([1, 2, 5]), st.sampled_from([0, 30, 120]))
def test_late_rows_match_definition(spark, rows, buckets, lateness):
    # Made-up posts: event time and arrival time in seconds, arrival times often tied.
    df = posts(spark, [(i, ts, "x", "en", ra) for i, (ts, ra) in enumerate(rows)])
    got = sorted(r.post_id for r in late_rows(df, lateness, buckets=buckets).collect())
    assert got == brute_force_late(rows, lateness)

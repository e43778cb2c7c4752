"""Folding feed results in any batches, order and repetition gives the same state."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from termpulse.operators import leaderboard
from termpulse.schemas import RESULTS

KEYS = st.lists(
    st.tuples(st.sampled_from(["f", "g"]), st.integers(1, 6), st.integers(0, 2), st.sampled_from(["a", "b", "c"])),
    min_size=1,
    max_size=18,
    unique_by=lambda k: (k[0], k[1], k[2]),
)


def _df(spark, rows):
    # Made-up results; a record's fields are derived from its key so replays are identical.
    data = [
        (f, seq, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seq), pos, n, n.upper(), (seq * 7 + pos) % 10 / 10, seq + pos, "i", None)
        for f, seq, pos, n in rows
    ]
    return spark.createDataFrame(data, RESULTS)


def _rating(key):
    return (key[0] * 7 + key[1]) % 10 / 10


def brute_force(rows):
    out = {}
    for f, n in {(r[0], r[3]) for r in rows}:
        mine = sorted((seq, pos) for ff, seq, pos, nn in rows if ff == f and nn == n)
        last = mine[-1]
        prev = mine[-2] if len(mine) > 1 else None
        out[(f, n)] = (_rating(last), None if prev is None else _rating(prev), last[0])
    return out


@settings(max_examples=15, deadline=None)
@given(KEYS, st.randoms(use_true_random=False))
def test_state_merge_is_order_free(spark, rows, rnd):
    order = rows[:]
    rnd.shuffle(order)
    replay = [rnd.choice(rows)] if rows else []
    cut = rnd.randint(0, len(order))
    batches = [order[:cut], replay + order[cut:], replay]
    state = None
    for b in batches:
        if b:
            state = leaderboard.merge_state(state, _df(spark, b)).cache()
    got = {(r.feed, r.term_id): (r.rating, r.prev_rating, r.last_seq) for r in state.collect()}
    assert got == brute_force(rows)

"""The per-key choice against a brute-force Python choice on generated rows with nulls, ties and copies."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from mailflow.operators.dedup import first_per_key, newest, oldest

UTC = dt.timezone.utc
TIMES = [dt.datetime(2026, 1, 5, 10, m, tzinfo=UTC) for m in range(3)]
ROW = st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(TIMES + [None]),
                st.sampled_from(["x", "y", None]), st.sampled_from([1, 2, None]))


def _null_first(v):
    return (v is not None, v)


def _oldest_order(r):
    return _null_first(r[1]), _null_first(r[2]), _null_first(r[3])


def _newest_order(r):
    return (r[1] is None, -(r[1].timestamp() if r[1] else 0)) + _oldest_order(r)


def brute(rows, newest_first):
    """Per key, the row a person would pick by sorting the key's rows."""
    order = _newest_order if newest_first else _oldest_order
    return {key: min((r for r in rows if r[0] == key), key=order) for key in {r[0] for r in rows}}


def _naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts is not None else None


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=25))
def test_first_and_newest_match_brute_force(spark, rows):
    rows = rows + rows[:3]
    df = spark.createDataFrame(rows, "k string, ts timestamp, s string, n int")
    for newest_first in (False, True):
        order = [newest("ts")] if newest_first else [oldest("ts")]
        got = {r.k: (r.k, r.ts, r.s, r.n) for r in first_per_key(df, ["k"], order, ["ts", "s", "n"]).collect()}
        want = {k: (k, _naive(v[1]), v[2], v[3]) for k, v in brute(rows, newest_first).items()}
        assert got == want

import math
from datetime import datetime, timezone


def to_utc(ts):
    if isinstance(ts, datetime) and ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts


def rows_of(df):
    return [{k: to_utc(v) for k, v in r.asDict().items()} for r in df.collect()]


def close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(got, want, keys, cols):
    """Compare two lists of dict rows keyed by ``keys`` on ``cols``."""
    g = {tuple(r[k] for k in keys): r for r in got}
    w = {tuple(r[k] for k in keys): r for r in want}
    assert len(g) == len(got), "duplicate keys in result"
    missing, extra = set(w) - set(g), set(g) - set(w)
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
    bad = [(k, c, g[k][c], w[k][c]) for k in w for c in cols if not close(g[k][c], w[k][c])]
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:3]}"

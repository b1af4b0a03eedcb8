"""Row comparison between a Spark result and a DuckDB result."""

import datetime
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_rows_match(spark_rows, duck_rows, ordered=False, rel=1e-9, columns=None):
    got = [tuple(_norm(v) for v in r) for r in spark_rows]
    want = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: width {len(g)} != {len(w)}"
        for j, (a, b) in enumerate(zip(g, w)):
            name = columns[j] if columns else j
            assert _close(a, b, rel), f"row {i} column {name}: {a!r} != {b!r}\n got {g}\nwant {w}"

"""Order-insensitive comparison of Spark rows with DuckDB rows."""

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) if not isinstance(v, tuple)
                 else (False, "t", str(v)) for v in row)


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, con, sql, ordered=False):
    got = [tuple(r) for r in spark_df.collect()]
    want = con.execute(sql).fetchall()
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        g, w = [tuple(_norm(v) for v in r) for r in got], [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = normalize(got), normalize(want)
    for a, b in zip(g, w):
        assert _close(a, b), f"{a} != {b}"


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-5):
                return False
        elif x != y:
            return False
    return True

"""Row-set comparison helpers that treat NaN as equal to NaN and compare doubles with a tolerance."""

from __future__ import annotations

import math


def keyed(rows, key, columns):
    out = {}
    for r in rows:
        k = tuple(r[c] for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = tuple(r[c] for c in columns)
    return out


def same_value(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same(actual_rows, expected_rows, key, columns):
    a = keyed(actual_rows, key, columns)
    e = keyed(expected_rows, key, columns)
    missing = set(e) - set(a)
    extra = set(a) - set(e)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    bad = [(k, a[k], e[k]) for k in e if not all(same_value(x, y) for x, y in zip(a[k], e[k]))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"

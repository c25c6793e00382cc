"""Small tables for the tests, and comparing rows."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, date):
        return ("date", v.isoformat())
    if v is None:
        return ("null",)
    return ("str", str(v))


def _key(row):
    # Rows sort on their normalised values with numbers rounded, so that tiny
    # floating differences do not change the pairing.
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "num":
            out.append(("num", round(n[1], 6)))
        else:
            out.append(n)
    return tuple(out)


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9):
    """Compare two lists of row tuples as multisets, with a float tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted((tuple(r) for r in actual), key=_key)
    e = sorted((tuple(r) for r in expected), key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            na, ne = _norm(va), _norm(ve)
            if na[0] == "num" and ne[0] == "num":
                assert math.isclose(na[1], ne[1], rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert na == ne, (ra, re_)


def raw_table(spark, name: str, rows: list[dict]):
    """A raw table ``name`` from a few hand-written rows; unnamed fields are ``NULL``.

    ``n_fields`` defaults to the export's normal width, so only rows that test
    a short or long line need to give it.
    """
    from ripple.sources.tables import SCHEMAS

    width = {"incidents": 135, "price_bars": 7, "listings": 12, "reviews": 6}
    schema = SCHEMAS[name]
    data = []
    for r in rows:
        r = dict(r)
        if "n_fields" in schema.fieldNames():
            r.setdefault("n_fields", width[name])
        data.append(tuple(r.get(f) for f in schema.fieldNames()))
    return spark.createDataFrame(data, schema)


def rows_of(df, *cols):
    """The rows of ``df`` (optionally only ``cols``) as sorted tuples."""
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=_key)

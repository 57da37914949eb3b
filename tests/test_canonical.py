"""Canonical text against a plain-Python statement of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import types as T

from shipshape.functions.canonical import canonicalize_columns


def py_decimal(d: Decimal) -> str:
    s = format(d, "f")
    if "." in s:
        s = s.rstrip("0").rstrip(".")
    return "0" if s in ("-0", "") else s


def py_double(x: float):
    if x is None or x != x or x in (float("inf"), float("-inf")):
        return None
    return "0" if x == 0 else "%.10g" % x


def py_string(s: str):
    if s is None:
        return None
    t = s.rstrip()
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        sign = "-" if t.startswith("-") else ""
        body = t.lstrip("+-")
        whole, _, frac = body.partition(".")
        whole = whole.lstrip("0") or "0"
        frac = frac.rstrip("0")
        out = whole + ("." + frac if frac else "")
        return "0" if out == "0" else sign + out
    return t


def test_canonical_text_matches_rules(spark):
    schema = T.StructType([
        T.StructField("d", T.DecimalType(12, 2)), T.StructField("w", T.DecimalType(38, 18)),
        T.StructField("x", T.DoubleType()), T.StructField("s", T.StringType()), T.StructField("b", T.BinaryType()),
        T.StructField("n", T.TimestampNTZType()), T.StructField("z", T.TimestampType()), T.StructField("i", T.LongType()),
    ])
    # Made-up values for the test, including odd ones: zeros, signs, huge and tiny numbers,
    # numeric-looking text, trailing tabs and line breaks, Unicode, NULLs.
    rows = [
        (Decimal("75000.00"), Decimal("12345678901234567890.123000000000000000"), 1e40, "007.50", b"\x00\xff",
         dt.datetime(2024, 1, 2, 3, 4, 5, 6), dt.datetime(2024, 6, 1, 12, 0, 0, 123456, tzinfo=dt.timezone.utc), 0),
        (Decimal("0.00"), Decimal("-0.000000000000000001"), 0.0001, "  abc \t\r\n", b"", None, None, -5),
        (Decimal("-0.50"), Decimal("0"), 12345678901.0, "+5", None, dt.datetime(1999, 12, 31, 23, 59, 59), None, None),
        (None, None, float("nan"), "-0.00", b"\x10", None, None, 9223372036854775807),
        (Decimal("10.10"), Decimal("1.5"), float("-inf"), "straße ", b"ab", None, None, 1),
        (Decimal("1.00"), Decimal("2"), 3.14159265358979, "1e5", b"c", None, None, 2),
        (Decimal("2.00"), Decimal("3"), 1e-5, None, b"d", None, None, 3),
    ]
    got = canonicalize_columns(spark.createDataFrame(rows, schema)).collect()
    for r, g in zip(rows, got):
        assert g["d"] == (py_decimal(r[0]) if r[0] is not None else None)
        assert g["w"] == (py_decimal(r[1]) if r[1] is not None else None)
        assert g["x"] == py_double(r[2])
        assert g["s"] == py_string(r[3])
        assert g["b"] == (r[4].hex() if r[4] is not None else None)
        assert g["n"] == (r[5].strftime("%Y-%m-%d %H:%M:%S.%f") if r[5] else None)
        assert g["z"] == (r[6].astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f") if r[6] else None)
        assert g["i"] == (str(r[7]) if r[7] is not None else None)


def test_utc_text_ignores_session_zone(spark):
    schema = T.StructType([T.StructField("z", T.TimestampType())])
    value = dt.datetime(2024, 3, 10, 6, 30, tzinfo=dt.timezone.utc)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = canonicalize_columns(spark.createDataFrame([(value,)], schema)).collect()[0]["z"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == "2024-03-10 06:30:00.000000"

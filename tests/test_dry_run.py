"""The trial load of all tables, against a plain version with exact fractions."""

from __future__ import annotations

import datetime as dt
import re
from fractions import Fraction

import pytest

from shipshape.operators.dry_run import dry_run

RANGES = {"TINYINT": (0, 255), "SMALLINT": (-(2**15), 2**15 - 1), "INT": (-(2**31), 2**31 - 1), "BIGINT": (-(2**63), 2**63 - 1)}


def faults(value, type_text):
    """(unconvertible, overflow, rounded, too long) of one stored text."""
    name, sizes = (type_text or "").split("(")[0].strip().upper(), [int(n) for n in re.findall(r"\d+", (type_text or "").partition("(")[2])]
    text = value.strip()
    if name in RANGES or name == "DECIMAL":
        if not re.fullmatch(r"[+-]?[0-9]+([.][0-9]+)?", text):
            return True, False, False, False
        p, s = (sizes + [0])[:2] if name == "DECIMAL" and sizes else (18, 0)
        top = Fraction(10) ** (p - s) - Fraction(1, 10**s)
        low, high = RANGES.get(name, (-top, top))
        x = Fraction(text)
        return False, not low <= x <= high, (x * 10**s).denominator != 1, False
    if name in ("DATE", "DATETIME", "DATETIME2"):
        try:
            dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d")
            return not re.fullmatch(r"[0-9-]{10}( [0-9:]{8})?", text), False, False, False
        except ValueError:
            return True, False, False, False
    return False, False, False, name in ("NVARCHAR", "VARCHAR") and bool(sizes) and len(value) > sizes[0]


def test_values_at_the_limits(spark):
    """Invented values next to the limits of each type."""
    cases = {"TINYINT": ["0", "-0", "-0.5", "255", "255.5", "256"], "INT": ["2147483647", "2147483647.2", "-2147483648", "-2147483649", "1e5", " 7 "],
             "DECIMAL(5,2)": ["999.99", "999.990", "999.991", "-1000", "0999.5", "1.005"], "DECIMAL(2,2)": ["0.99", "0.995", "1"], "BIGINT": ["9" * 40],
             "datetime2": ["2024-02-29", "2023-02-29", "2024-01-01 23:59:59", "2024-01-01 24:00:00", "2024-1-1"], "NVARCHAR(3)": ["abc", "abc ", "é😀x"]}
    rows = spark.createDataFrame([("D", "O", f"T{i}", 1, [("C", v)]) for i, values in enumerate(cases.values()) for v in values],
                                 "database_name string, owner string, table_name string, row_scn long, cells array<struct<column_name:string,value:string>>")
    mappings = spark.createDataFrame([("D", f"T{i}", "C", "X", "C", kind, "Y", True) for i, kind in enumerate(cases)],
                                     "source_database string, source_table string, source_column string, target_table string, target_column string, "
                                     "target_type string, target_nullable string, approved boolean")
    found = {r["target_type"]: tuple(r[7:11]) for r in dry_run(mappings, rows).collect()}
    assert found == {kind: tuple(sum(f) for f in zip(*(faults(v, kind) for v in values))) for kind, values in cases.items()}

"""Target type text (T-SQL spelling) and the Spark types that stand for it."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

_TYPE_RE = re.compile(r"^\s*([A-Za-z][A-Za-z0-9_ ]*?)\s*(?:\(\s*([^)]*)\s*\))?\s*$")

# Target type names by validation group; the group decides which column checks run.
NUMERIC_TYPES = ("BIGINT", "INT", "INTEGER", "SMALLINT", "TINYINT", "DECIMAL", "NUMERIC",
                 "FLOAT", "REAL", "MONEY", "SMALLMONEY")
STRING_TYPES = ("NVARCHAR", "VARCHAR", "CHAR", "NCHAR", "TEXT", "NTEXT", "XML", "UNIQUEIDENTIFIER",
                "SQL_VARIANT", "GEOGRAPHY", "GEOMETRY", "HIERARCHYID")
DATE_TYPES = ("DATETIME2", "DATETIMEOFFSET", "DATETIME", "SMALLDATETIME", "DATE", "TIME")
BINARY_TYPES = ("VARBINARY", "BINARY", "IMAGE")


@dataclass(frozen=True)
class TargetType:
    """A parsed target type such as ``DECIMAL(12,2)`` or ``NVARCHAR(MAX)``."""

    name: str
    args: tuple[str, ...]

    @property
    def length(self) -> int | None:
        """Character or byte limit of a sized string or binary type; None for MAX or unsized."""
        if self.name in ("NVARCHAR", "VARCHAR", "CHAR", "NCHAR", "VARBINARY", "BINARY") and self.args:
            arg = self.args[0].upper()
            return None if arg == "MAX" else int(arg)
        return None

    @property
    def precision_scale(self) -> tuple[int, int] | None:
        if self.name in ("DECIMAL", "NUMERIC"):
            p = int(self.args[0]) if self.args else 18
            s = int(self.args[1]) if len(self.args) > 1 else 0
            return p, s
        if self.name == "MONEY":
            return 19, 4
        if self.name == "SMALLMONEY":
            return 10, 4
        return None

    @property
    def group(self) -> str:
        if self.name in NUMERIC_TYPES:
            return "numeric"
        if self.name in STRING_TYPES:
            return "string"
        if self.name in DATE_TYPES:
            return "date"
        if self.name in BINARY_TYPES:
            return "binary"
        return "other"

    def spark_type(self) -> T.DataType:
        """The Spark type that holds values of this target type."""
        name = self.name
        if name == "BIGINT":
            return T.LongType()
        if name in ("INT", "INTEGER"):
            return T.IntegerType()
        if name in ("SMALLINT", "TINYINT"):
            return T.ShortType()
        if name == "BIT":
            return T.BooleanType()
        if self.precision_scale:
            p, s = self.precision_scale
            return T.DecimalType(min(p, 38), min(s, 38))
        if name == "FLOAT":
            return T.DoubleType()
        if name == "REAL":
            return T.FloatType()
        if name in ("DATETIME2", "DATETIME", "SMALLDATETIME"):
            return T.TimestampNTZType()
        if name == "DATETIMEOFFSET":
            return T.TimestampType()
        if name == "DATE":
            return T.DateType()
        if name in BINARY_TYPES:
            return T.BinaryType()
        return T.StringType()


def parse_target_type(text: str | None) -> TargetType | None:
    """Parse type text like ``'DECIMAL(38,20)'``; None for NULL or blank text."""
    if text is None or not text.strip():
        return None
    m = _TYPE_RE.match(text)
    if not m:
        return TargetType(text.strip().upper(), ())
    args = tuple(a.strip() for a in m.group(2).split(",")) if m.group(2) else ()
    return TargetType(m.group(1).strip().upper(), args)


def spark_type_name(dtype: T.DataType) -> str:
    """Short SQL name of a Spark type, e.g. ``decimal(12,2)`` or ``timestamp_ntz``."""
    return dtype.simpleString()

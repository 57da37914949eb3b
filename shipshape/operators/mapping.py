"""Column mappings: which source column goes to which target column, as which type.

A table's mapping has at most one row per source column, so it is small and is
collected to build one ``select``; the table's rows never leave the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.functions.canonical import quote
from shipshape.functions.types import TargetType, parse_target_type


@dataclass(frozen=True)
class ColumnMap:
    """One approved mapping of a source column to a target column."""

    mapping_id: int
    source_column: str
    target_column: str
    source_type: str | None
    target_type_text: str | None
    target_nullable: bool

    @property
    def target_type(self) -> TargetType | None:
        return parse_target_type(self.target_type_text)

    @property
    def group(self) -> str:
        t = self.target_type
        return t.group if t else "other"


def usable_mappings(mappings: DataFrame) -> DataFrame:
    """Approved mappings with a target column that is not NULL or blank."""
    return mappings.filter(
        (F.col("approved") == F.lit(True))
        & F.col("target_column").isNotNull()
        & (F.trim(F.col("target_column")) != "")
    )


def table_mapping(mappings: DataFrame, source_table: str, target_table: str | None = None,
                  source_database: str | None = None) -> list[ColumnMap]:
    """The usable mapping of one source table, in mapping_id order."""
    m = usable_mappings(mappings).filter(F.col("source_table") == source_table)
    if target_table is not None:
        m = m.filter(F.col("target_table") == target_table)
    if source_database is not None:
        m = m.filter(F.col("source_database") == source_database)
    rows = (m.select("mapping_id", "source_column", "target_column", "source_type", "target_type",
                     "target_nullable").orderBy("mapping_id").collect())
    return [ColumnMap(r["mapping_id"], r["source_column"], r["target_column"].strip(), r["source_type"],
                      r["target_type"], (r["target_nullable"] or "Y").strip().upper() != "N")
            for r in rows]


def apply_mapping(df: DataFrame, mapping: list[ColumnMap]) -> DataFrame:
    """Keep the mapped source columns, renamed to their target names; values unchanged."""
    missing = [m.source_column for m in mapping if m.source_column not in df.columns]
    if missing:
        raise ValueError(f"mapped source columns missing: {missing}")
    return df.selectExpr(*[f"{quote(m.source_column)} AS {quote(m.target_column)}" for m in mapping])


def scan_columns(df: DataFrame, mapping: list[ColumnMap]) -> DataFrame:
    """Keep the mapped source columns under their source names."""
    missing = [m.source_column for m in mapping if m.source_column not in df.columns]
    if missing:
        raise ValueError(f"mapped source columns missing: {missing}")
    return df.selectExpr(*[quote(m.source_column) for m in mapping])

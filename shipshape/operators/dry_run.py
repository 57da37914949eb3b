"""A trial of a load without writing anything: how many values of every mapped column the target would refuse or change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.operators.cells import TABLE
from shipshape.operators.mapping import usable_mappings

# The smallest and largest value of each whole-number type, without signs; '' stands for zero.
RANGES = {"TINYINT": ("", "255"), "SMALLINT": ("32768", "32767"), "INT": ("2147483648", "2147483647"), "BIGINT": ("9223372036854775808", "9223372036854775807")}
COUNTERS = ["null_rows", "unconvertible_rows", "overflow_rows", "rounded_rows", "too_long_rows"]


def typed_columns(mappings: DataFrame) -> DataFrame:
    """The usable mappings with what their target type allows: ``digits`` before and ``scale`` after the point, or ``low`` and ``high``, or ``most`` characters."""
    size = r"'^ *[A-Za-z0-9_]+ *[(] *([0-9]+) *(?:, *([0-9]+) *)?[)]'"
    bounds = "CASE kind " + " ".join(f"WHEN '{k}' THEN struct('{low}' AS low, '{high}' AS high)" for k, (low, high) in RANGES.items()) + " END"
    return (usable_mappings(mappings).where("trim(target_table) <> ''")
            .selectExpr("source_database AS database_name", "source_table AS table_name", "source_column AS column_name", "target_type",
                        "coalesce(upper(trim(target_nullable)) = 'N', false) AS required", "upper(trim(split(coalesce(target_type, ''), '[(]')[0])) AS kind",
                        f"int(nullif(regexp_extract(target_type, {size}, 1), '')) AS first", f"int(nullif(regexp_extract(target_type, {size}, 2), '')) AS second")
            .selectExpr("*", f"{bounds} AS bounds", "IF(kind = 'DECIMAL', coalesce(second, 0), 0) AS scale",
                        "IF(kind = 'DECIMAL', coalesce(first, 18) - coalesce(second, 0), NULL) AS digits", "IF(kind IN ('NVARCHAR', 'VARCHAR'), first, NULL) AS most"))


def judged(values: DataFrame) -> DataFrame:
    """``values`` with a boolean for each way in which the target would refuse or change them.

    Numbers are compared as digits, since they may be longer than any Spark number.
    """
    parts = (values.withColumn("text", F.expr(r"regexp_replace(value, '(?U)^\\s+|\\s+$', '')"))
             .withColumn("numeric", F.expr("bounds IS NOT NULL OR digits IS NOT NULL"))
             .withColumn("number", F.expr("numeric AND text RLIKE '^[+-]?[0-9]+([.][0-9]+)?$'"))
             .withColumn("whole", F.expr("regexp_extract(text, '^[+-]?0*([0-9]*)', 1)"))
             .withColumn("decimals", F.expr("regexp_extract(text, '[.]([0-9]*?)0*$', 1)"))
             .withColumn("bound", F.expr("IF(text LIKE '-%', bounds.low, bounds.high)")))
    beyond = ("IF(digits IS NULL, length(whole) > length(bound) OR (length(whole) = length(bound) AND (whole > bound OR (whole = bound AND decimals <> ''))), "
              "length(whole) > digits OR (whole = repeat('9', digits) AND length(decimals) > scale AND startswith(decimals, repeat('9', scale))))")
    date = "text RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$' AND try_cast(text AS TIMESTAMP_NTZ) IS NOT NULL"
    return parts.selectExpr(*TABLE, "column_name", f"(numeric AND NOT number) OR (kind IN ('DATE', 'DATETIME', 'DATETIME2') AND NOT ({date})) AS unconvertible",
                            f"number AND {beyond} AS overflow", "number AND length(decimals) > scale AS rounded", "coalesce(length(value) > most, false) AS too_long")


def dry_run(mappings: DataFrame, rows: DataFrame) -> DataFrame:
    """One row for every mapped column of every table in ``rows``, with the number of its rows and COUNTERS.

    A column fails if any value is missing where it must not be, cannot be converted, is out of range or too long.
    """
    columns = typed_columns(mappings)
    tables = rows.groupBy(*TABLE).agg(F.count("*").alias("rows_checked"))
    values = rows.selectExpr(*TABLE, "inline(cells)").where("value IS NOT NULL").join(columns, ["database_name", "table_name", "column_name"])
    found = judged(values).groupBy(*TABLE, "column_name").agg(F.count("*").alias("filled"), *(
        F.expr(f"count_if({name})").alias(f"{name}_rows") for name in ("unconvertible", "overflow", "rounded", "too_long")))
    counted = tables.join(columns, ["database_name", "table_name"]).join(found, [*TABLE, "column_name"], "left").fillna(0, ["filled", *COUNTERS[1:]])
    return counted.withColumn("null_rows", F.expr("IF(required, rows_checked - filled, 0)")).selectExpr(
        *TABLE, "column_name", "target_type", "rows_checked", *COUNTERS, "IF(null_rows + unconvertible_rows + overflow_rows + too_long_rows > 0, 'FAIL', 'PASS') AS status")

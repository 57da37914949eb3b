"""Order-free checksums and reproducible key samples built on SHA-256 (SQL text)."""

from __future__ import annotations

from pyspark.sql import types as T

from shipshape.functions.canonical import canonical_sql, quote

# Hex digits of a SHA-256 taken as a hash: 60 bits, so a sum over 10^18 rows
# still fits a decimal(38,0).
HASH_HEX_DIGITS = 15


def framed_sql(text: str) -> str:
    """One value's part of a row string: 'N;' for NULL, else '<length>:<text>;'.

    The length prefix keeps the row string unambiguous whatever the values contain.
    """
    return f"coalesce(concat(CAST(length({text}) AS STRING), ':', {text}, ';'), 'N;')"


def sha_prefix_sql(text: str) -> str:
    """The first 15 hex digits of the SHA-256 of the text's UTF-8 bytes, as a bigint."""
    return f"CAST(conv(substring(sha2({text}, 256), 1, {HASH_HEX_DIGITS}), 16, 10) AS BIGINT)"


def row_string_sql(columns: list[tuple[str, T.DataType]]) -> str:
    """The framed canonical row string over the listed (name, type) columns, in order."""
    return "concat(" + ", ".join(framed_sql(canonical_sql(quote(c), t)) for c, t in columns) + ")"


def row_hash_sql(columns: list[tuple[str, T.DataType]]) -> str:
    """Row hash of the canonical row string; summed it gives an order-free checksum."""
    return sha_prefix_sql(row_string_sql(columns))


def checksum_agg_sql(columns: list[tuple[str, T.DataType]], name: str = "checksum") -> str:
    """Exact sum of row hashes, as an aggregate."""
    return f"sum(CAST({row_hash_sql(columns)} AS DECIMAL(38,0))) AS {name}__sum"


def checksum_text_sql(count: str, hash_sum: str) -> str:
    """'<row count>:<sum of row hashes>' in decimal digits (sum 0 for an empty table)."""
    return f"concat(CAST({count} AS STRING), ':', CAST(coalesce({hash_sum}, CAST(0 AS DECIMAL(38,0))) AS STRING))"


def key_sample_hash_sql(key: str) -> str:
    """Reproducible sample order of a key: SHA-256 prefix of its decimal digits."""
    return sha_prefix_sql(f"CAST({key} AS STRING)")

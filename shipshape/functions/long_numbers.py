"""Order and exact sums of numbers written as plain digits, of any length a database can store.

Spark decimals hold 38 digits before and after the point together, but one column may mix
numbers of 38 whole digits with others of 38 decimals. These expressions (as SQL text) take canonical number
texts: an optional minus, digits without leading zeros, and decimals without trailing ones.
"""

from __future__ import annotations

from shipshape.functions.canonical import bind_sql, plain_number_sql

# A number is cut into pieces of 18 digits, which leaves room to add up 10**20 of them in a decimal(38,0).
PIECE = 18
WHOLE_PIECES, DECIMAL_PIECES = 3, 3
BASE = f"CAST(1{'0' * PIECE} AS DECIMAL(38,0))"


def whole_sql(v: str) -> str:
    return f"lpad(regexp_extract({v}, '^-?([0-9]+)', 1), {WHOLE_PIECES * PIECE}, '0')"


def decimals_sql(v: str) -> str:
    return f"regexp_extract({v}, '[.]([0-9]+)$', 1)"


def order_sql(v: str) -> str:
    """A text that sorts like the number: digits as they are for positive ones, their complements for negative ones."""
    digits = f"concat({whole_sql(v)}, {decimals_sql(v)})"
    return f"IF({v} LIKE '-%', concat('0', translate({digits}, '0123456789', '9876543210'), '~'), concat('1', {digits}))"


def piece_sums(v: str, times: str, name: str) -> list[str]:
    """Aggregates ``<name>_0`` and so on, the last piece first: the sums that :func:`sum_text_sql` puts together."""
    digits = f"concat({whole_sql(v)}, rpad({decimals_sql(v)}, {DECIMAL_PIECES * PIECE}, '0'))"
    pieces = WHOLE_PIECES + DECIMAL_PIECES
    return [f"sum(CAST(substring({digits}, {(pieces - 1 - i) * PIECE + 1}, {PIECE}) AS DECIMAL(18,0)) "
            f"* CAST(IF({v} LIKE '-%', -{times}, {times}) AS DECIMAL(19,0))) AS {name}_{i}" for i in range(pieces)]


def sum_text_sql(name: str) -> str:
    """The canonical text of a sum from its :func:`piece_sums`; NULL without values."""
    def carried(pieces: str) -> str:
        """(carry, digits) after what exceeds a piece has moved to the next one."""
        total = "CAST(s.carry + x AS DECIMAL(38,0))"
        step = bind_sql(f"named_struct('all', {total}, 'own', pmod({total}, {BASE}))", "p",
                        f"named_struct('carry', CAST((p.all - p.own) / {BASE} AS DECIMAL(38,0)), "
                        f"'digits', concat(lpad(CAST(CAST(p.own AS DECIMAL(38,0)) AS STRING), {PIECE}, '0'), s.digits))")
        return f"aggregate({pieces}, named_struct('carry', CAST(0 AS DECIMAL(38,0)), 'digits', ''), (s, x) -> {step})"

    def text(r: str) -> str:
        whole = WHOLE_PIECES * PIECE
        return f"concat(CAST({r}.carry AS STRING), substring({r}.digits, 1, {whole}), '.', substring({r}.digits, {whole + 1}))"

    pieces = f"array({', '.join(f'CAST({name}_{i} AS DECIMAL(38,0))' for i in range(WHOLE_PIECES + DECIMAL_PIECES))})"
    negative = bind_sql(carried(f"transform({pieces}, x -> CAST(-x AS DECIMAL(38,0)))"), "m", f"concat('-', {text('m')})")
    signed = bind_sql(carried(pieces), "r", f"IF(r.carry < 0, {negative}, {text('r')})")
    return f"IF({name}_0 IS NULL, NULL, {plain_number_sql(signed)})"

"""SQL fragments for the reference SQL kept beside each query.

The reference SQL states, in DuckDB's dialect over the raw tables, what a
query returns; tests run it and compare. These helpers spell the shared
rules (time text, money, half-up rounding) once.
"""

from __future__ import annotations

DATETIME_RE = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
DATE_OR_DATETIME_RE = r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?)?"


def ts(expr: str, date_only_ok: bool = True) -> str:
    """Text to TIMESTAMP, null unless ISO-shaped and a real instant."""
    pattern = DATE_OR_DATETIME_RE if date_only_ok else DATETIME_RE
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(replace({expr}, 'T', ' ') AS TIMESTAMP) END)"


def month(expr: str, date_only_ok: bool = True) -> str:
    return f"strftime({ts(expr, date_only_ok)}, '%Y-%m')"


def money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(18,2))"


def mean_cents(total: str, count: str) -> str:
    """Half-up mean of an amount in exact integer cents."""
    cents = f"CAST({total} * 100 AS HUGEINT)"
    return (
        f"(CASE WHEN {count} > 0 THEN CAST(sign({cents}) * ((2 * abs({cents}) + {count}) // (2 * {count})) / 100 "
        f"AS DECIMAL(18,2)) END)"
    )


def ratio(num: str, den: str, digits: int, scale: int = 1) -> str:
    """Half-up ``scale * num / den`` of integers to ``digits`` decimals, as a double."""
    factor = scale * 10**digits
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} > 0 THEN CAST(sign({n}) * ((2 * abs({n}) * {factor} + {d}) // (2 * {d})) AS DOUBLE) "
        f"/ {float(10**digits)} END)"
    )


def items_lines(table: str = "shop_orders") -> str:
    """One row per non-null element of ``items``, with the order's id, buyer, time text and total."""
    return (
        f"SELECT transaction_id, user_id, timestamp, {money('total')} AS total, "
        f"it.product_id, it.quantity, {money('it.unit_price')} AS unit_price, {money('it.subtotal')} AS subtotal "
        f"FROM (SELECT *, unnest(items) AS it FROM {table}) WHERE it IS NOT NULL"
    )

"""Snippets for the DuckDB reference SQL that checks the reports (rounding as in the Spark code)."""


def rhu(expr: str, digits: int) -> str:
    """DuckDB text rounding ``expr`` half away from zero on its decimal form, returned as DOUBLE."""
    return f"CAST(ROUND(CAST(CAST(({expr}) AS DOUBLE) AS DECIMAL(38,10)), {digits}) AS DOUBLE)"


def rhe(expr: str, digits: int) -> str:
    """DuckDB text rounding ``expr`` half to even on its decimal form, returned as DOUBLE."""
    return f"CAST(ROUND_EVEN(CAST(CAST(({expr}) AS DOUBLE) AS DECIMAL(38,10)), {digits}) AS DOUBLE)"


def pct(num: str, den: str) -> str:
    """DuckDB text of ``100 * num / den`` in doubles, NULL on a zero divisor."""
    return f"(100.0::DOUBLE * CAST(({num}) AS DOUBLE) / NULLIF(CAST(({den}) AS DOUBLE), 0))"


def div(num: str, den: str) -> str:
    """DuckDB text of ``num / den`` in doubles, NULL on a zero divisor."""
    return f"(CAST(({num}) AS DOUBLE) / NULLIF(CAST(({den}) AS DOUBLE), 0))"


def money(expr: str) -> str:
    """DuckDB text casting a cent-precision value to DECIMAL(18,2) for exact sums."""
    return f"CAST(({expr}) AS DECIMAL(18,2))"

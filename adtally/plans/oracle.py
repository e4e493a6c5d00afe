"""Reference SQL fragments for checking the Spark plans against an independent engine.

The report queries state their meaning a second time as DuckDB SQL over views named
after the tables (``ads``, ``sites``, ``siteads``). The fragments below are shared by
those statements; they use DuckDB's own parsing and rounding, not the Spark
expressions, so a test comparing the two checks the logic rather than repeating it.
"""

from __future__ import annotations


def instant_sql(col: str) -> str:
    """DuckDB expression: the UTC instant (TIMESTAMP) of publication text ``col``."""
    rx = (
        r"^(\d{8}|\d{4}-\d{2}-\d{2}|\d{4}-\d{3})"
        r"(?:T(?:(\d{2}):(\d{2})(?::(\d{2}))?|(\d{2})(\d{2})(\d{2})?)(\.\d{1,9})?)?"
        r"(Z|[+-]\d{2}:?\d{2}|GMT[+-]\d{1,2}(?::\d{2})?)?"
        r"(?:\[([A-Za-z][A-Za-z0-9_+\-]*(?:/[A-Za-z0-9_+\-]+)*)\])?$"
    )

    names = ["d", "h1", "m1", "s1", "h2", "m2", "s2", "f", "z", "r"]
    parts = f"regexp_extract({col}, '{rx}', {names})"

    def g(i: int) -> str:
        return f"{parts}.{names[i - 1]}"

    day = (
        f"coalesce(try_strptime({g(1)}, '%Y-%m-%d'), try_strptime({g(1)}, '%Y%m%d'), "
        f"try_strptime({g(1)}, '%Y-%j'))"
    )
    hh = f"nullif({g(2)} || {g(5)}, '')::BIGINT"
    mi = f"nullif({g(3)} || {g(6)}, '')::BIGINT"
    ss = f"coalesce(nullif({g(4)} || {g(7)}, '')::BIGINT, 0)"
    frac = f"coalesce(nullif(rpad(substr({g(8)}, 2, 6), 6, '0'), '000000')::BIGINT, 0)"
    local = (
        f"(epoch_us({day}) + CASE WHEN {hh} IS NULL THEN 0 ELSE "
        f"(({hh} * 60 + {mi}) * 60 + {ss}) * 1000000 + {frac} END)"
    )
    zone = f"replace({g(9)}, 'GMT', '')"
    zdig = f"replace(substr({zone}, 2), ':', '')"
    zmin = (
        f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
        f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CASE WHEN length({zdig}) <= 2 THEN {zdig}::BIGINT * 60 "
        f"ELSE substr({zdig}, 1, 2)::BIGINT * 60 + substr({zdig}, 3, 2)::BIGINT END) END)"
    )
    return (
        f"(CASE WHEN {col} IS NULL OR {day} IS NULL THEN NULL "
        f"WHEN {hh} IS NULL THEN make_timestamp({local}) "
        f"WHEN {g(9)} <> '' THEN make_timestamp({local} - {zmin} * 60000000) "
        f"WHEN {g(10)} <> '' THEN timezone('UTC', timezone({g(10)}, make_timestamp({local}))) "
        f"ELSE make_timestamp({local}) END)"
    )


def round1_sql(expr: str) -> str:
    """DuckDB expression: ``expr`` rounded half away from zero on its shortest decimal text."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE)"

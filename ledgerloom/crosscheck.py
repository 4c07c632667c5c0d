"""DuckDB reference queries for validating job output on data that fits on a single machine.

Each package stores its queries in a ``sql`` directory, one file per result. A query references the
feeds by name, can select from another query by its file name, and can use the SQL macros defined
below.
"""

import re
from functools import cache
from pathlib import Path

_SPACE = r"[ \t\n\x0B\f\r]*"
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_SQL_MACROS = {
    "as_money": (
        f"try_cast(regexp_extract(@, '^{_SPACE}({_NUMBER}){_SPACE}$', 1) AS DECIMAL(18, 2))"
    ),
    "as_integer": rf"try_cast(regexp_extract(@, '^{_SPACE}([+-]?\d+){_SPACE}$', 1) AS INTEGER)",
    "as_date": (
        r"CASE WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d') AND @ NOT LIKE '0000%'"
        " THEN try_cast(@ AS DATE) END"
    ),
    "as_time": (
        r"CASE WHEN regexp_full_match(@, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')"
        " THEN try_cast(@ AS TIME) END"
    ),
    "as_key": "(('0x' || left(sha256(@), 16))::UBIGINT & 9223372036854775807::UBIGINT)::BIGINT",
    "as_age_band": (
        "CASE WHEN @ < 18 THEN NULL WHEN @ <= 25 THEN '18-25' WHEN @ <= 35 THEN '26-35'"
        " WHEN @ <= 45 THEN '36-45' WHEN @ <= 55 THEN '46-55' WHEN @ <= 64 THEN '56-65'"
        " WHEN @ > 64 THEN '65+' END"
    ),
    "as_total": "coalesce(sum(@), 0)",
}


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in paths}


def has_sql(name: str) -> bool:
    """Return whether the result has a reference query. Approximate and ML results do not."""
    return name in _load_statements()


def get_result_sql(name: str) -> str:
    """Return a standalone query for the named result, excluding processing-time columns."""
    return build_standalone_sql(f"SELECT * FROM {name}")


def build_standalone_sql(statement: str) -> str:
    """Prepend the SQL files that the statement depends on as CTEs, and expand macros."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if has_sql(name) and name not in ctes:
                collect_ctes(_load_statements()[name])
                ctes[name] = f"{name} AS (\n{_load_statements()[name]}\n)"

    collect_ctes(statement)
    with_clause = "WITH " + ",\n".join([*ctes.values(), f"result AS (\n{statement}\n)"])
    return re.sub(
        rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)\)",
        lambda match: f"({_SQL_MACROS[match[1]].replace('@', match[2])})",
        f"{with_clause}\nSELECT * FROM result",
    )

"""DuckDB SQL that states independently what an analysis returns for the default scope.

Each ``<name>.sql`` beside the module that computes it is a plain SQL statement over views named after the
source tables.  Lookup tables are spliced in from :mod:`innsight.functions.lookups` where the SQL
writes ``@REGION_MAP@`` (country, region), ``@STATE_MAP@`` (state_code, state_name) or
``@DEPARTMENT_MAP@`` (category, department), so both sides use the same vocabularies.  ``@SQL:name@``
stands for another statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

from innsight.functions import lookups as L

PACKAGE_DIR = Path(__file__).resolve().parent.parent
SQL_DIRS = (PACKAGE_DIR / "plans", PACKAGE_DIR / "sources", PACKAGE_DIR / "streaming")


def _values(mapping: dict[str, str]) -> str:
    def q(s: str) -> str:
        return "'" + s.replace("'", "''") + "'"

    return "VALUES " + ", ".join(f"({q(k)}, {q(v)})" for k, v in mapping.items())


PLACEHOLDERS = {
    "@REGION_MAP@": _values(L.COUNTRY_TO_REGION),
    "@STATE_MAP@": _values(L.STATE_CODE_TO_NAME),
    "@DEPARTMENT_MAP@": _values(L.DEPARTMENT_LABELS),
}


def _path(name: str) -> Path:
    for folder in SQL_DIRS:
        candidate = folder / f"{name}.sql"
        if candidate.exists():
            return candidate
    raise KeyError(f"no reference SQL for {name}")


def available() -> list[str]:
    return sorted({p.stem for folder in SQL_DIRS for p in folder.glob("*.sql")})


def reference_sql(name: str) -> str:
    text = _path(name).read_text(encoding="utf-8")
    for marker, values in PLACEHOLDERS.items():
        text = text.replace(marker, values)
    return re.sub(r"@SQL:(\w+)@", lambda m: f"({reference_sql(m[1])})", text)

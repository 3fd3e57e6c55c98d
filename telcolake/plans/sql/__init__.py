"""Reference SQL (DuckDB dialect) that states independently what a query returns.

Each ``<query>.sql`` file reads the landing tables by their names.  A file
may build on other reference queries: its ``-- uses:`` line names them, and
``reference_sql`` prepends them as common table expressions.  The test suite
uses these texts to check the Spark jobs row for row.
"""

from __future__ import annotations

import os
import re

HERE = os.path.dirname(os.path.abspath(__file__))
_USES = re.compile(r"^--\s*uses:(.*)$", re.MULTILINE)


def _read(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def _deps(name: str) -> list[str]:
    m = _USES.search(_read(name))
    return m.group(1).split() if m else []


def _order(name: str, seen: list[str]) -> None:
    for dep in _deps(name):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """The full statement for ``name``, with every query it builds on inlined."""
    deps: list[str] = []
    _order(name, deps)
    body = _read(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql"))

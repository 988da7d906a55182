"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<name>.sql`` computes one report straight from the landed tables,
registered as views under their table names. ``@name`` on its own inside
parentheses includes another file, so cleaning is written once. Tests run
these statements in DuckDB and compare the results with the Spark plans.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\(\s*@([a-z_0-9]+)\s*\)")


def available() -> list[str]:
    """Names of the reports with reference SQL (fragments start with '_')."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    """The full statement for ``name`` with every include expanded."""
    return expand_includes((_HERE / f"{name}.sql").read_text())


def expand_includes(text: str) -> str:
    """Expand every ``(@name)`` in ``text`` with that file's statement."""
    def expand(match: re.Match) -> str:
        return "(" + reference_sql(match.group(1)) + ")"

    return _INCLUDE.sub(expand, text).strip().rstrip(";")

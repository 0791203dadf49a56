"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``<report>.sql`` file beside the operator modules holds one query over the input tables,
registered as views under their table names.  Shared steps (the landed audit entries, the
discovered projects, the snapshots, the views, the stored policies and the default scope) live
in ``_*.sql`` fragments of common table expressions; a file pulls one in with a line
``-- include: _name.sql``, and fragments may include others.  Tests compare each report with
its SQL on small tables.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"^--\s*include:\s*(\S+)\s*$", re.M)
_WITH = re.compile(r"^\s*WITH\s+(RECURSIVE\s+)?", re.I)


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def _fragments(body: str, seen: list[str]) -> list[str]:
    for inc in _INCLUDE.findall(body):
        if inc not in seen:
            _fragments(_text(inc), seen)
            seen.append(inc)
    return seen


def expand(body: str) -> str:
    """Full SQL text of a report file: its fragments as CTEs, then the report itself."""
    names = _fragments(body, [])
    own = _INCLUDE.sub("", body).strip()
    if not names:
        return own
    ctes = "\n".join(_INCLUDE.sub("", _text(n)).strip() for n in names).rstrip().rstrip(",")
    match = _WITH.match(own)
    if match:
        return "WITH RECURSIVE " + ctes + ",\n" + own[match.end():]
    return "WITH RECURSIVE " + ctes + "\n" + own


def reference_sql() -> dict[str, str]:
    """Report name -> full SQL text, for every report that has one."""
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda e: e.name):
        name = entry.name
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[:-4]] = expand(entry.read_text())
    return out

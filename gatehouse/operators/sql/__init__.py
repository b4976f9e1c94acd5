"""Reference SQL for the queries, one ``.sql`` file per query or building block.

The files are plain DuckDB SQL over the landed tables, registered as views under
their table names.  They restate what each query returns, independently of the
DataFrame code, and the tests compare both.  A first line ``-- uses: a, b``
names building blocks (other files here) that the statement reads by name;
``statement`` inlines them as common table expressions.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent


@cache
def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    first = _text(name).splitlines()[0] if _text(name) else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _ordered(name: str, seen: list[str]) -> list[str]:
    for dep in _uses(name):
        if dep not in seen:
            _ordered(dep, seen)
            seen.append(dep)
    return seen


def statement(name: str) -> str:
    """The full statement for ``name``, building blocks inlined."""
    deps = _ordered(name, [])
    body = _text(name).rstrip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d).rstrip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def names() -> list[str]:
    """Queries with reference SQL (building blocks start with an underscore)."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def oracle_queries() -> dict[str, str]:
    return {n: statement(n) for n in names()}

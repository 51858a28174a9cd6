"""Reference SQL for DuckDB that states what a job returns, for testing the Spark jobs.

Each ``<name>.sql`` file in this folder is one SELECT over the raw tables
(``crashes``, ``crash_updates``, ``factor_groups``, ``vehicle_rules``).
A first line ``-- uses: a, b`` lets it read other reference queries by
name; ``reference_sql`` inlines those as common table expressions, so the
returned text runs on its own once the raw tables are registered as views.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

HERE = Path(__file__).resolve().parent


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for p in HERE.glob("*.sql"))


@cache
def _parts(name: str) -> tuple[tuple[str, ...], str]:
    text = (HERE / f"{name}.sql").read_text()
    uses: list[str] = []
    body: list[str] = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- uses:"):
            uses += [u.strip() for u in stripped[len("-- uses:") :].split(",") if u.strip()]
        else:
            body.append(line)
    return tuple(uses), "\n".join(body).strip().rstrip(";")


def _closure(name: str, seen: list[str]) -> None:
    for dep in _parts(name)[0]:
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """Standalone DuckDB SQL for reference query ``name``, its dependencies inlined."""
    deps: list[str] = []
    _closure(name, deps)
    body = _parts(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_parts(d)[1]}\n)" for d in deps)
    if body.lstrip()[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body.lstrip()[5:]}"
    return f"WITH {ctes}\n{body}"

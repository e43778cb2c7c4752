"""Reference SQL (DuckDB dialect) stating what some jobs return, for tests.

Each ``plans/sql/<job>.sql`` file holds the query for the job of that name
over views named after the input tables. Shared steps live in
``plans/sql/_<name>.sql`` fragments; a first line ``-- include: a, b``
prepends those fragments as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _fragment(name: str) -> str:
    return (SQL_DIR / f"_{name}.sql").read_text().strip()


def compose(text: str) -> str:
    lines = text.strip().splitlines()
    if not lines or not lines[0].startswith("-- include:"):
        return text.strip()
    names = [n.strip() for n in lines[0].split(":", 1)[1].split(",") if n.strip()]
    body = "\n".join(lines[1:]).strip()
    ctes = ",\n".join(_fragment(n) for n in names)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def by_query() -> dict[str, str]:
    return {p.stem: compose(p.read_text()) for p in sorted(SQL_DIR.glob("[!_]*.sql"))}

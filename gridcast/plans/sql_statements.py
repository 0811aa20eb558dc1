"""Plain-SQL statements of what some queries return, for checking the Spark plans.

Each `sql/<query>.sql` states one query's result in SQL over the raw feeds, registered as
views under their feed names (DuckDB dialect). Shared steps live in `sql/common/<name>.sql`
and are pulled in as common table expressions: a file's first line `-- needs: a, b` names the
steps it reads, and those name theirs in turn.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _parse(path: Path) -> tuple[list[str], str]:
    text = path.read_text()
    first, _, rest = text.partition("\n")
    if first.startswith("-- needs:"):
        needs = [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
        return needs, rest.strip()
    return [], text.strip()


def _ordered_steps(needs: list[str]) -> list[str]:
    seen: list[str] = []

    def visit(name: str) -> None:
        if name in seen:
            return
        for dep in _parse(SQL_DIR / "common" / f"{name}.sql")[0]:
            visit(dep)
        seen.append(name)

    for n in needs:
        visit(n)
    return seen


@cache
def statement(query: str) -> str:
    """The full SQL statement for one query, shared steps included."""
    needs, body = _parse(SQL_DIR / f"{query}.sql")
    steps = _ordered_steps(needs)
    if not steps:
        return body
    ctes = ",\n".join(f"{n} AS (\n{_parse(SQL_DIR / 'common' / f'{n}.sql')[1]}\n)" for n in steps)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in available()}

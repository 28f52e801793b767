"""Reference SQL of the queries, for checking the Spark jobs against DuckDB.

Each file in ``plans/sql`` is one named SELECT over the landing tables or
over other named SELECTs. Its first lines may declare ``-- needs: a, b`` (the
SELECTs it reads) and ``-- query`` (it states a query's whole result). A
query's statement is the file with its needs as common table expressions. A
need without a file is a table that the caller provides beside the landing tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def _fragments() -> dict[str, tuple[list[str], bool, str]]:
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        needs: list[str] = []
        is_query = False
        body = []
        for line in path.read_text().splitlines():
            if line.startswith("-- needs:"):
                needs = [n.strip() for n in line[len("-- needs:"):].split(",") if n.strip()]
            elif line.strip() == "-- query":
                is_query = True
            else:
                body.append(line)
        out[path.stem] = (needs, is_query, "\n".join(body).strip().rstrip(";"))
    return out


def statement(name: str, fragments: dict | None = None) -> str:
    """The DuckDB statement of ``name`` with every SELECT it needs inlined."""
    fragments = fragments or _fragments()
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...] = ()) -> None:
        if n in order:
            return
        if n in path:
            raise ValueError(f"cycle through {n}")
        for dep in fragments[n][0]:
            if dep in fragments:
                visit(dep, path + (n,))
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{fragments[n][2]}\n)" for n in order[:-1]]
    body = fragments[name][2]
    if not ctes:
        return body
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + body


def provided_tables(name: str, fragments: dict | None = None) -> set[str]:
    """Tables other than the landing tables that the statement of ``name`` reads."""
    fragments = fragments or _fragments()
    if name not in fragments:
        return {name}
    return set().union(*[provided_tables(need, fragments) for need in fragments[name][0]])


def reference_sql() -> dict[str, str]:
    """Statements for every fragment marked as a query, keyed by query name."""
    fragments = _fragments()
    return {name: statement(name, fragments) for name, (_, is_query, _) in fragments.items() if is_query}

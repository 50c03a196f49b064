"""Reference SQL of the queries, for checking the Spark jobs against DuckDB.

Each `<query>.sql` file lies beside the module that computes the query and
states the query's result in plain SQL over the raw tables.  A file may read
the result of another query by its name; its first line lists them:

    -- uses: daily_prices, daily_returns

`reference_sql()` inlines those as common table expressions, so every
returned statement runs on a connection where only the raw tables exist.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent.parent
_USES = re.compile(r"^--\s*uses:\s*(.*)$")


@lru_cache(maxsize=1)
def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def _parse(name: str) -> tuple[list[str], str]:
    text = _files()[name].read_text()
    lines = text.strip().splitlines()
    uses: list[str] = []
    if lines and (m := _USES.match(lines[0].strip())):
        uses = [u.strip() for u in m.group(1).split(",") if u.strip()]
        lines = lines[1:]
    body = "\n".join(lines).strip().rstrip(";")
    return uses, body


def _order(name: str, seen: list[str], stack: tuple[str, ...] = ()) -> None:
    if name in seen:
        return
    if name in stack:
        raise ValueError(f"cyclic reference SQL: {' -> '.join(stack + (name,))}")
    for dep in _parse(name)[0]:
        _order(dep, seen, stack + (name,))
    seen.append(name)


def sql_for(name: str) -> str:
    """Self-contained SQL of query `name` over the raw tables."""
    order: list[str] = []
    _order(name, order)
    deps = order[:-1]
    body = _parse(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_parse(d)[1]}\n)" for d in deps)
    # The query's own text may start with WITH (RECURSIVE); fold its CTEs into ours.
    m = re.match(r"\s*WITH\s+(RECURSIVE\s+)?", body, flags=re.IGNORECASE)
    if m:
        head = "WITH RECURSIVE" if m.group(1) else "WITH"
        return f"{head} {ctes},\n{body[m.end():]}"
    return f"WITH {ctes}\n{body}"


def reference_sql() -> dict[str, str]:
    """Every query that has reference SQL, by name.

    Files whose name starts with an underscore are shared building blocks
    (such as the rebalance calendar), not queries of their own.
    """
    return {name: sql_for(name) for name in _files() if not name.startswith("_")}

"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is the body of one query over the raw tables, which
are expected as views named after them (``shop_events``, ``item_props_part1``
and so on). A first line ``-- needs: a, b`` names shared definitions from
``_shared.sql``; :func:`reference_sql` prepends them as a ``WITH`` clause.
The tests run the Spark job and this SQL over the same tables and compare.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

HERE = Path(__file__).parent


@cache
def _shared() -> dict[str, tuple[list[str], str]]:
    text = (HERE / "_shared.sql").read_text()
    out = {}
    for block in re.split(r"^-- define: ", text, flags=re.M)[1:]:
        head, body = block.split("\n", 1)
        name = head.strip()
        needs = []
        m = re.match(r"-- needs: (.*)\n", body)
        if m:
            needs = [n.strip() for n in m.group(1).split(",") if n.strip()]
            body = body[m.end():]
        out[name] = (needs, body.strip().rstrip(";"))
    return out


def _closure(names: list[str]) -> list[str]:
    shared = _shared()
    order: list[str] = []

    def visit(n):
        if n in order:
            return
        for dep in shared[n][0]:
            visit(dep)
        order.append(n)

    for n in names:
        visit(n)
    return order


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    needs: list[str] = []
    m = re.match(r"-- needs: (.*)\n", text)
    if m:
        needs = [n.strip() for n in m.group(1).split(",") if n.strip()]
        text = text[m.end():]
    body = text.strip().rstrip(";")
    if not needs:
        return body
    shared = _shared()
    ctes = ",\n".join(f"{n} AS (\n{shared[n][1]}\n)" for n in _closure(needs))
    lowered = body.lower()
    if lowered.startswith("with recursive "):
        return f"WITH RECURSIVE {ctes},\n{body[15:]}"
    if lowered.startswith("with "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"

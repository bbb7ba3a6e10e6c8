"""Reference SQL for the audit queries, as DuckDB-dialect text over the source tables.

Each query in ``sql/`` is written independently of the Spark code, as plain joins and
window functions over the tables registered under their own names (``fato_contratos``,
``dim_orgaos`` ...). Shared steps (``records``, ``graph_contracts``, ``graph_suppliers``
...) are files of their own; ``reference_sql`` prepends every step a query uses, in
dependency order, as common table expressions.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Steps that exist only to be shared, not queries in their own right.
SHARED_STEPS = {
    "records", "registry_rows", "repeat_pairs", "split_pairs", "busiest_agency", "tender_entries",
    "link_agency_triples", "supplier_reach", "stream_contracts", "stream_pairs", "graph_modalities",
}


@lru_cache(maxsize=None)
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _uses(name: str) -> list[str]:
    body = "\n".join(line.split("--")[0] for line in _text(name).splitlines())
    return [n for n in _names() if n != name and re.search(rf"\b{n}\b", body)]


def reference_sql(name: str) -> str:
    """The full SQL text of query ``name`` with its shared steps."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(n):
            if dep not in order:
                visit(dep)
                if dep not in order:
                    order.append(dep)

    visit(name)
    body = _text(name).strip().rstrip(";")
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_text(dep).strip().rstrip(';')}\n)" for dep in order)
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM (\n{body}\n)"


def reference_queries() -> dict[str, str]:
    """SQL of every query that has reference SQL, by query name."""
    return {n: reference_sql(n) for n in _names() if n not in SHARED_STEPS}

"""Reference SQL (DuckDB dialect) stating what the shopping jobs compute.

Each ``.sql`` file reads the input tables, or the views named in ``VIEWS``,
by name.  ``query_sql`` inlines the views a query needs as CTEs, so the
result is one self-contained statement over the raw tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Derived views, in dependency order.
VIEWS = ["shopping_lines", "dedup_uncategorized_lines", "keep_latest_snapshot", "repair_leaf_category",
         "net_item_count", "status_input", "drop_status_conflicts", "normalize_market",
         "classified_lines", "kept_lines", "items", "orders", "report_buyer_spend"]


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def query_sql(name: str) -> str:
    """The named query as one statement with the derived views inlined."""
    body = load(name)
    needed = VIEWS[:VIEWS.index(name)] if name in VIEWS else VIEWS
    if not needed:
        return body
    ctes = [f"{v} AS ({load(v)})" for v in needed]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM ({body}) AS result"

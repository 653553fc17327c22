"""Reference DuckDB SQL that defines each query's expected result, not optimized for scale.

A query's statement is stored in `sql/<query name>.sql` next to its module. It reads the input
tables by name and may use the shared CTEs in this package's own `sql` directory. The tests compare
each query with its reference statement.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# In dependency order: each CTE may reference the ones before it.
_COMMON_CTES = (
    "central_lines",
    "order_lines",
    "flagged_lines",
    "detail_rows",
    "quota_cells",
    "basket_items",
    "csv_records",
    "feed_arrivals",
)


def equivalent_sql(query: Callable) -> str | None:
    """Return the SQL for `query` with its required CTEs, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    ctes = []
    for name in reversed(_COMMON_CTES):
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *ctes)):
            body = (Path(__file__).with_name("sql") / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            ctes.insert(0, f"{name} AS (\n{body})")
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"

"""Reference SQL implementations of the queries.

Most queries have a ``.sql`` file next to their module that computes the same result independently
in DuckDB SQL, referring to the input tables by name. The tests compare the two results.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (\w+)/(\w+)$", re.MULTILINE)


def load_sql(name: str) -> str:
    """Load the SQL for ``<package>/<name>``, inlining its ``-- uses:`` dependencies as CTEs."""
    sql = files("tripmart").joinpath(f"{name}.sql").read_text(encoding="utf-8")
    ctes = [
        f"{view} AS (\n{load_sql(f'{package}/{view}')})"
        for package, view in _USES_PATTERN.findall(sql)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n" if ctes else sql

"""Reference SQL for each job's expected output under the default settings.

The statements in ``sql/`` target DuckDB and favor readability. Jobs never run them: they serve as
an independent test oracle. A statement reads the inputs as views and can reference other
statements, including the shared ones in ``sql/parts/``, by file name.
"""

import re
from functools import cache
from importlib import resources


@cache
def _load_statements() -> dict[str, str]:
    sql_dir = resources.files(__package__) / "sql"
    files = [*sql_dir.iterdir(), *(sql_dir / "parts").iterdir()]
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for file in files
        if file.is_file()
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    tables = re.findall(r"(?:FROM|JOIN) (\w+)", _load_statements()[name])
    direct_deps = [table for table in tables if table in _load_statements()]
    return list(
        dict.fromkeys(
            dep
            for table in direct_deps
            for dep in (*_resolve_dependencies(table), table)
        )
    )


def build_job_sql(job_name: str) -> str | None:
    """Build a self-contained query for the job's result, or return None if it has no reference SQL."""
    if job_name not in _load_statements():
        return None
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in (*_resolve_dependencies(job_name), job_name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {job_name}"

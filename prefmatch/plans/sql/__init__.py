"""Reference implementations of the Spark jobs in plain DuckDB SQL over the input tables.

The queries cross join users and jobs and share no logic with the Spark code, which makes them slow
but easy to verify. The tests compare each job with the SQL file of the same name. A file declares its
dependencies with ``-- uses: first, second``. The ``-- include: name`` directive inlines a complete statement
so that it can run against different inputs.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"^-- include: (.+)$", re.MULTILINE)


def names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load the named SQL file as a single statement that depends only on the input tables."""
    return inline_dependencies(_read_sql_file(name))


def inline_dependencies(query: str) -> str:
    """Prepend the query's dependencies as CTEs and expand include directives."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(query).items()
    )
    statement = f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query
    return _INCLUDE_PATTERN.sub(lambda match: load_statement(match[1]), statement)


def _resolve_dependencies(query: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(query):
        for name in line.split(", "):
            sql = _read_sql_file(name)
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

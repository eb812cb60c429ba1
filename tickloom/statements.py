"""Reference SQL for the built-in queries.

Each ``sql`` directory holds unoptimized DuckDB implementations of the queries in its package.
The tests compare the results of the two. Within a file, ``$name`` expands to the statement
in ``name.sql``, and each input table is available as a view of the same name.
"""

from functools import cache
from importlib import resources
from string import Template


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = (package / "sql" for package in resources.files(__package__).iterdir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def names() -> set[str]:
    """Return the names of all statements, including those used only as subqueries."""
    return set(_load_sql_files())


def statement(name: str) -> str:
    """Return a statement's SQL with all references expanded recursively."""
    template = Template(_load_sql_files()[name])
    subqueries = {ref: f"(\n{statement(ref)})" for ref in template.get_identifiers()}
    return template.substitute(subqueries)

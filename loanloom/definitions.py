"""Reference SQL definitions of the library's results, in the DuckDB dialect.

Each `sql` folder specifies what its package computes, without optimizing for scale. The tests validate the Spark jobs
against these definitions. In a SQL file, `${name}` expands to the named definition as a subquery.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_SQL_FILES)


def load_sql_definition(name: str) -> str:
    """Return a self-contained query over the exported tables, with referenced definitions inlined."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{load_sql_definition(ref)})" for ref in template.get_identifiers()}
    )

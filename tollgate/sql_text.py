"""Reference DuckDB SQL that the tests use to verify query results.

Each package keeps its statements in its `sql` folder. They never run on Spark, so they are written
for clarity, not for scale. A `$name` placeholder includes a fragment from `functions/sql`.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template

from tollgate.catalogue import PACKAGES, get_package_queries


def load_sql(package: str, name: str) -> str:
    """Load the SQL statement `name` from a package such as "analytics"."""
    return expand_fragments(_sql_resource(package, name).read_text(encoding="utf-8"))


def expand_fragments(statement: str) -> str:
    """Replace each `$name` placeholder in a statement with its SQL fragment."""
    template = Template(statement)
    fragments = {
        name: load_sql("functions", name) for name in template.get_identifiers()
    }
    return template.safe_substitute(fragments)


def load_all_statements() -> dict[str, str]:
    """Return all reference SQL statements, keyed by query name."""
    return {
        name: load_sql(package, name)
        for package in PACKAGES
        for name in get_package_queries(package)
        if _sql_resource(package, name).is_file()
    }


def _sql_resource(package: str, name: str) -> Traversable:
    return files("tollgate") / package / "sql" / f"{name}.sql"

"""Reference DuckDB SQL for the plans, matching their output with default arguments over the same tables.

The statements favour clarity over performance, and the tests compare each plan against its reference statement.
A ``${name}`` placeholder expands to the named statement as a subquery.
"""

import re
from importlib.resources import files

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for folder in files(__name__).iterdir()
    if folder.is_dir()
    for file in folder.iterdir()
    if file.name.endswith(".sql")
}


def has_statement(name: str) -> bool:
    """Return whether a plan has reference SQL. Plans involving approximations, models or file sizes do not."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)

"""Reference implementations of the jobs in DuckDB SQL, used to verify their output in tests.

Each file contains one query over the input tables. A query can reference other files as tables by
declaring them in a `-- uses: first, second` line. The SQL favours readability over performance.
"""

import re
from importlib.resources import files
from string import Template
from textwrap import dedent

_FOLDER = files(__name__)


def names() -> set[str]:
    """Return the names of all SQL statements."""
    file_names = (file.name for file in _FOLDER.iterdir())
    return {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}


def render_statement(name: str, **values: str) -> str:
    """Return runnable SQL with `$name` placeholders substituted and dependencies prepended."""
    return prepend_dependencies(Template(_read_sql(name)).safe_substitute(values))


def prepend_dependencies(query: str) -> str:
    """Prepend a query's direct and transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for line in re.findall(r"-- uses: (.*)", sql):
            for name in line.split(", "):
                if name not in ctes:
                    collect_ctes(_read_sql(name))
                    ctes[name] = f"{name} AS (\n{_expand_includes(_read_sql(name))}\n)"

    collect_ctes(query)
    body = _expand_includes(dedent(query))
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{body}\n)"


def _read_sql(name: str) -> str:
    return _FOLDER.joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _expand_includes(query: str) -> str:
    """Inline each `{{name}}` statement as a subquery that reads the enclosing scope's tables."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({render_statement(match[1])})", query
    )

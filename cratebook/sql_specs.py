"""Load the `.sql` files next to the jobs, which specify each job's result in DuckDB SQL.

Jobs never run them: they are reference implementations that the tests compare the jobs against.
A spec can include another as a subquery with `${spec_name}`.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_spec(name: str) -> bool:
    """Return whether a SQL spec with this name exists."""
    return name in _files()


@cache
def load_spec(name: str) -> str:
    """Load the named spec as one self-contained query over the input tables."""
    template = Template(_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        dependency: f"({load_spec(dependency)})"
        for dependency in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)

"""DuckDB SQL reference implementations of the reports, used by tests to verify results independently.

Each query is in a `sql` folder next to the code it checks. The queries favor simplicity over
scalability, assume the default close and chart, and expect each source table to be registered as a view.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_query(name: str) -> bool:
    return name in _SQL_FILES


def load_query(name: str) -> str:
    """Load `<name>.sql`, recursively inlining each `$ref` placeholder as a subquery from `<ref>.sql`."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{load_query(ref)})" for ref in template.get_identifiers()}
    )

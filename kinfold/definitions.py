"""Reference SQL definitions of the job outputs, in the DuckDB dialect and with the default thresholds.

Each ``sql`` directory holds one query per output, written for clarity rather than scale. The tests compare
every job against its reference query. A ``{{name}}`` placeholder expands to the named query, in parentheses.
"""

import re
from pathlib import Path

from kinfold.sources.charsets import CHARSETS

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}

# One row per legacy charset, with the code point of each of its 256 bytes.
CODE_PAGES_SQL = " UNION ALL ".join(
    f"SELECT '{charset.name}' AS charset, {[ord(char) for char in charset.alphabet]} AS code_points"
    for charset in CHARSETS
)


def has_sql_definition(name: str) -> bool:
    """Return whether the named output has a SQL definition. Estimates, samples and most models do not."""
    return name in _SQL_FILES


def get_sql_definition(name: str) -> str:
    """Return the named query with its placeholders expanded. The query references the stored tables by name."""
    template = (
        CODE_PAGES_SQL
        if name == "code_pages"
        else _SQL_FILES[name].read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{get_sql_definition(match[1])}\n)",
        template.strip(),
    )

"""DuckDB reference queries that define each exact job's expected output independently of Spark."""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_CTE_DIR = _PACKAGE_DIR / "plans" / "sql" / "steps"
_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)$", re.MULTILINE)


def expand_includes(sql: str) -> str:
    """Replace each ``-- include <name>`` line with the shared CTEs in ``<name>.sql``."""
    return _INCLUDE_PATTERN.sub(
        lambda match: (_SHARED_CTE_DIR / f"{match[1]}.sql").read_text("utf-8"), sql
    )


def load_statements() -> dict[str, str]:
    """Load the queries, keyed by job name. They expect each table as a view of the same name."""
    files = sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    return {file.stem: expand_includes(file.read_text("utf-8")) for file in files}

"""Reference SQL definitions of the queries, used by the tests to verify the Spark jobs.

Each ``sql/<name>.sql`` file defines an expected result in DuckDB's dialect and is not optimized
for scale. It may reference another file as ``${name}``.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def load_sql_definitions(*folders: Path) -> dict[str, str]:
    """Load the SQL files under ``folders``, keyed by name, inlining references as subqueries."""
    templates = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in folders
        for file in folder.rglob("*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"({expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in templates}

"""Expected-result SQL for DuckDB, one ``.sql`` file per query in ``quotelake/operators/sql``.

Each file states, in plain SQL over the landing tables (registered as views
under their table names), what its query returns.  ``@name`` in a file stands for
the query of that name.  The test suite runs both and compares them.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"


def oracle_queries() -> dict[str, str]:
    texts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

    def whole(text: str) -> str:
        return re.sub(r"@([a-z_]+)\b", lambda m: f"({whole(texts[m[1]]).rstrip().rstrip(';')}\n)", text)

    return {name: whole(text) for name, text in texts.items()}

"""DuckDB expected-result SQL for some named queries, used to test them independently.

Each file is standalone SQL over the landing feeds registered as views under their
table names (user_list, login_feed, deposit_feed, withdrawal_feed, level_feed).
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def expected_sql() -> dict[str, str]:
    """Query name -> expected-result SQL text."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}

"""SQL statements of job results, for checking the jobs against an independent engine.

Each ``*.sql`` file in ``plans/sql/`` states, in plain SQL over the input
tables (registered as views under their table names), the rows one job
returns.  The file name is the job's name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    """Job name to SQL text, for every job that has a statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

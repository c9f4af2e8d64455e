"""Reference SQL of the jobs, for checking them against a second engine.

Each ``<name>.sql`` file in the ``sql`` folder states in plain SQL what the job
of that name returns, over views named after the tables of a data folder.
Queries over cleaned statements name ``clean_statements`` (cleaned
``loan_history``) or ``clean_latest`` (cleaned ``loan_latest``); both are
supplied as common table expressions from ``clean_statements.sql``, and so is
``consumed_messages`` from ``consume_statement_messages.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _read(name: str) -> str:
    return _strip_comments((SQL_DIR / f"{name}.sql").read_text())


def sql_text(name: str) -> str:
    """The SQL of one job, self-contained."""
    body = _read(name)
    if name == "clean_statements":
        return body
    clean = _read("clean_statements")
    ctes = []
    if re.search(r"\bclean_statements\b", body):
        ctes.append(f"clean_statements AS ({clean})")
    if re.search(r"\bclean_latest\b", body):
        ctes.append(f"clean_latest AS ({clean.replace('FROM loan_history h', 'FROM loan_latest h')})")
    if re.search(r"\bconsumed_messages\b", body):
        ctes.append(f"consumed_messages AS ({_read('consume_statement_messages')})")
    if not ctes:
        return body
    head = ", ".join(ctes)
    upper = body.upper()
    if upper.startswith("WITH RECURSIVE"):
        return f"WITH RECURSIVE {head}, {body[len('WITH RECURSIVE'):].lstrip()}"
    if upper.startswith("WITH "):
        return f"WITH {head}, {body[len('WITH'):].lstrip()}"
    return f"WITH {head}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))

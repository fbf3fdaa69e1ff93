"""Reference SQL for the jobs whose result plain SQL can state, used by the tests as a second opinion.

Each ``.sql`` file beside this module is named for what it computes and runs on DuckDB over
the source tables registered as views under their own names. Files starting with ``_`` are
shared building blocks (common table expressions) that other files include with a
``-- include: <name>`` first line.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _expand(text: str) -> str:
    lines = text.splitlines()
    includes = []
    while lines and lines[0].startswith("-- include:"):
        includes.append(lines.pop(0).split(":", 1)[1].strip())
    prefix = ",\n".join((SQL_DIR / f"{n}.sql").read_text().strip() for n in includes)
    body = "\n".join(lines).strip()
    if not includes:
        return body
    if body.upper().startswith("WITH "):
        return "WITH " + prefix + ",\n" + body[5:]
    return "WITH " + prefix + "\n" + body


def reference_sql() -> dict[str, str]:
    """Name -> SQL text for every reference query file."""
    return {p.stem: _expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}

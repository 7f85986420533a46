"""Reference SQL for the queries that SQL can state, one ``.sql`` file per
query in ``payrisk/sql/``; tables are referred to by their names."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("payrisk") / "sql"
    if not folder.is_dir():
        return {}
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}

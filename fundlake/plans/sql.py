"""Reference SQL for the jobs, kept beside them as ``.sql`` files in ``plans/sql``.

Each file states, in plain SQL over the landed tables (registered as views
under their table names), what the job of the same name returns.  The test
suite runs it in DuckDB and compares the rows with the Spark job's.
"""

from __future__ import annotations

import re
from importlib import resources


def sql_text(name: str) -> str:
    """The SQL of ``name``; ``{{other}}`` stands for the full SQL of job ``other``."""
    text = resources.files("fundlake.plans").joinpath("sql", f"{name}.sql").read_text()
    for other in re.findall(r"\{\{(\w+)\}\}", text):
        text = text.replace("{{" + other + "}}", sql_text(other))
    return text


def sql_names() -> list[str]:
    folder = resources.files("fundlake.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))

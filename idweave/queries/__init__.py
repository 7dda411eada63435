"""Ready-made queries over a tables folder.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns a DataFrame.  Fixed parameters (report dates,
cut-off times) are the documented defaults of the job each one runs.  Some
queries have an SQL statement of the same name in ``queries/sql`` stating
the same result independently; the tests compare the two.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def sql_text(name: str) -> str:
    """The SQL statement stating what query ``name`` returns."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))

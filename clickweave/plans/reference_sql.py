"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<name>.sql`` file is the body of one query over the views in
``sql/_event_views.sql`` and the stored tables, registered as views under
their table names. The SQL is an independent statement of a job's result
used to test it; the jobs themselves run on Spark.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
VIEWS_FILE = "_event_views.sql"


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.name.startswith("_"))


INSTANTS_HEADER = "-- instants:"


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for ``name``: the shared views, then the query body.

    A body whose first line is ``-- instants: a, b`` returns those columns as
    instants; they are given as UTC timestamps without a zone, as Spark
    returns them.
    """
    views = (SQL_DIR / VIEWS_FILE).read_text()
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    first = body.splitlines()[0]
    select = "*"
    if first.startswith(INSTANTS_HEADER):
        cols = [c.strip() for c in first[len(INSTANTS_HEADER):].split(",") if c.strip()]
        select = "* REPLACE (" + ", ".join(f"timezone('UTC', \"{c}\") AS \"{c}\"" for c in cols) + ")"
    return f"{views}\nSELECT {select} FROM (\n{body}\n) AS result"

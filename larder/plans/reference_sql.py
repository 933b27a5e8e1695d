"""Reference SQL for the named queries, written for DuckDB over the same tables.

Each query that reads the raw dump builds silver, the star and the views with
the shared CTEs in ``sql/star_prelude.sql`` and appends its own final SELECT.
Files that start with ``-- standalone`` read their tables directly; files that
start with ``-- over: product_feed and product_batch`` build the star from the
dump and its delta together; files that start with ``-- with: batch`` also get
the cleaned delta batch and its keys (``sql/batch_prelude.sql``).  The SQL
states what a query returns, independently of the Spark plan, and is used to
test the jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "star_prelude"
BATCH_PRELUDE = "batch_prelude"


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in (PRELUDE, BATCH_PRELUDE))


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.startswith("-- standalone"):
        return body
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text().rstrip()
    if body.startswith("-- over: product_feed and product_batch"):
        prelude = prelude.replace(
            "    FROM product_feed\n",
            "    FROM (SELECT * FROM product_feed UNION ALL SELECT * FROM product_batch)\n",
            1,
        )
    if body.startswith("-- with: batch"):
        prelude += "\n" + (SQL_DIR / f"{BATCH_PRELUDE}.sql").read_text().rstrip()
    return prelude + "\n" + body

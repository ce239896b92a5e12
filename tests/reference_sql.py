"""Independent DuckDB statements of what each query returns, used as test oracles.

Each ``basketwise/**/<query>.sql`` file is a SELECT over the CTEs of
``clean_layer.sql`` (parsed, stamped, clean, sales, returns) and the raw
tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

import duckdb

PACKAGE = Path(__file__).resolve().parent.parent / "basketwise"
TABLES = ("invoice_lines", "invoice_feed", "csv_records")


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(PACKAGE.rglob("*.sql")) if p.stem != "clean_layer"}


def compose(name: str) -> str:
    """Full DuckDB statement for a query: the clean-layer CTEs, then its body."""
    clean = (PACKAGE / "operators" / "clean_layer.sql").read_text().strip()
    body = sql_files()[name].read_text().strip()
    head = body[:14].upper()
    if head.startswith("WITH RECURSIVE"):
        return f"WITH RECURSIVE {clean},\n{body[14:].lstrip()}"
    if head.startswith("WITH"):
        return f"WITH {clean},\n{body[4:].lstrip()}"
    return f"WITH {clean}\n{body}"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con

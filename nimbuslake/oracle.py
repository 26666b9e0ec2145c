"""SQL (DuckDB dialect) stating what queries return, read from the
``.sql`` files beside the jobs. The tables are expected as views under their
own names (observations, locations, ...). The test suite compares each job
with its SQL."""

from __future__ import annotations

from pathlib import Path


def load_sql(folder: str | Path) -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(Path(folder).glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_sql(Path(__file__).parent / "plans" / "sql")

"""Reference SQL for the catalogue reports, one file per report, in DuckDB's dialect.

Each file states what its report returns over the views ``songs``,
``track_files`` and ``ingest_ledger``; the test suite runs it in DuckDB and
compares the result with the Spark report.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.name[:-4]: p.read_text() for p in resources.files(__name__).iterdir()
            if p.name.endswith(".sql")}

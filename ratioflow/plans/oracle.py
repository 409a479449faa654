"""Reference SQL (DuckDB dialect) stating what the file jobs and raw audits return.

Each ``sql/<job>.sql`` file is a query over the input tables, registered as
views under their names.  Those of the landing-file jobs may refer to the split
and checked files of ``sql/_landing.sql``, and those of the loads to the rows
that the files contribute, of ``sql/_loaded_rows.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

LANDING_JOBS = {"check_landing_files", "read_policies_csv", "read_payments_csv", "read_claims_json"}
LOAD_JOBS = {"append_raw_batch", "stream_ingest_landing"}


def _shared(name: str) -> str:
    text = (SQL_DIR / name).read_text()
    return "\n".join(l for l in text.splitlines() if not l.startswith("--"))


def reference_sql() -> dict[str, str]:
    """Job name -> complete DuckDB statement."""
    landing = _shared("_landing.sql")
    loaded = landing + ",\n" + _shared("_loaded_rows.sql")
    out = {}
    for f in sorted(SQL_DIR.glob("*.sql")):
        if f.name.startswith("_"):
            continue
        shared = loaded if f.stem in LOAD_JOBS else landing if f.stem in LANDING_JOBS else None
        out[f.stem] = f"WITH {shared}\n{f.read_text()}" if shared else f.read_text()
    return out

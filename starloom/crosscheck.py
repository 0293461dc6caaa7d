"""DuckDB reference queries that define the expected job output.

Each query is named after its job, lives in the adjacent `sql` directory, and reads views named
after the source tables. The queries favour clarity over speed; tests compare job output to them.
"""

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def list_checked_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in PACKAGE_DIR.glob("*/sql/*.sql"))


def load_job_sql(job_name: str) -> str:
    """Load a job's reference query, including the shared CTEs."""
    (path,) = PACKAGE_DIR.glob(f"*/sql/{job_name}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the CTEs shared by all reference queries."""
    ctes = (PACKAGE_DIR / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query})"

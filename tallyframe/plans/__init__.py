"""End-to-end jobs.  Each module holds the transforms for one domain and
``run_*`` functions that read the named tables from a folder; ``*.sql``
files beside them state the same results in plain SQL over those tables."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of ``name.sql`` kept beside the jobs."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))

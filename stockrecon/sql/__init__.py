"""Reference SQL in the DuckDB dialect, one file per job, named after the job.

Each file states what its job returns over views named after the raw tables
(``movements``, ``causes``, ...).  The test suite runs both and compares the rows.
Session settings assumed: ``SET TimeZone = 'UTC'``.
"""

from __future__ import annotations

from importlib import resources


def load_all() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out

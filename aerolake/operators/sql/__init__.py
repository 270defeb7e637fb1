"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named for the job it describes and reads the warehouse tables as
views of the same names. Tests run these statements on DuckDB over the test
tables and compare them with the Spark jobs.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()

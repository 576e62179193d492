"""Reference SQL kept beside the jobs: one ``.sql`` file per query, named for what it computes.

The statements run on DuckDB over the landed tables registered as views under
their table names; the tests compare each job with its statement.  Many build on the same
steps: a line ``-- opening: bars, indicators`` stands for those of ``opening_bars.sql`` and
``opening_indicators.sql``.
"""

from __future__ import annotations

from pathlib import Path
from types import ModuleType

_OPENING = "-- opening: "


def load_sql(module: ModuleType, name: str) -> str:
    """The statement ``<name>.sql`` stored in the folder of ``module``."""
    folder = Path(module.__file__).parent
    lines, begun = [], False
    for line in (folder / f"{name}.sql").read_text().splitlines():
        if line.startswith(_OPENING):
            steps = [(folder / f"opening_{part}.sql").read_text().rstrip() for part in line.removeprefix(_OPENING).split(", ")]
            line = (", " if begun else "WITH ") + "\n, ".join(step.split("\n", 1)[1] for step in steps)
        begun = begun or not line.startswith("--")
        lines.append(line)
    return "\n".join(lines)

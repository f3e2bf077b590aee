"""Reference SQL (DuckDB dialect) stating what each query returns.

Each file is named for the query it describes and runs over the raw tables
registered as views under their own names.  Tests compare the Spark jobs with
these statements.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_HERE = Path(__file__).parent


@lru_cache(maxsize=None)
def load(name: str) -> str:
    """Text of `<name>.sql`, with `-- include: <other>` lines expanded."""
    lines = []
    for line in (_HERE / f"{name}.sql").read_text().splitlines():
        if line.startswith("-- include: "):
            lines.append(load(line.removeprefix("-- include: ").strip()))
        else:
            lines.append(line)
    return "\n".join(lines)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))

"""Reference SQL (DuckDB dialect) that states the result of deterministic jobs.

Each job's SQL body lives in `plans/sql/<job>.sql`, beside the job's code.
Bodies read the data folder's tables registered as views under their own
names and may use the shared common table expressions of `_clean.sql`
(current lines to clean readings) and `_scored.sql` (stored-model scoring).
A body that starts with a comma adds its own expressions after the shared ones.
"""

from __future__ import annotations

import re
from importlib import resources

_SCORED_NAMES = re.compile(r"\b(zlong|walk|paths|raws|proj|scored)\b")


def _read(name: str) -> str:
    return resources.files("sensorlens.plans").joinpath("sql", name).read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def compose(body: str) -> str:
    """Full SQL of a job body: the shared expressions it needs, then the body."""
    prefix = _strip_comments(_read("_clean.sql")).strip()
    if _SCORED_NAMES.search(body):
        prefix += ",\n" + _strip_comments(_read("_scored.sql")).strip()
    body = body.strip()
    if body.startswith(","):
        return f"WITH RECURSIVE {prefix}\n{body}"
    return f"WITH RECURSIVE {prefix}\n{body}"


def job_names() -> list[str]:
    folder = resources.files("sensorlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def oracle_sql() -> dict[str, str]:
    """Job name to full DuckDB SQL."""
    return {name: compose(_read(f"{name}.sql")) for name in job_names()}

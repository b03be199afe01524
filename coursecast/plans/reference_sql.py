"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<name>.sql`` file is written against views named like the raw
tables (courses, teachers, enrollments, scenarios, ...).  A file may refer to another
as ``{name}``; it is replaced by that file's SQL as a subquery.  The test suite runs these in DuckDB and compares them with the
Spark results.
"""

from __future__ import annotations

import re
from importlib import resources


def _read(name: str) -> str:
    return resources.files("coursecast.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    out = {}
    for entry in sorted(resources.files("coursecast.plans").joinpath("sql").iterdir(), key=lambda p: p.name):
        if not entry.name.endswith(".sql"):
            continue
        name = entry.name[:-4]
        query = name if name != "course_facts" else "prepare_course_facts"
        out[query] = re.sub(r"\{(\w+)\}", lambda other: f"({_read(other[1])})", _read(name))
    return out

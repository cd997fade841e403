"""Reference SQL definitions of the queries, in DuckDB's dialect, for the default reporting date.

Each package stores `sql/<query>.sql` next to its Spark code. The definitions favour clarity over
scalability, and the tests validate the Spark results against them.

A definition references input tables by name and declares dependencies on other definitions in
leading `-- uses: a, b` lines. `a as t` substitutes `a` for table `t` in everything that follows.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_files())


def sql_definition(name: str) -> str:
    """Return a definition as a single SQL statement, with its dependencies inlined as CTEs."""
    sql = _files()[name].read_text(encoding="utf-8")
    body = _USES_PATTERN.sub("", sql).strip()
    deps = [
        item.split(" as ")
        for line in _USES_PATTERN.findall(sql)
        for item in line.split(", ")
    ]
    if not deps:
        return body
    ctes = ",\n".join(f"{dep[-1]} AS (\n{sql_definition(dep[0])}\n)" for dep in deps)
    if body.startswith("WITH "):
        return f"WITH {ctes},\n{body.removeprefix('WITH ')}"
    return f"WITH {ctes}\n{body}"


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

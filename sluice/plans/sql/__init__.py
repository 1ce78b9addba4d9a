"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<query>.sql`` computes one job's result over the input tables
registered as views under their table names. A line ``-- use: <fragment>``
pulls in the common table expressions of ``_<fragment>.sql``. The tests run
these statements with DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_USE = re.compile(r"^-- use: (\w+)\s*$", re.M)


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str) -> str:
    """The full statement for ``name`` with its fragments inlined.

    Leading ``-- use`` lines open the WITH clause; a ``-- use`` line further
    down is replaced in place (between the statement's own CTEs).
    """
    lines = _text(name).strip().splitlines()
    head = []
    while lines and _USE.match(lines[0]):
        head.append(_USE.match(lines[0]).group(1))
        lines = lines[1:]
    body = "\n".join(
        _text(f"_{_USE.match(x).group(1)}").strip() if _USE.match(x) else x for x in lines
    ).strip()
    if not head:
        return body
    parts = "\n".join(_text(f"_{u}").strip() for u in head)
    if body[:4].upper() == "WITH":
        return f"WITH {parts}\n{body[4:].strip()}"
    if body[:6].upper() == "SELECT":
        return f"WITH {parts.rstrip().rstrip(',')}\n{body}"
    return f"WITH {parts}\n{body}"


def names() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def all_statements() -> dict[str, str]:
    return {n: load(n) for n in names()}

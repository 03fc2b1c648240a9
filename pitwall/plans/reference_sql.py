"""DuckDB SQL for the models, written independently of the Spark code, as a cross-check.

Each ``sql/<model>.sql`` file holds one SELECT over the raw tables (registered
as views under their names) and over other models by name. ``model_sql`` turns
a model into one self-contained statement by adding the models it names as
CTEs, in dependency order. Three shorthands are expanded: ``{duration:COL}``
(text to milliseconds), ``{outcome:COL}`` (status text to outcome) and
``{as_of}`` (the fixed reference time).
"""

from __future__ import annotations

import re
from datetime import datetime
from functools import cache
from importlib import resources

from pitwall.plans.models import DEFAULT_AS_OF
from pitwall.plans.star import DISQUALIFIED_STATUSES, NOT_STARTED_STATUSES


def _duration(col: str) -> str:
    t = f"trim({col}, ' ')"
    whole = f"string_split(split_part({t}, '.', 1), ':')"
    return (f"(CASE WHEN regexp_full_match({t}, '(?:[0-9]+:){{0,2}}[0-9]+[.][0-9]{{1,3}}') THEN "
            f"TRY_CAST((CASE len({whole}) "
            f"WHEN 3 THEN CAST({whole}[1] AS HUGEINT) * 3600000 + CAST({whole}[2] AS HUGEINT) * 60000 "
            f"+ CAST({whole}[3] AS HUGEINT) * 1000 "
            f"WHEN 2 THEN CAST({whole}[1] AS HUGEINT) * 60000 + CAST({whole}[2] AS HUGEINT) * 1000 "
            f"ELSE CAST({whole}[1] AS HUGEINT) * 1000 END) "
            f"+ CAST(rpad(split_part({t}, '.', 2), 3, '0') AS HUGEINT) AS BIGINT) END)")


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _outcome(col: str) -> str:
    u = f"upper({col})"
    return (f"(CASE WHEN {u} = 'FINISHED' OR {u} LIKE '+%LAP%' THEN 'FINISHED' "
            f"WHEN {u} IN ({_quoted(DISQUALIFIED_STATUSES)}) THEN 'DISQUALIFIED' "
            f"WHEN {u} IN ({_quoted(NOT_STARTED_STATUSES)}) THEN 'NOT_STARTED_OR_CLASSIFIED' "
            f"ELSE 'DNF' END)")


def _expand(sql: str, as_of: datetime) -> str:
    sql = re.sub(r"\{duration:([A-Za-z0-9_.]+)\}", lambda m: _duration(m.group(1)), sql)
    sql = re.sub(r"\{outcome:([A-Za-z0-9_.]+)\}", lambda m: _outcome(m.group(1)), sql)
    return sql.replace("{as_of}", f"TIMESTAMP '{as_of.isoformat(sep=' ')}'")


@cache
def _files() -> dict[str, str]:
    folder = resources.files("pitwall.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}


def _deps(name: str) -> list[str]:
    text = _files()[name]
    return [m for m in _files() if m != name and re.search(rf"\b{m}\b", text)]


def available() -> list[str]:
    """Models that have SQL."""
    return sorted(_files())


def model_sql(name: str, as_of: datetime = DEFAULT_AS_OF) -> str:
    """One DuckDB statement computing ``name`` from the raw tables."""
    order: list[str] = []

    def visit(m: str) -> None:
        for d in _deps(m):
            if d not in order:
                visit(d)
        if m not in order:
            order.append(m)

    visit(name)
    body = _expand(_files()[name].strip().rstrip(";"), as_of)
    ctes = [f"{m} AS (\n{_expand(_files()[m].strip().rstrip(';'), as_of)}\n)" for m in order[:-1]]
    if not ctes:
        return body
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body

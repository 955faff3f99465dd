"""Reference SQL (DuckDB dialect) for the published tables.

Each ``<table>.sql`` file states what one table returns in plain SQL over
the raw tables, written in the direct pair-join form.  It serves as an
independent check of the Spark plans, which compute the same results
without building those pairs.  A file may refer to other tables by name;
:func:`reference_sql` adds every table it depends on as a CTE.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources


@lru_cache(maxsize=None)
def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


@lru_cache(maxsize=None)
def available() -> tuple[str, ...]:
    return tuple(
        sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
    )


def _dependencies(name: str, seen: list[str]) -> None:
    text = _text(name)
    for other in available():
        if other != name and other not in seen and re.search(rf"\b{other}\b", text):
            _dependencies(other, seen)
            if other not in seen:
                seen.append(other)


def reference_sql(name: str) -> str:
    """Self-contained SQL for table ``name`` over the raw tables."""
    deps: list[str] = []
    _dependencies(name, deps)
    body = _text(name).strip()
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d).strip()}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"

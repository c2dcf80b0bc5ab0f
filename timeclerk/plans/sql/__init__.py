"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<name>.sql`` file computes one job's result from the source tables,
registered as views under their own names. A file that starts with a
``-- needs:`` line uses shared derived relations (e.g. ``classified``, the
attendance load's output); ``reference_sql`` prepends their definitions as
common table expressions. The tests run these statements on DuckDB and
compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
# Shared relations, in dependency order: name -> file holding its SELECT.
_SHARED = {"classified": "classified_attendance", "punches": "accepted_punches"}


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    shared = set(_SHARED.values())
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in shared)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    body = _read(name).strip()
    first = body.splitlines()[0]
    needs: list[str] = []
    if first.startswith("-- needs:"):
        needs = [n.strip() for n in first.split(":", 1)[1].split(",") if n.strip()]
    ctes = [f"{rel} AS (\n{_read(_SHARED[rel]).strip().rstrip(';')}\n)" for rel in _SHARED if rel in needs]
    if not ctes:
        return body
    lines = [ln for ln in body.splitlines() if not ln.startswith("-- needs:")]
    comments = [ln for ln in lines if ln.startswith("--")]
    rest = "\n".join(ln for ln in lines if not ln.startswith("--")).strip()
    head = "\n".join(comments + ["WITH " + ",\n".join(ctes)])
    if rest[:4].upper() == "WITH":
        return head + ",\n" + rest[4:].lstrip()
    return head + "\n" + rest

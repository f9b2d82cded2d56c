"""Reference SQL for DuckDB that states what each job returns.

One ``.sql`` file per job in the ``sql`` folder beside this module, named for
the job. Each runs over the warehouse export's tables registered as views
under their own names, and serves as an independent check of the job.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("twinscope.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }


ORACLE_SQL: dict[str, str] = _load()

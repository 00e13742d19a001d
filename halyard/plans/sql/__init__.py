"""Reference SQL for the jobs, written independently of the Spark code.

Each ``<job>.sql`` states in plain SQL (DuckDB dialect, over views named
after the stored tables) what the job of the same name returns.  The tests
run both and compare.  Shared derivations live in ``_<name>.sql`` fragments
and are spliced in where a statement says ``{{name}}``.
"""

from __future__ import annotations

import re
from importlib import resources

_FRAGMENT = re.compile(r"\{\{(\w+)\}\}")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def load(name: str) -> str:
    """The statement for one job, with its fragments spliced in."""
    text = _read(f"{name}.sql")
    for _ in range(5):
        spliced = _FRAGMENT.sub(lambda m: "(" + _read(f"_{m.group(1)}.sql").strip().rstrip(";") + ")", text)
        if spliced == text:
            break
        text = spliced
    return text.strip().rstrip(";")

"""DuckDB statements that state what some queries return, for cross-checking.

Each statement lives in ``sql/<query>.sql`` beside this module and runs over the stored
tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    folder = resources.files("trendlens.plans").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out

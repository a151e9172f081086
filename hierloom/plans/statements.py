"""DuckDB SQL stating the results of the queries whose result SQL can state.

Each ``sql/<name>.sql`` file is a self-contained query over the tables
registered as views under their names (dwellings, households, persons,
codebook, territories, dictionary_lines). Tests compare every query with its
file.
"""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    folder = resources.files("hierloom.plans").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out

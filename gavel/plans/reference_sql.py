"""DuckDB SQL stating what each query returns, kept beside the queries as a test oracle.

Each ``NAME.sql`` file in this folder is plain SQL over views named after the tables
(``auction_sales``, ``sale_feed_lines``, ``lot_listings``).
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()

"""End-to-end jobs and one job per report, each over a folder of input tables.

Beside the job modules, ``<query>.sql`` files hold DuckDB SQL that states what
a query returns over the same input tables (registered as views under their
names); the tests compare each query with its SQL.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, from the ``.sql`` files of this package."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out

"""Reference SQL for the named reports, one ``<report>.sql`` file each.

Each file is a DuckDB query over views named after the tables; it states
what the report of the same name returns, and the tests compare the two.
Reports whose result SQL cannot state exactly (fitted models, streams
checked by other means, measured timings) have no file.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql() -> dict[str, str]:
    """Report name to its reference SQL."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out

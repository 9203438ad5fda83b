"""Reference statements of query results as DuckDB SQL, kept beside the operators.

Each ``<query>.sql`` file in this folder states, over the tables registered as views under their
own names, what the query of that name returns. They serve as independent checks of the Spark
operators; nothing in the library executes them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every ``.sql`` file beside the operators."""
    folder = resources.files("fraudlens.operators")
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))

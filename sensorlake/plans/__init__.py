"""Jobs over a folder of tables: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

Some jobs have a DuckDB statement of their result beside their code
(``<name>.sql`` in this folder), over the same tables registered as views
under their names; tests compare the job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what job ``name`` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()

"""SQL statements of job results, kept beside the jobs they describe.

Some jobs carry a plain SQL statement of what they return, written for a DuckDB session in which
each input table is a view under its own name. Tests run it and compare it with the Spark job.
A statement may name another statement as ``{{name}}`` (same package) or ``{{package:name}}``; it
is replaced by that statement's text, so the merged tables are spelled out once.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(?:([\w.]+):)?(\w+)\}\}")


def load_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` in ``package`` (for example ``docmart.plans``), includes resolved."""
    text = resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: load_sql(m.group(1) or package, m.group(2)), text)

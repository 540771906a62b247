"""Reference SQL kept beside the analyses.

Some analyses have a plain-SQL statement of what they return, written for
an embedded SQL engine over views named after the raw tables and using the
default parameters.  The tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` stored in ``package`` (for example ``tablewise.plans.sales``)."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available(package: str) -> list[str]:
    """Names of the reference statements stored in ``package``."""
    return sorted(p.name[:-4] for p in resources.files(package).iterdir()
                  if p.name.endswith(".sql"))

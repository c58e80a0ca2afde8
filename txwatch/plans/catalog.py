"""Job registry used by the CLI to look up jobs by name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from txwatch.plans import (
    alerting,
    detection,
    intake,
    learning,
    monitoring,
    networks,
    notifications,
    reports,
    stages,
    traffic,
    updates,
    upkeep,
)

_MODULES = (
    updates,
    intake,
    alerting,
    traffic,
    notifications,
    monitoring,
    upkeep,
    detection,
    networks,
    reports,
    learning,
    stages,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def equivalent_sql(name: str) -> str | None:
    """Return the job's equivalent DuckDB SQL (without processing times), or None if it has none."""
    return getattr(sys.modules[JOBS[name].__module__], f"{name.upper()}_SQL", None)

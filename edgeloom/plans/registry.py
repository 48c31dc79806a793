"""Registry of all built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from edgeloom.plans import (
    analytics,
    archive,
    conversion,
    dumps,
    exports,
    generation,
    layouts,
    maintenance,
    predictions,
    streams,
)

JOB_MODULES = (
    conversion,
    archive,
    generation,
    exports,
    dumps,
    maintenance,
    layouts,
    streams,
    analytics,
    predictions,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

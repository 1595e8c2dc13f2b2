"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardflow.plans import (
    audits,
    beds,
    changes,
    listings,
    loads,
    models,
    patients,
    sharing,
    spread,
    statements,
    stays,
    streams,
    treatments,
    views,
)

MODULES = (
    loads,
    statements,
    audits,
    views,
    changes,
    streams,
    sharing,
    patients,
    stays,
    beds,
    treatments,
    spread,
    models,
    listings,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

"""Registry of runnable queries and jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetlens.plans import (
    alerts,
    capacity,
    extracts,
    imports,
    loads,
    metrics,
    models,
    reports,
    sync,
    topology,
    upkeep,
)
from fleetlens.streaming import alerts as alert_streams
from fleetlens.streaming import events as event_streams
from fleetlens.streaming import samples as sample_streams

Job = Callable[..., DataFrame]

MODULES = (
    extracts,
    upkeep,
    imports,
    loads,
    sync,
    metrics,
    reports,
    capacity,
    alerts,
    topology,
    models,
    event_streams,
    sample_streams,
    alert_streams,
)


def _is_job_function(function: Callable) -> bool:
    leading_params = list(inspect.signature(function).parameters)[:2]
    return not function.__name__.startswith("_") and leading_params in (
        ["spark", "source"],
        ["spark", "store"],
    )


# Public functions defined in MODULES whose first parameters are (spark, source) or (spark, store).
JOBS: dict[str, Job] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and _is_job_function(member)
}

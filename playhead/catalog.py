"""Registry of runnable jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from playhead.plans import (
    audience,
    collection,
    discovery,
    erasure,
    health,
    predictions,
    presets,
    quality,
    repairs,
    reports,
    sessions,
    streams,
    usage,
)

Job = Callable[..., DataFrame]

_MODULES = (
    collection,
    sessions,
    reports,
    repairs,
    erasure,
    quality,
    health,
    discovery,
    usage,
    audience,
    predictions,
    streams,
)

JOBS: dict[str, Job] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Deterministic variant of each job: the result depends only on the landed tables.
REPEATABLE_JOBS: dict[str, Job] = {
    name: getattr(presets, name, job) for name, job in JOBS.items()
}


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]

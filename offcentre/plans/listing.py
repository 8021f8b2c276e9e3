"""Registry of built-in jobs by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from offcentre.plans import (
    detection,
    end_to_end,
    evaluation,
    labelling,
    loading,
    preparation,
    refitting,
    streams,
    training,
    triage,
    tuning,
)

_JOB_MODULES = (
    loading,
    preparation,
    training,
    refitting,
    labelling,
    evaluation,
    detection,
    tuning,
    triage,
    end_to_end,
    streams,
)


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }

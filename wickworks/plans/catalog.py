"""Registry of batch jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wickworks.plans import (
    daily,
    history,
    ingest,
    intraday,
    learning,
    quality,
    relations,
    runs,
    sectors,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        runs,
        ingest,
        daily,
        quality,
        sectors,
        history,
        intraday,
        relations,
        learning,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
}


def stores_tables(job_name: str) -> bool:
    """Return whether the job writes tables, as indicated by an ``output_dir`` parameter."""
    return "output_dir" in inspect.signature(JOBS[job_name]).parameters

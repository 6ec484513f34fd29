"""Job registry. Each job takes a SparkSession and the input directory, and returns a DataFrame.

Jobs that write output also take `output_dir`, and their docstrings list the subdirectories they
create. If it is omitted, they write to a new directory under `spark.checkpoint.dir`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleettrail.plans import (
    admission,
    collection,
    end_to_end,
    estimates,
    fleet,
    hunts,
    landed_files,
    learning,
    reports,
    signals,
    store,
    streams,
)

_MODULES = (
    signals,
    admission,
    collection,
    end_to_end,
    landed_files,
    store,
    reports,
    hunts,
    fleet,
    estimates,
    learning,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

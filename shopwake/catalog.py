"""Job discovery and lookup by name, for the CLI and schedulers."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from shopwake import plans, streaming
from shopwake.streaming.job import StreamJob


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return all ``(spark, data_dir, ...)`` functions, keyed by name. Each runs one job over a data folder."""
    functions = filter(inspect.isfunction, _iter_public_members())
    return {
        job.__name__: job
        for job in functions
        if list(inspect.signature(job).parameters)[1:2] == ["data_dir"]
    }


def discover_stream_jobs() -> dict[str, type[StreamJob]]:
    """Return all concrete streaming job classes, keyed by output name."""
    classes = filter(inspect.isclass, _iter_public_members())
    return {
        job.name: job
        for job in classes
        if issubclass(job, StreamJob) and not inspect.isabstract(job)
    }


def summary(job: object) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _iter_public_members() -> Iterator[object]:
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                if (
                    not name.startswith("_")
                    and getattr(member, "__module__", None) == module_info.name
                ):
                    yield member

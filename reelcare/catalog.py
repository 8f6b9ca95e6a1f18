"""Job catalog. A job is a public function that takes a session and a data directory and returns a DataFrame."""

import inspect
import re
from collections.abc import Callable, Sequence
from importlib import import_module, resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_MODULES = (
    "reelcare.ingest.jobs",
    "reelcare.ratings.queries",
    "reelcare.ratings.report_jobs",
    "reelcare.ratings.change_jobs",
    "reelcare.clinic.queries",
    "reelcare.clinic.jobs",
    "reelcare.clinic.change_jobs",
    "reelcare.clinic.monthly_table",
    "reelcare.clinic.replay.job",
    "reelcare.streaming.ratings",
    "reelcare.streaming.landing",
    "reelcare.streaming.clinic",
)


def jobs(modules: Sequence[str] = JOB_MODULES) -> dict[str, Job]:
    """Return all jobs defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(import_module(module)).items()
        if inspect.isfunction(function)
        and function.__module__ == module
        and not name.startswith("_")
    }


def load_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of a job run with default options, or None if it has no SQL equivalent.

    The query is read from the ``sql`` directory next to the job's module. Each ``-- include package/name``
    directive expands to common table expressions shared by several queries.
    """
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    path = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return _expand_sql_includes(path) if path.is_file() else None


def _expand_sql_includes(path: Traversable) -> str:
    def resolve_include(match: re.Match) -> str:
        return _expand_sql_includes(
            resources.files(f"reelcare.{match[1]}")
            / "sql"
            / "parts"
            / f"{match[2]}.sql"
        )

    return re.sub(
        r"^-- include (\w+)/(\w+)\n",
        resolve_include,
        path.read_text(encoding="utf-8"),
        flags=re.MULTILINE,
    )

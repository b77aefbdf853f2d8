"""Job discovery and the reference SQL that defines each job's expected output."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from starloom import plans, streaming

Job = Callable[..., DataFrame]

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def jobs() -> dict[str, Job]:
    """Return all public `(spark, source_dir, ...)` functions in `plans` and `streaming`, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(import_module(module.name))
            jobs_by_name |= {
                name: member
                for name, member in members.items()
                if _is_job(member, module.name)
            }
    return jobs_by_name


def _is_job(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__.startswith("_")
    ):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "source_dir"]


@cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def load_job_sql(name: str) -> str:
    """Load a job's reference DuckDB query over the landing tables, expanding `${name}` includes as subqueries."""
    sql = sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_job_sql(match[1])})", sql)

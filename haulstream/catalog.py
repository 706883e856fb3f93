"""Discover the jobs that run on a data directory and load their reference SQL.

A ``.sql`` file next to a job contains one DuckDB query over the input tables. Tests compare its result with the
job's output. The file's first line may list other ``.sql`` files to include as CTEs, with optional aliases:
``-- uses: order_wire_values as wire_values, encoded_frames``.
"""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_ROOT = Path(__file__).parent
_JOB_PACKAGES = ("haulstream.plans", "haulstream.streaming", "haulstream.models")


def discover_jobs() -> dict[str, Job]:
    """Return every ``run_<name>(spark, data_dir)`` function in the job packages, keyed by job name."""
    jobs = {}
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            jobs |= {
                name.removeprefix("run_"): job
                for name, job in members.items()
                if name.startswith("run_")
            }
    return dict(sorted(jobs.items()))


def get_sql_statements() -> dict[str, str]:
    """Return the reference query for each job that has one, with its dependencies inlined as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8") for path in _ROOT.rglob("*.sql")
    }

    def resolve_ctes(reference: str) -> dict[str, str]:
        name, _, alias = reference.partition(" as ")
        uses_match = re.match(r"-- uses: (.*)", sql_by_name[name])
        ctes = {}
        for dependency in uses_match.group(1).split(", ") if uses_match else []:
            ctes |= resolve_ctes(dependency)
        return ctes | {alias or name: sql_by_name[name]}

    def build_statement(name: str) -> str:
        definitions = ",\n".join(
            f"{cte_name} AS (\n{sql})" for cte_name, sql in resolve_ctes(name).items()
        )
        return f"WITH {definitions}\nSELECT * FROM {name}"

    return {
        name: build_statement(name) for name in discover_jobs() if name in sql_by_name
    }

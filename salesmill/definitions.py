"""Discovery of built-in queries and the reference SQL for those with exact results.

Reference SQL lives in a ``sql`` directory next to each query's code. It targets DuckDB and is not
tuned for scale; the tests validate the Spark jobs against it. A ``-- uses: a, b as c`` directive
exposes the results of files ``a`` and ``b`` as the CTEs ``a`` and ``c``.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from salesmill import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]
SALES_PACKAGES = (plans, streaming)


def discover_queries() -> dict[str, Query]:
    """Find all public ``(spark, data_dir)`` functions in the sales ``queries`` modules."""
    module_infos = [
        module
        for package in SALES_PACKAGES
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    modules = [
        import_module(module.name)
        for module in module_infos
        if module.name.endswith(".queries")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


@cache
def sql_files() -> dict[str, Path]:
    """Return the reference SQL paths, keyed by file stem."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


def build_standalone_sql(path: Path) -> str:
    """Return a file's SQL as one statement over the input tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def read_with_dependencies(sql_path: Path) -> str:
        sql = sql_path.read_text(encoding="utf-8")
        directives = re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
        for entry in (entry for line in directives for entry in line.split(", ")):
            name, _, alias = entry.partition(" as ")
            if (alias or name) not in ctes:
                ctes[alias or name] = read_with_dependencies(
                    sql_files().get(name) or sql_path.with_stem(name)
                )
        return sql

    statement = read_with_dependencies(path)
    if not ctes:
        return statement
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{statement})"

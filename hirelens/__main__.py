"""Run one job over a folder of tables and write its result.

    python -m hirelens <job> <tables folder> <output folder> [--format parquet|json|csv]
    spark-submit --py-files hirelens.zip hirelens/__main__.py <job> <tables folder> <output folder>
    python -m hirelens --list

The job is any public function of ``(spark, tables folder)`` in ``hirelens.plans``
(``monthly_kpis``, ``quality_gate_report``, ``model_build_tests``, ...). The output folder
must not exist yet; nothing already there is replaced.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hirelens.plans import (
    current_state,
    daily_refresh,
    dashboard_refresh,
    model_build,
    parity,
    published_models,
    quality_gate,
    reports,
    vacancy_history,
)

_MODULES = (
    reports, dashboard_refresh, model_build, published_models, quality_gate, current_state, vacancy_history, daily_refresh, parity
)


def jobs() -> dict:
    """Every job function of ``(spark, tables folder)``, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and sig.return_annotation in ("DataFrame", "DataFrame | None"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hirelens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; use --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"hirelens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line (for example under spark-submit).

    python -m hiremart skills.optimal_skills s3a://bucket/warehouse \\
        --param role="Data Analyst" --param min_count=50 --out s3a://bucket/out/optimal_skills

The job's result is written as Parquet to ``--out`` (which must not exist
yet); without ``--out`` the first rows are printed.  The Spark session comes
from the submitting environment, so cluster settings such as
``spark.checkpoint.dir`` apply unchanged.
"""

from __future__ import annotations

import argparse
import ast
import importlib
import sys

PLAN_MODULES = [
    "checks", "explore", "listings", "logs", "marts", "postings", "priority", "shop", "skills", "upkeep", "warehouse",
]


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def resolve(name: str):
    """``module.job`` from ``hiremart.plans`` (or ``streaming.job``)."""
    module, _, job = name.rpartition(".")
    package = "hiremart.streaming.jobs" if module == "streaming" else f"hiremart.plans.{module}"
    if module != "streaming" and module not in PLAN_MODULES:
        raise SystemExit(f"unknown module {module!r}; one of {', '.join(PLAN_MODULES + ['streaming'])}")
    fn = getattr(importlib.import_module(package), job, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"unknown job {name!r}")
    return fn


def main(argv: list[str] | None = None, spark=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m hiremart", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.job, e.g. skills.optimal_skills")
    parser.add_argument("base", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE", help="job parameter")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        key, sep, value = item.partition("=")
        if not sep:
            raise SystemExit(f"--param needs KEY=VALUE, got {item!r}")
        params[key] = _value(value)
    if spark is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"hiremart {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.base, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])

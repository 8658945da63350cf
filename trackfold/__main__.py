"""Run one job from the command line and write its result as Parquet.

    python -m trackfold plans.milestones.delivery_milestones /data/shipments /out/delivery

The job is named by its module path under ``trackfold`` and must take
``(spark, folder)``.  The session comes from ``SparkSession.builder``, so the
usual ``spark-submit`` settings apply.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    module_path, _, name = job.rpartition(".")
    if not module_path:
        raise SystemExit(f"name a job as module.function, e.g. plans.milestones.delivery_milestones, not {job!r}")
    module = importlib.import_module(f"trackfold.{module_path}")
    fn = getattr(module, name, None)
    if not callable(fn):
        raise SystemExit(f"trackfold.{module_path} has no job {name!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m trackfold", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module path of the job under trackfold, e.g. plans.audits.bad_event_id_audit")
    parser.add_argument("tables", help="folder holding <table>.parquet for each input table")
    parser.add_argument("output", help="where to write the job's result as Parquet (replaced if present)")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"trackfold {args.job}").getOrCreate()
    job(spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()

"""Run one job and store its result: ``python -m loomkit JOB FOLDER OUTPUT``.

``JOB`` is a job name from ``loomkit.plans`` (for example ``word_count`` or
``stream_sliding_tag_count``), ``FOLDER`` holds the input Parquet tables (or,
for jobs over files, the text, JSON Lines or CSV files) and ``OUTPUT`` is the
folder the result is written to as Parquet. Under
``spark-submit`` the cluster's session settings apply; otherwise a local
session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from loomkit.plans import catalog_jobs, people_jobs, post_jobs, reading_jobs, record_jobs, stream_jobs, text_jobs
from loomkit.session import ensure_checkpoint_dir, local_session

JOB_MODULES = (text_jobs, post_jobs, reading_jobs, catalog_jobs, people_jobs, record_jobs, stream_jobs)


# Names of a job's input folder: the tables folder, or a folder of files.
FOLDER_PARAMETERS = ("folder", "text_folder", "json_folder", "csv_folder")


def available_jobs() -> dict[str, object]:
    """Public functions returning one DataFrame from (spark, input folder), other parameters optional."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            if signature.return_annotation != "DataFrame":
                continue
            if len(params) >= 2 and params[0].name == "spark" and params[1].name in FOLDER_PARAMETERS and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            ):
                jobs[name] = fn
    return jobs


def main(argv: list[str]) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m loomkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="input folder: <table>.parquet tables, or the files a folder job reads")
    parser.add_argument("output", help="folder to write the result to (Parquet)")
    parser.add_argument("--mode", default="errorifexists", help="write mode (default: fail if output exists)")
    args = parser.parse_args(argv)

    active = SparkSession.getActiveSession()
    spark = active if active is not None else local_session()
    ensure_checkpoint_dir(spark)
    jobs[args.job](spark, args.folder).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))

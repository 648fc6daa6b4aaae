"""Run one popstrat job from the command line and write its result as Parquet.

    spark-submit --py-files popstrat.zip --conf spark.checkpoint.dir=hdfs:///tmp/popstrat \\
        popstrat/__main__.py JOB INPUT OUTPUT [name=value ...]

or ``python -m popstrat ...`` on one machine.  JOB is a function of
``popstrat.plans.jobs`` (for example ``stratify`` or
``score_requests_batch``).  INPUT is the data folder or, for jobs that start
from VCF files, their path, which may be a pattern.  ``name=value`` pairs set the
other parameters by their declared types: numbers, text, comma-separated lists,
and ``none`` where a parameter can be left out.  The session
comes from the environment (``spark-submit`` settings); it must name a
shared ``spark.checkpoint.dir``.  A batch run needs no web UI, so it is
switched off; the event log records stage and task times.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from popstrat.plans import jobs


def _value(text: str, declared: str):
    """``text`` as the declared type of a parameter, so that contig 6 stays text."""
    if text.lower() == "none" and "None" in declared:
        return None
    if declared.startswith(("Iterable", "list")):
        return [int(item) if "int" in declared else item for item in text.split(",") if item]
    return int(text) if declared.startswith("int") else text


def available_jobs() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:1] == ["spark"] and params[1:2] in (["data_dir"], ["vcf_paths"]) and not name.startswith("_"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="popstrat", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("input", help="data folder, or path of VCF files")
    parser.add_argument("output")
    parser.add_argument("params", nargs="*", help="name=value keyword parameters of the job")
    args = parser.parse_args(argv)
    declared = inspect.signature(getattr(jobs, args.job)).parameters
    kwargs = {}
    for item in args.params:
        name, _, value = item.partition("=")
        if name not in declared:
            parser.error(f"{args.job} has no parameter {name}")
        kwargs[name] = _value(value, str(declared[name].annotation))
    spark = SparkSession.builder.appName(f"popstrat-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.input, **kwargs)
    result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

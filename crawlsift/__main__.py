"""Run one job over a folder of crawl tables and write its result.

    python -m crawlsift JOB TABLES_DIR OUTPUT [--format parquet|json] [--master local[8]]

JOB is the name of a function of ``(spark, tables_dir)`` in ``crawlsift.jobs``,
``crawlsift.plans.analytics``, ``crawlsift.plans.recommend`` or, with a
``_job`` suffix, ``crawlsift.streaming.jobs``.
"""

from __future__ import annotations

import argparse
import inspect


def _find(name: str):
    from crawlsift import jobs
    from crawlsift.plans import analytics, recommend
    from crawlsift.streaming import jobs as streams

    for module in (jobs, analytics, recommend):
        fn = getattr(module, name, None)
        if callable(fn) and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
            return fn
    fn = getattr(streams, f"{name}_job", None)
    if callable(fn):
        return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crawlsift", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    from crawlsift.session import build_session

    spark = build_session(args.master)
    df = _find(args.job)(spark, args.tables_dir)
    writer = df.write.mode("errorifexists")
    if args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.output)
    else:
        writer.parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()

"""Run a named report over a folder of exam tables.

    python -m scorelens REPORT FOLDER [OUTPUT] [--format parquet|csv] [--master URL]

Without OUTPUT the first rows are printed; with it the whole result is
written (the target must not exist).  `python -m scorelens --list` lists the
reports.
"""

from __future__ import annotations

import argparse

from scorelens.catalog import reports
from scorelens.session import build_session
from scorelens.sources.sinks import write_report


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scorelens", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    catalog = reports()
    if args.list or not args.report:
        for name in sorted(catalog):
            doc = (catalog[name].__doc__ or "").strip().split("\n\n")[0]
            print(f"{name:32s} {' '.join(doc.split())}")
        return
    if args.report not in catalog or not args.folder:
        parser.error(f"unknown report {args.report!r} or missing folder; see --list")
    spark = build_session(args.master)
    result = catalog[args.report](spark, args.folder)
    if args.output:
        write_report(result, args.output, args.format)
    else:
        result.show(50, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()

"""Run one report against an export folder and write its result.

    python -m catshift <report> <tables_dir> <output_path> [--format parquet|json|csv]
                       [--master local[8]] [--param name=value ...] [--replace]

``--param`` passes keyword parameters such as ``as_of=2026-12-31`` or
``scope_text=organizations/123``; dates are given as YYYY-MM-DD.
"""

from __future__ import annotations

import argparse
import datetime as dt
import re

from catshift.plans import queries
from catshift.session import build_session

_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _value(text: str):
    if _DATE.match(text):
        return dt.date.fromisoformat(text)
    if text.isdigit():
        return int(text)
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="catshift", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report")
    parser.add_argument("tables_dir")
    parser.add_argument("output_path")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--param", action="append", default=[])
    parser.add_argument("--replace", action="store_true",
                        help="replace an existing output instead of failing")
    args = parser.parse_args(argv)
    report = getattr(queries, args.report, None)
    if report is None or args.report.startswith("_"):
        parser.error(f"unknown report {args.report!r}")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(master=args.master)
    df = report(spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    mode = "overwrite" if args.replace else "errorifexists"
    df.write.mode(mode).format(args.format).save(args.output_path)


if __name__ == "__main__":
    main()

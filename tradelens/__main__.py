"""Command line: refresh the seven standard reports from delivered text files.

    python -m tradelens reports [--strict] --out OUTPUT_DIR INPUT [INPUT ...]

INPUT is a delivered ``;`` file or a folder of them; every file is read once and
the reports Q1 to Q7 are written below OUTPUT_DIR, each replacing its earlier
version.  The line count of each report is printed.
"""

import argparse

from pyspark.sql import SparkSession

from tradelens.plans.reports import run_all_reports
from tradelens.sources.lines import parse_lines, read_text_lines


def main(argv: list[str] | None = None) -> None:
    """Run the command given in ``argv`` (the process arguments by default)."""
    parser = argparse.ArgumentParser(prog="tradelens")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("reports", help="refresh the seven standard reports")
    rep.add_argument("--out", required=True, help="folder that receives one folder per report")
    rep.add_argument("inputs", nargs="+", help="delivered files or folders of them")
    rep.add_argument(
        "--strict",
        action="store_true",
        help="fail when a report needs a missing field or an unreadable number instead of reading it as null",
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tradelens-reports").getOrCreate()
    lines = read_text_lines(spark, args.inputs)
    counts = run_all_reports(spark, parse_lines(lines, keep=(), strict=args.strict), args.out)
    for row in counts.orderBy("report").collect():
        print(f"{row['report']}\t{row['n_lines']}")


if __name__ == "__main__":
    main()

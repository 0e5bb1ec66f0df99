"""Run one job from the command line.

    python -m marginscope <job> <source_dir> [--out PATH] [--rows N]
        [--category C] [--subcategory S] [--channel C]

Without ``--out`` the first rows of the result are printed; with it the result
is written as Parquet to PATH (replacing it).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from marginscope import jobs
from marginscope.session import apply_recommended


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marginscope")
    parser.add_argument("job", help="a function of marginscope.jobs, e.g. leakage_by_channel")
    parser.add_argument("source_dir", help="folder holding the six source tables as Parquet")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--rows", type=int, default=50, help="rows to print without --out")
    for label in ("category", "subcategory", "channel"):
        parser.add_argument(f"--{label}", help=f"look into this {label} (drill-downs only)")
    args = parser.parse_args(argv)
    labels = {k: getattr(args, k) for k in ("category", "subcategory", "channel") if getattr(args, k)}
    spark = apply_recommended(SparkSession.builder.appName(f"marginscope-{args.job}").getOrCreate())
    result = getattr(jobs, args.job)(spark, args.source_dir, **labels)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

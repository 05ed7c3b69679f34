"""Run one catalogued job: `python -m markbook <job> <folder> [--out PATH]`."""

from __future__ import annotations

import argparse

from markbook.plans.queries import QUERIES
from markbook.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="markbook", description=__doc__)
    parser.add_argument("job", choices=sorted(QUERIES))
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet (overwriting)")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"markbook-{args.job}")
    df = QUERIES[args.job](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=60)
    spark.stop()


if __name__ == "__main__":
    main()

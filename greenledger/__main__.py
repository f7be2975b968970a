"""Run one job from the command line and store its result.

    python -m greenledger <job> <tables_dir> [--out PATH] [--format parquet|csv|show]

With ``spark-submit``, pass this package as ``--py-files`` and run the module
the same way. ``--format show`` prints every row instead of writing.
"""

from __future__ import annotations

import argparse
import inspect

from greenledger import jobs
from greenledger.session import build_session
from greenledger.sources.csv_files import write_csv


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="greenledger", description="Run a greenledger job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder of the feed and lookup tables")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="show", choices=["parquet", "csv", "show"])
    args = parser.parse_args(argv)
    if args.format != "show" and not args.out:
        parser.error("--out is required unless --format show")
    spark = build_session()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.format == "show":
        print(*result.columns, sep="\t")
        for row in result.toLocalIterator():
            print(*row, sep="\t")
    elif args.format == "csv":
        write_csv(result, args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()

"""Run one catalogue job from the command line.

    python -m cinelake <job> <source_dir> [--out PATH] [--param name=value ...]

The result is written as Parquet to ``--out`` (replacing it), or its first rows are
printed. Jobs that write tables themselves take their places as parameters, as in

    python -m cinelake load_silver <source_dir> --param entity=movies --param path=PATH

``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from cinelake.jobs import JOBS, WRITERS
from cinelake.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cinelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS | WRITERS)))
        return 0
    if args.job not in JOBS | WRITERS or not args.source_dir:
        parser.error(f"give a job ({', '.join(sorted(JOBS | WRITERS))}) and a source folder")
    if args.job in WRITERS and args.out:
        parser.error(f"{args.job} writes its own tables; name their place with --param")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(f"cinelake-{args.job}", master=args.master)
    result = (JOBS | WRITERS)[args.job](spark, args.source_dir, **params)
    if args.job in WRITERS:
        print(f"{args.job}: {'done' if result is None else result}")
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

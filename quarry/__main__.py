"""Run one job from the command line and write its result as Parquet.

    python -m quarry top_rated_business_details /data/tables /data/out/top --param k=20
    python -m quarry --list
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from quarry.plans import corpus, reviews, risk, streams, tabular, text

MODULES = (reviews, tabular, text, corpus, risk, streams)


def jobs() -> dict:
    """Every public job function: the ones whose first two parameters are
    ``spark`` and ``tables_dir``."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?", help="folder for the result (must not exist)")
    parser.add_argument("--param", action="append", default=[], help="job parameter name=value")
    parser.add_argument("--master", default=None, help="Spark master, if not set by spark-submit")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints, exports and stream state, "
                             "if the session does not name one in spark.checkpoint.dir")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            doc = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name}: {doc}" if doc else name)
        return 0
    if args.job not in available or not args.tables_dir or not args.output:
        parser.error("give a job from --list, a tables folder and an output folder")
    params = dict(p.split("=", 1) for p in args.param)

    from quarry.session import build_session

    settings = {"spark__checkpoint__dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, f"quarry {args.job}", **settings)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = available[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

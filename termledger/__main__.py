"""Run one job over a feed folder and write its result as Parquet.

    python -m termledger overdue_payments /data/receivables /out/overdue --param begin=2023-01-01

Parameters are passed as name=value text; the job parses dates and numbers
itself. The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from termledger.plans import jobs, streams
from termledger.plans.runs import remove_stored
from termledger.session import build_session
from termledger.sources.store import remove_staged


def _job(name: str):
    fn = getattr(jobs, name, None) or getattr(streams, name, None)
    if fn is None or not callable(fn) or name.startswith("_"):
        raise SystemExit(f"unknown job {name}")
    return fn


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m termledger", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, for example term_backfill")
    parser.add_argument("feeds", help="folder holding <feed>.parquet for the seven feeds")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    parser.add_argument("--master", default=None, help="Spark master; the cluster default when omitted")
    args = parser.parse_args(argv)

    fn = _job(args.job)
    params = dict(p.split("=", 1) for p in args.param)
    known = set(inspect.signature(fn).parameters) - {"spark", "path"}
    unknown = set(params) - known
    if unknown:
        raise SystemExit(f"{args.job} takes {sorted(known)}, not {sorted(unknown)}")
    spark = build_session(f"termledger-{args.job}", args.master)
    result = fn(spark, args.feeds, **{k: _value(v) for k, v in params.items()})
    result.write.mode("errorifexists").parquet(args.output)
    remove_staged(spark)
    remove_stored(spark)


if __name__ == "__main__":
    main()

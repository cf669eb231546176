"""Command-line interface for listing and running plans."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from tallyward.plans import all_plans
from tallyward.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    plans = all_plans()
    parser = argparse.ArgumentParser(
        prog="tallyward", description="Analytics jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every plan and what it does")
    run_parser = subparsers.add_parser(
        "run", help="run a plan, and show or save its result"
    )
    run_parser.add_argument("plan", help="a name from the list")
    run_parser.add_argument("data_dir", help="the folder of the input tables")
    run_parser.add_argument(
        "--now",
        type=_parse_utc_time,
        help="a UTC time such as 2026-06-18T18:00; by default the clock's",
    )
    run_parser.add_argument(
        "--index-dir", help="where a search index is written, or read from"
    )
    run_parser.add_argument(
        "--output-dir",
        help="where the plan keeps its tables; use the same one to continue",
    )
    run_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new folder instead of showing it",
    )
    run_parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc", "json", "csv"],
        help="for --save",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, plan in plans.items():
            print(f"{name:30} {inspect.getdoc(plan).splitlines()[0]}")
        return
    if args.plan not in plans:
        parser.error(f"there is no plan called {args.plan}")
    plan = plans[args.plan]
    plan_params = inspect.signature(plan).parameters
    time_converters = {
        "now": lambda now: now,
        "today": datetime.date,
        "through": datetime.date,
        "schedule": lambda now: [now],
    }
    plan_kwargs = {}
    for flag, arg_value, default, converters in (
        ("--output-dir", args.output_dir, None, {"output_dir": str}),
        ("--index-dir", args.index_dir, None, {"index_dir": str}),
        ("--now", args.now, datetime.now(UTC).replace(tzinfo=None), time_converters),
    ):
        if arg_value and not converters.keys() & plan_params.keys():
            parser.error(f"{args.plan} does not take {flag}")
        if value := arg_value or default:
            plan_kwargs |= {
                name: convert(value)
                for name, convert in converters.items()
                if name in plan_params
            }

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyward").setLevel(logging.INFO)
    result = plan(build_session(), args.data_dir, **plan_kwargs)
    if args.save:
        result.write.format(args.format).option("header", True).save(args.save)
    else:
        result.show(truncate=60)


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )

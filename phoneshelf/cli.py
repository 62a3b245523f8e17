"""Command-line interface: ``python -m phoneshelf JOB --data-dir DIR [--out-dir DIR] ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from phoneshelf import streaming
from phoneshelf.plans import (
    advice,
    crawl,
    exploration,
    market,
    messages,
    pricing,
    storage,
)
from phoneshelf.session import build_session

_JOB_MODULES = (
    crawl,
    messages,
    streaming,
    storage,
    exploration,
    market,
    pricing,
    advice,
)


def get_jobs() -> dict[str, Callable]:
    """Return all job functions, keyed by name."""
    return {
        name: getattr(module, name)
        for module in _JOB_MODULES
        for name in module.__all__
    }


def _build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="phoneshelf")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in offered.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=int if parameter.annotation in (int, int | None) else str,
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="new Parquet table for the result"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if not saving"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run a job from ``offered`` (default: the phone shop jobs) and save or print its result."""
    offered = offered or get_jobs()
    options = vars(_build_parser(offered).parse_args(argv))
    job_name, output_path, n_rows = (
        options.pop(key) for key in ("job", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("phoneshelf").setLevel(logging.INFO)
    result = offered[job_name](build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(n_rows)

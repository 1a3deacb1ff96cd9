"""Run one of the ready-made queries over a folder of raw tables."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime

from dwellwatch.plans.registry import QUERIES
from dwellwatch.session import session_builder
from dwellwatch.sources.warehouse import Warehouse

CLEANUP_COMMAND = "leftovers"

# Query keyword arguments exposed as command-line options.
_OPTIONS = {
    "now": (
        datetime.fromisoformat,
        "the present, in ISO format; UTC unless it names an offset",
    ),
    "since": (
        datetime.fromisoformat,
        "the time of the first report to make, in ISO format",
    ),
    "report_time": (datetime.fromisoformat, "the time of the report, in ISO format"),
    "start": (datetime.fromisoformat, "when the timers start, in ISO format"),
    "end": (
        datetime.fromisoformat,
        "when the timers stop, usually the present, in ISO format",
    ),
    "output": (str, "the warehouse folder; run again with the same one to resume"),
    "threshold": (float, "how many standard deviations make an emergency"),
    "zone": (str, "the residents' time zone"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dwellwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("folder", help="the folder of the raw tables")
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing its start",
        )
        for option in sorted(
            _OPTIONS.keys() & inspect.signature(query).parameters.keys()
        ):
            arg_type, help_text = _OPTIONS[option]
            # Scheduled runs must never fall back to the library's fixed default time or a scratch directory.
            required = option in ("now", "start", "end", "output")
            subparser.add_argument(
                f"--{option}",
                type=arg_type,
                help=help_text,
                required=required,
                default=argparse.SUPPRESS,
            )
    cleanup_parser = subparsers.add_parser(
        CLEANUP_COMMAND,
        help="List the folders of a warehouse that hold nothing current.",
    )
    cleanup_parser.add_argument("warehouse", help="the warehouse folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("query")
    save_path = options.pop("save", None)
    spark = session_builder(f"dwellwatch {name}").getOrCreate()
    if name == CLEANUP_COMMAND:
        for folder in Warehouse(spark, options["warehouse"]).unused_folders():
            print(folder)
        return
    result_df = QUERIES[name](spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=60)

"""Command-line interface: `python -m paysieve` with `list`, `run JOB --input DIR` or `superseded --output DIR`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from paysieve.plans.catalog import JOBS
from paysieve.plans.housekeeping import find_superseded_folders
from paysieve.plans.scoring import MODEL_KINDS
from paysieve.runtime import build_session
from paysieve.sources.warehouse import Warehouse

# CLI options that are forwarded to jobs that accept them.
JOB_OPTIONS = ("output", "run_id", "model", "version", "jdbc_url")
TREE_OPTIONS = ("trees", "depth", "max_training_rows")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paysieve", description="Payment fraud analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    superseded = subparsers.add_parser(
        "superseded", help="name the folders of a warehouse that can be removed"
    )
    superseded.add_argument("--output", required=True, help="the warehouse folder")
    run = subparsers.add_parser("run", help="run one job")
    run.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name that `list` gives"
    )
    run.add_argument("--input", required=True, help="the folder of input tables")
    run.add_argument(
        "--output", help="the warehouse folder, for jobs that write or read its tables"
    )
    run.add_argument(
        "--run-id",
        type=int,
        help="the run under which quality results and progress are recorded",
    )
    run.add_argument(
        "--model", choices=MODEL_KINDS, help="the kind of saved model to score with"
    )
    run.add_argument("--version", help="the version name of exports and saved models")
    run.add_argument("--jdbc-url", help="a database that also gets the all-text export")
    run.add_argument(
        "--trees", type=int, help="how many trees a forest or boosted model has"
    )
    run.add_argument("--depth", type=int, help="how deep they grow")
    run.add_argument(
        "--max-training-rows",
        type=int,
        help="about how many labelled rows they are fitted on at most",
    )
    run.add_argument(
        "--save",
        metavar="NEW_FOLDER",
        help="write the result there as Parquet instead of showing it",
    )
    run.add_argument(
        "--rows", type=int, default=50, help="how many rows of the result to show"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:27}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in JOBS.items()
            )
        )
        return
    if args.command == "superseded":
        for folder in find_superseded_folders(Warehouse(build_session(), args.output)):
            print(folder)
        return

    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    options, tree_options = (
        {name: value for name in names if (value := getattr(args, name)) is not None}
        for names in (JOB_OPTIONS, TREE_OPTIONS)
    )
    for name in [
        *(options.keys() - parameters),
        *([] if "tree_settings" in parameters else tree_options),
    ]:
        parser.error(f"{args.job} does not take --{name.replace('_', '-')}")
    if tree_options:
        options["tree_settings"] = replace(
            parameters["tree_settings"].default, **tree_options
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("paysieve").setLevel(logging.INFO)
    result = job(build_session(), args.input, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        (result.orderBy("position") if "position" in result.columns else result).show(
            args.rows, truncate=60
        )

"""Command-line interface: run the pipeline, run a single job, or inspect a table."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from ledgerloom.config import CONFIG_ENV_VAR, load_config
from ledgerloom.errors import ConfigError, IntegrityError
from ledgerloom.jobs import JOBS
from ledgerloom.plans.ledger import WAREHOUSE_SETTING
from ledgerloom.plans.pipeline import MODES, run_pipeline
from ledgerloom.plans.warehouse import replace_and_read
from ledgerloom.session import build_session, session_settings
from ledgerloom.storage.table import Table, read_table

_OPTION_PARSERS: dict[Any, Callable[[str], Any]] = {
    date: date.fromisoformat,
    int: int,
    float: float,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 0 on success, 1 on failure and 2 on a usage error."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    try:
        return arguments.command(arguments)
    except (ConfigError, IntegrityError, OSError) as error:
        print(f"ledgerloom: {error}", file=sys.stderr)
        return 1


def parse_job_options(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into keyword arguments using the job's type annotations."""
    optional_params = dict(list(inspect.signature(job).parameters.items())[2:])
    options = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in optional_params:
            raise ConfigError(
                f"{job.__name__} has no option {name!r}; it has {list(optional_params)}"
            )
        try:
            options[name] = _OPTION_PARSERS.get(optional_params[name].annotation, str)(
                raw_value
            )
        except ValueError as error:
            raise ConfigError(f"option {name}: {error}") from error
    return options


def _run(arguments: argparse.Namespace) -> int:
    config = load_config(arguments.config)
    spark = build_session(config.spark.master, config.spark.app_name, config.spark.conf)
    report = run_pipeline(spark, config, arguments.mode, delivery_no=arguments.number)
    for stage in report.stages:
        print(
            f"{stage.name:<8}{stage.status:<11}{stage.seconds:8.1f} s  {stage.detail}".rstrip()
        )
    print(
        f"{'run':<8}{'succeeded' if report.succeeded else 'failed':<11}{report.seconds:8.1f} s"
    )
    return 0 if report.succeeded else 1


def _list_jobs(_arguments: argparse.Namespace) -> int:
    for name, job in JOBS.items():
        print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_job(arguments: argparse.Namespace) -> int:
    job = JOBS[arguments.name]
    options = parse_job_options(job, arguments.set)
    spark = build_session()
    warehouse_conf = (
        {WAREHOUSE_SETTING: arguments.warehouse} if arguments.warehouse else {}
    )
    with session_settings(spark, warehouse_conf):
        result = job(spark, arguments.data, **options)
    if arguments.save:
        result = replace_and_read(Table(spark, arguments.save), result)
    result.show(arguments.rows)
    return 0


def _show(arguments: argparse.Namespace) -> int:
    read_table(build_session(), arguments.table, arguments.version).show(arguments.rows)
    return 0


def _compact(arguments: argparse.Namespace) -> int:
    table = Table(build_session(), arguments.table)
    table.rewrite(table.read())
    return 0


def _list_stale(arguments: argparse.Namespace) -> int:
    for folder in Table(build_session(), arguments.table).stale_folders(arguments.keep):
        print(folder)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        return subparser

    run = add_command("run", _run, "run the batch layers, the stream, or both")
    run.add_argument(
        "--config", help=f"the pipeline's YAML file; by default ${CONFIG_ENV_VAR}"
    )
    run.add_argument("--mode", choices=MODES, default="both")
    run.add_argument(
        "--number", type=int, help="in the mode delivery, the delivery's number"
    )

    add_command("jobs", _list_jobs, "list the jobs and what each is for")

    job = add_command("job", _run_job, "run one job over a folder of landed feeds")
    job.add_argument("name", choices=JOBS, metavar="NAME")
    job.add_argument("--data", required=True, help="the folder of Parquet feeds")
    job.add_argument(
        "--warehouse", help="let reports read this folder's silver and gold tables"
    )
    job.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE")
    job.add_argument(
        "--save", metavar="TABLE", help="publish the result as a table at this path"
    )
    job.add_argument("--rows", type=int, default=20, help="how many rows to print")

    show = add_command("show", _show, "print the first rows of a table")
    show.add_argument("table")
    show.add_argument("--version", type=int)
    show.add_argument("--rows", type=int, default=20)

    compact = add_command(
        "compact", _compact, "rewrite the many small files of a stopped stream's table"
    )
    compact.add_argument("table")

    stale = add_command(
        "stale",
        _list_stale,
        "list the folders that a table's newest versions don't use",
    )
    stale.add_argument("table")
    stale.add_argument(
        "--keep", type=int, default=2, help="how many versions to keep readable"
    )
    return parser

"""Command-line interface for publishing the contact list and running jobs."""

import inspect
import logging
import os
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path
from typing import Any

from dialbook.files import Location
from dialbook.jobs import JOBS
from dialbook.publishing.runs import PublishSettings, run_publish
from dialbook.rules import Rules
from dialbook.session import build_session
from dialbook.sinks.table import StoredTable
from dialbook.sinks.versions import VersionedOutput
from dialbook.sources.database import Database
from dialbook.sources.tables import Source
from dialbook.streaming.feeds import TriggerConfig

log = logging.getLogger(__name__)

# Parsers for ``--set`` values, keyed by the type annotation of the job parameter.
_CONVERTERS: dict[Any, Callable[[str], Any]] = {
    int: int,
    float: float,
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    date | None: date.fromisoformat,
    timedelta: lambda minutes: timedelta(minutes=float(minutes)),
    Sequence[str]: lambda names: names.split(","),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 after logging the failure."""
    options = _build_parser().parse_args(argv)
    _configure_logging(options.log_file)
    try:
        return options.command(options)
    except Exception:
        log.exception("The command failed")
        return 1


def _cmd_publish(options: Namespace) -> int:
    settings = PublishSettings(
        _build_source(options),
        options.target,
        _load_rules(options),
        options.query,
        options.run_log,
    )
    return run_publish(build_session("dialbook publish"), settings).exit_code


def _cmd_run(options: Namespace) -> int:
    job = JOBS[options.job]
    parameters = inspect.signature(job).parameters
    common_args = {
        "source": ("--source", _build_source(options)),
        "target": ("--target", options.target),
        "model": ("--target", options.target),
        "rules": ("--as-of", _load_rules(options)),
        "pace": (
            "--interval",
            TriggerConfig(options.files_per_batch, options.interval),
        ),
    }
    missing = [
        option
        for name, (option, value) in common_args.items()
        if name in parameters and not value
    ]
    if missing:
        raise ValueError(f"missing setting: {', '.join(missing)}")
    job_kwargs = {
        name: value for name, (_, value) in common_args.items() if name in parameters
    }
    for name, _, raw_value in (assignment.partition("=") for assignment in options.set):
        if name not in parameters or name in common_args:
            raise ValueError(f"{options.job} has no parameter {name} to set")
        job_kwargs[name] = _CONVERTERS.get(parameters[name].annotation, str)(raw_value)

    spark = build_session(f"dialbook {options.job}")
    result_df = job(spark, **job_kwargs)
    if options.output:
        stored_df = StoredTable(Location(spark, options.output)).replace(result_df)
        log.info("Wrote %d rows to %s", stored_df.count(), options.output)
    else:
        result_df.show()
    return 0


def _cmd_jobs(options: Namespace) -> int:
    for name, job in JOBS.items():
        print(f"{name:30}{job.__doc__.splitlines()[0].replace('``', '')}")
    return 0


def _cmd_folders(options: Namespace) -> int:
    output = VersionedOutput(
        Location(build_session("dialbook folders"), options.output)
    )
    for folder in (
        output.unused_folders() if options.unused else output.current_folders()
    ):
        print(folder)
    return 0


def _build_source(options: Namespace) -> Source | None:
    if not (options.source or "").startswith("jdbc:"):
        return options.source
    credentials = {
        name: os.environ.get(f"DIALBOOK_JDBC_{name.upper()}")
        for name in ("user", "password")
    }
    return Database(
        options.source, {name: value for name, value in credentials.items() if value}
    )


def _load_rules(options: Namespace) -> Rules | None:
    """Apply the rules file's overrides to the defaults. Return None unless an as-of date is set explicitly."""
    overrides = (
        tomllib.loads(options.rules.read_text(encoding="utf-8"))
        if options.rules
        else {}
    )
    if options.as_of:
        overrides["as_of"] = (
            date.today()
            if options.as_of == "today"
            else date.fromisoformat(options.as_of)
        )
    if "as_of" not in overrides:
        return None
    return Rules(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in overrides.items()
        }
    )


def _configure_logging(log_file: Path | None) -> None:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if log_file:
        log_file.parent.mkdir(parents=True, exist_ok=True)
        handlers.append(logging.FileHandler(log_file, encoding="utf-8"))
    for handler in handlers:
        handler.setFormatter(
            logging.Formatter("{asctime} {levelname} {name}: {message}", style="{")
        )
    package_log = logging.getLogger(__package__)
    package_log.setLevel(logging.INFO)
    package_log.handlers = handlers


def _build_parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    for option, help_text in (
        ("source", "folder of the source tables, or a jdbc: URL"),
        ("target", "folder that the job keeps its sheet, table or model in"),
        ("as-of", "day that ages and tenures are counted to: YYYY-MM-DD or 'today'"),
    ):
        env_var = f"DIALBOOK_{option.upper().replace('-', '_')}"
        common_parser.add_argument(
            f"--{option}",
            default=os.environ.get(env_var),
            help=f"{help_text} (or ${env_var})",
        )
    common_parser.add_argument(
        "--rules", type=Path, help="TOML file with the fields of Rules that differ"
    )
    common_parser.add_argument(
        "--log-file", type=Path, help="file to append the log to, besides the console"
    )

    parser = ArgumentParser(prog="dialbook", description=__doc__)
    parser.set_defaults(log_file=None)
    subparsers = parser.add_subparsers(required=True)

    publish = subparsers.add_parser(
        "publish", parents=[common_parser], help="replace the published contact list"
    )
    publish.add_argument(
        "--query", help="SQL file to publish the result of, instead of the contact list"
    )
    publish.add_argument("--run-log", help="folder that keeps a record of every run")
    publish.set_defaults(command=_cmd_publish)

    run = subparsers.add_parser("run", parents=[common_parser], help="run one job")
    run.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from 'dialbook jobs'"
    )
    run.add_argument(
        "--output",
        help="folder to store the result in; without it, the first rows are shown",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's own parameter; spans in minutes",
    )
    run.add_argument(
        "--interval",
        help="keep a stream running, with a batch every so often, e.g. '1 minute'",
    )
    run.add_argument(
        "--files-per-batch",
        type=int,
        help="most files that a stream takes in one batch",
    )
    run.set_defaults(command=_cmd_run)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_cmd_jobs)

    folders = subparsers.add_parser(
        "folders", help="print the folders that hold a sheet's or table's content"
    )
    folders.add_argument("output", help="the sheet or table")
    folders.add_argument(
        "--unused",
        action="store_true",
        help="print those that are no longer read instead",
    )
    folders.set_defaults(command=_cmd_folders)
    return parser

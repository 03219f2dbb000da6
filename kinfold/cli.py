"""Command-line interface: export an audience from delivered files, once or incrementally, or run any other job."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from kinfold.catalog import all_jobs
from kinfold.plans.audience.jobs import answer_questions, export_audience
from kinfold.plans.audience.recurring import run_deliveries
from kinfold.session import build_session
from kinfold.settings import DEFAULTS, Thresholds
from kinfold.sources.archive import archive_files
from kinfold.sources.staging import BadRecordError
from kinfold.sources.tables import StoredTables
from kinfold.sources.versions import Versions


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (BadRecordError, FileNotFoundError) as error:
        raise SystemExit(str(error)) from None


def _export_command(arguments: argparse.Namespace) -> None:
    job = answer_questions if arguments.answers else export_audience
    spark = build_session(arguments.master)
    result_df = job(
        spark,
        arguments.input_dir,
        thresholds=_thresholds(arguments),
        **_get_job_options(arguments),
    )
    if arguments.answers:
        result_df.show(truncate=False)
    print(f"The audience is in {arguments.output.rstrip('/')}/export")


def _update(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    stored_tables = StoredTables(spark, arguments.stored) if arguments.stored else None
    options = {
        "stored": stored_tables,
        "until": arguments.until,
        **_get_job_options(arguments),
    }
    run_deliveries(
        spark, arguments.input_dir, thresholds=_thresholds(arguments), **options
    )
    print(f"The audience is in {arguments.output.rstrip('/')}/export")


def _unused_command(arguments: argparse.Namespace) -> None:
    for layer_dir in Versions(
        build_session(arguments.master), arguments.folder
    ).unused_layers():
        print(layer_dir)


def _archive_command(arguments: argparse.Namespace) -> None:
    archive_files(
        build_session(arguments.master),
        arguments.input_dir,
        arguments.archive_dir,
        arguments.line_break,
    )


def _run_command(arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.job]
    thresholds = _thresholds(arguments)
    options = _get_job_options(arguments)
    if thresholds != DEFAULTS:
        options["thresholds"] = thresholds
    if unsupported_options := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{arguments.job} takes no {' and no '.join(sorted(unsupported_options))}."
        )
    result_df = job(build_session(arguments.master), arguments.data_dir, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=40)


def _list_command(_: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:31}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in all_jobs().items()
        )
    )


def _get_job_options(arguments: argparse.Namespace) -> dict[str, object]:
    option_names = ("output", "strict", "newline_column", "record_length", "close_day")
    return {
        name: value
        for name, value in vars(arguments).items()
        if name in option_names and value
    }


def _thresholds(arguments: argparse.Namespace) -> Thresholds:
    return Thresholds(
        **{field.name: getattr(arguments, field.name) for field in fields(Thresholds)}
    )


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    common_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    common_parser.add_argument(
        "--newline-column",
        action="store_true",
        help="export the legacy thirteenth field too",
    )
    common_parser.add_argument(
        "--record-length",
        type=int,
        metavar="N",
        help="bytes per income record, with any line break",
    )
    common_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad record instead of setting it aside",
    )
    for field in fields(Thresholds):
        flag = "--" + field.name.replace("_", "-")
        common_parser.add_argument(
            flag,
            type=int,
            default=field.default,
            metavar="N",
            help="default: %(default)s",
        )

    parser = argparse.ArgumentParser(prog="kinfold", description=__doc__)
    commands = parser.add_subparsers(required=True)

    export = commands.add_parser(
        "export",
        parents=[common_parser],
        help="go from delivered files to the exported audience",
    )
    export.add_argument("input_dir", help="folder with the files of the five feeds")
    export.add_argument(
        "output", help="folder for the export, the staged rows and the quarantine"
    )
    export.add_argument(
        "--answers",
        action="store_true",
        help="also find the top earner, top spender and row counts",
    )
    export.set_defaults(command=_export_command)

    update = commands.add_parser(
        "update",
        parents=[common_parser],
        help="apply new deliveries and export the audience again",
    )
    update.add_argument(
        "input_dir",
        help="folder with a sub-folder of files for each day, such as 2024-01-31",
    )
    update.add_argument(
        "output", help="folder for the archive, the tables, the history and the export"
    )
    update.add_argument(
        "--stored",
        metavar="DIR",
        help="folder with the five tables that the first run starts from",
    )
    update.add_argument(
        "--until",
        type=date.fromisoformat,
        metavar="DAY",
        help="leave later days for another run",
    )
    update.set_defaults(command=_update)

    archive = commands.add_parser(
        "archive",
        parents=[session_parser],
        help="add delivered files to the feed tables",
    )
    archive.add_argument("input_dir", help="folder with files of any of the five feeds")
    archive.add_argument(
        "archive_dir",
        help="folder of the feed tables, which the loaders and merges read",
    )
    archive.add_argument(
        "--line-break",
        type=int,
        default=0,
        metavar="N",
        help="bytes to drop after an income record",
    )
    archive.set_defaults(command=_archive_command)

    run = commands.add_parser(
        "run", parents=[common_parser], help="run one job on a folder of stored tables"
    )
    run.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name from 'kinfold list'"
    )
    run.add_argument(
        "data_dir",
        help="folder with the stored tables, or the one that an export staged",
    )
    run.add_argument(
        "--output", help="folder for what the job itself writes and keeps between runs"
    )
    run.add_argument(
        "--save",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    run.add_argument(
        "--close-day",
        action="store_true",
        help="declare the last day complete and raise its alerts",
    )
    run.set_defaults(command=_run_command)

    unused = commands.add_parser(
        "unused",
        parents=[session_parser],
        help="list the superseded layers, which may be deleted",
    )
    unused.add_argument(
        "folder", help="folder of tables that a merge, a stream or an update keeps"
    )
    unused.set_defaults(command=_unused_command)

    commands.add_parser("list", help="list the jobs").set_defaults(
        command=_list_command
    )
    return parser

"""Command-line interface with one subcommand per job and one flag per job option."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime
from types import NoneType
from typing import Literal, get_args, get_origin

from cratebook import maintenance
from cratebook.errors import InputError
from cratebook.jobs import Job, all_jobs
from cratebook.session import build_session
from cratebook.sources.scratch import temporary_steps
from cratebook.sources.workspace import Workspace

DEFAULT_JOB = "next_unlistened"


def _argument_options(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    arg_type = next(
        (member for member in get_args(annotation) if member is not NoneType),
        annotation,
    )
    return {"type": datetime.fromisoformat if arg_type is datetime else arg_type}


def _get_commands() -> dict[str, Job]:
    return all_jobs() | maintenance.COMMANDS


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    required = {
        name for name, param in parameters.items() if param.default is param.empty
    }
    parser.add_argument("data_dir", help="folder of the delivered tables")
    parser.add_argument(
        "--out",
        dest="out_dir",
        required="out_dir" in required,
        help="folder for outputs, shared between jobs",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="result rows to print (default: 20)"
    )
    parser.add_argument(
        "--where", default="true", help="SQL condition on the rows to print"
    )
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            default_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            flag_kwargs = {"required": True} if name in required else default_kwargs
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(flag, **flag_kwargs, **_argument_options(parameter))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="cratebook",
        description=f"Run a job. Given only a folder, run {DEFAULT_JOB} on it.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in _get_commands().items():
        doc = inspect.getdoc(job)
        _add_job_arguments(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its first rows. With --out, save the full result under `results/`."""
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and "/" in argv[0]:
        argv.insert(0, DEFAULT_JOB)
    options = vars(build_parser().parse_args(argv))
    name, rows_to_show, condition = (
        options.pop(key) for key in ("job", "show", "where")
    )

    logging.basicConfig(format="%(message)s")
    logging.getLogger("cratebook").setLevel(logging.INFO)
    spark = build_session()
    with temporary_steps(spark):
        try:
            result = _get_commands()[name](spark, **options)
        except InputError as error:
            print(f"{name}: {error}", file=sys.stderr)
            return 1
        if options["out_dir"] and name in all_jobs():
            workspace = Workspace(spark, options["data_dir"], options["out_dir"])
            result = workspace.save(f"results/{name}", result)
        if rows_to_show:
            result.filter(condition).show(rows_to_show, truncate=60)
    return 0

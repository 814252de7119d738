"""Command-line interface: ``python -m firstbill JOB DATA_DIR [options]``.

Options are generated from a job's keyword parameters. Dataclass fields use a dotted prefix, as in
``--rules.policy`` or ``--setup.recipe.max-income``.
"""

import argparse
import inspect
import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date, datetime, timedelta
from types import UnionType
from typing import get_args, get_origin

from firstbill.catalog import Job, jobs
from firstbill.session import build_session
from firstbill.sources.tables import write_table

log = logging.getLogger("firstbill")


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def moment(text: str) -> datetime:
    return (
        datetime.now().replace(microsecond=0)
        if text == "now"
        else datetime.fromisoformat(text)
    )


def day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


_PARSERS = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    date: (day, "YYYY-MM-DD|today"),
    datetime: (moment, "YYYY-MM-DDTHH:MM|now"),
    timedelta: (minutes, "MINUTES"),
}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _flatten_settings(
    name: str, value_type: type, default: object
) -> Iterator[tuple[str, type, object]]:
    if is_dataclass(default):
        for field in fields(default):
            yield from _flatten_settings(
                f"{name}.{field.name}", field.type, getattr(default, field.name)
            )
    else:
        yield name, (
            get_args(value_type)[0] if isinstance(value_type, UnionType) else value_type
        ), default


def _add_option(
    parser: argparse.ArgumentParser, name: str, value_type: type, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    kwargs = {
        "dest": name,
        "default": argparse.SUPPRESS,
        "help": f"default: {default}".replace("%", "%%"),
    }
    if get_origin(value_type) is tuple:
        value_type, kwargs["nargs"] = get_args(value_type)[0], "*"
    if value_type is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif value_type in _PARSERS:
        parser.add_argument(
            flag,
            type=_PARSERS[value_type][0],
            metavar=_PARSERS[value_type][1],
            **kwargs,
        )


def _value(name: str, default: object, parsed_args: dict) -> object:
    if not is_dataclass(default):
        return parsed_args.get(name, default)
    overrides = {
        f.name: _value(f"{name}.{f.name}", getattr(default, f.name), parsed_args)
        for f in fields(default)
    }
    return replace(default, **overrides)


def build_parser(catalog: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="firstbill", description="First-payment default analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (catalog or jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result there instead of showing its head",
        )
        for param in _get_job_parameters(job):
            for setting in _flatten_settings(
                param.name, param.annotation, param.default
            ):
                _add_option(subparser, *setting)
    return parser


def main(
    argv: Sequence[str] | None = None, catalog: Mapping[str, Job] | None = None
) -> int:
    """Run a single job. Return exit code 1 on failure so that a scheduler can retry it."""
    parsed_args = vars(build_parser(catalog).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    job = (catalog or jobs())[parsed_args["job"]]
    try:
        kwargs = {
            param.name: _value(param.name, param.default, parsed_args)
            for param in _get_job_parameters(job)
        }
        result_df = job(
            build_session(f"firstbill {job.__name__}"),
            parsed_args["data_dir"],
            **kwargs,
        )
        if parsed_args["save"]:
            log.info(
                "saved %d rows",
                write_table(result_df, parsed_args["save"], job.__name__).count(),
            )
        else:
            result_df.show()
    except Exception:
        log.exception("%s failed", job.__name__)
        return 1
    return 0

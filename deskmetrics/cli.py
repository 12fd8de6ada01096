"""Command-line interface for running jobs: ``python -m deskmetrics JOB SOURCE [options]``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, datetime

from deskmetrics.jobs import Job, all_jobs
from deskmetrics.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv`` and save or show its result."""
    options = vars(_build_parser().parse_args(argv))
    job = all_jobs()[options.pop("job")]
    output_path = options.pop("save_to")
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deskmetrics", description="Service-desk ticket analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(all_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument(
            "source", help="the folder that holds the desk's Parquet tables"
        )
        subparser.add_argument(
            "--save-to",
            help="a new folder for the result; without it, the first rows are shown",
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each optional job parameter that can be parsed from a string."""
    kwargs_by_annotation = {
        bool: {"action": "store_true"},
        int: {"type": int},
        float: {"type": float},
        str | None: {},
        datetime: {"type": _parse_utc_time},
        datetime | None: {"type": _parse_utc_time},
        Sequence[datetime]: {"type": _parse_utc_time, "nargs": "*"},
    }
    for name, parameter in inspect.signature(job).parameters.items():
        kwargs = (
            {}
            if isinstance(parameter.default, str)
            else kwargs_by_annotation.get(parameter.annotation)
        )
        if kwargs is not None:
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )

"""Run one job and show its result. A job's keyword parameters are its options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.errors import PySparkException

from coverstar.catalog import Job, all_jobs
from coverstar.errors import CoverstarError
from coverstar.functions.dates import utc_now
from coverstar.scratch import scratch_scope
from coverstar.session import get_session

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job and return the exit code: 1 on failure, so that a scheduler can detect it."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_to")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("coverstar").setLevel(logging.INFO)
    spark = get_session()
    try:
        with scratch_scope():
            result_df = job(spark, **options)
            if output_path:
                result_df.write.parquet(output_path)
            else:
                result_df.show(num_rows, truncate=40)
    except (CoverstarError, PySparkException) as error:
        log.error("%s failed: %s", job.__name__, error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="coverstar", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    _, input_param, *optional_params = inspect.signature(job).parameters.values()
    subparser.add_argument(input_param.name, help="where the input lies")
    for param in optional_params:
        subparser.add_argument(
            f"--{param.name.replace('_', '-')}", **_infer_option_kwargs(param)
        )
    subparser.add_argument(
        "--save-to",
        metavar="FOLDER",
        help="write the result to this new Parquet folder",
    )
    subparser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=50,
        help="rows to print if it is not saved",
    )
    subparser.set_defaults(job=job)


def _infer_option_kwargs(param: inspect.Parameter) -> dict[str, Any]:
    """Infer the `add_argument` kwargs from a parameter's name and default value."""
    match default := param.default:
        case None if param.name.endswith("_dir"):
            return {
                "metavar": "FOLDER",
                "help": "default: a new folder under spark.checkpoint.dir",
            }
        case None if param.name.endswith("_time"):
            return {
                "type": _utc_time,
                "default": utc_now(),
                "help": "default: now; UTC unless a zone is given",
            }
        case None if param.name.endswith("_day"):
            return {"type": date.fromisoformat, "help": "default: today"}
        case None:
            return {}
        case False:
            return {"action": "store_true"}
        case (first, *_):
            default_text = " ".join(map(str, default))
            return {
                "type": type(first),
                "nargs": "+",
                "default": default,
                "help": f"default: {default_text}",
            }
    return {"type": type(default), "default": default, "help": f"default: {default}"}


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed

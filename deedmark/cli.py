"""Run one job: `python -m deedmark <job> <data_dir> [options]`.

The exit status is 0 on success, 1 if the data failed a check, and 2 if the job could not run.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from deedmark.audit import AuditResult
from deedmark.catalog import JOBS
from deedmark.errors import DataCheckError, DeedmarkError
from deedmark.operators.filters import MarketFilter
from deedmark.scope import Scope
from deedmark.session import session_builder
from deedmark.sources.storage import require_path_absent
from deedmark.sources.tables import create_table

log = logging.getLogger(__name__)

SUCCESS, AUDIT_FAILED, COULD_NOT_RUN = 0, 1, 2


def _json_arg_type(factory: Callable[..., Any]) -> Callable[[str], Any]:
    def json_object(text: str) -> Any:
        return factory(**json.loads(text))

    return json_object


# argparse options for each job parameter. Parameters without a default are positional.
PARAMETERS: dict[str, dict[str, Any]] = {
    "data_dir": {"help": "folder of the input tables, each named <table>.parquet"},
    "source_dir": {"help": "folder with one subfolder of CSV files per workbook"},
    "path": {"help": "the stored table"},
    "output_dir": {
        "help": "folder for the job's tables and reports; scratch space if left out"
    },
    "processed_path": {
        "help": "a stored processed table to start from, in place of the guides"
    },
    "strict": {"action": "store_true", "help": "stop at the first audit that fails"},
    "artifact_dir": {"help": "folder of the saved model and its manifest"},
    "expected": {
        "type": _json_arg_type(dict),
        "help": """figures to insist on, as '{"n_rows": 1000}'""",
    },
    "scope": {
        "type": _json_arg_type(Scope),
        "help": """changes to the scope, as '{"year": 2026}'""",
    },
    "selection": {
        "type": _json_arg_type(MarketFilter),
        "help": """a filter, as '{"months": [1], "price_band": 3}'""",
    },
    "features": {"nargs": "+", "help": "feature columns, in order"},
    "start": {"type": date.fromisoformat, "help": "first deal date to keep"},
    "end": {"type": date.fromisoformat, "help": "first deal date to leave out"},
    "exclude_flagged": {
        "action": argparse.BooleanOptionalAction,
        "help": "leave out anomalous prices",
    },
    "include_month": {
        "action": argparse.BooleanOptionalAction,
        "help": "use the deal month as a feature",
    },
    "length": {"type": int, "help": "rows per list"},
    "every": {"type": int, "help": "trees between two points of the curve"},
    "repeats": {"type": int, "help": "shuffles per feature"},
    "separator": {"help": "the character between cells"},
}


def build_parser() -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="deedmark", description=__doc__, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=formatter,
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in PARAMETERS:
                continue
            flag = (
                parameter.name
                if parameter.default is parameter.empty
                else f"--{parameter.name}".replace("_", "-")
            )
            subparser.add_argument(
                flag, default=argparse.SUPPRESS, **PARAMETERS[parameter.name]
            )
        subparser.add_argument(
            "--result", help="a new path at which to store the whole result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows of the result to print"
        )
    return parser


def run_job(
    spark: SparkSession, job: str, result: str | None, show: int, **parameters: Any
) -> int:
    if result:
        require_path_absent(spark, result)
    job_result = JOBS[job](spark, **parameters)
    result_df = job_result.result if isinstance(job_result, AuditResult) else job_result
    (create_table(result_df, result) if result else result_df).show(show, truncate=60)
    return (
        AUDIT_FAILED
        if isinstance(job_result, AuditResult) and not job_result.passed
        else SUCCESS
    )


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("deedmark").setLevel(logging.INFO)
    spark = session_builder(f"deedmark {args.job}").getOrCreate()
    try:
        return run_job(spark, **vars(args))
    except DeedmarkError as error:
        log.error("%s", error)
        return AUDIT_FAILED if isinstance(error, DataCheckError) else COULD_NOT_RUN

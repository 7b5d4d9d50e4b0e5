"""Command-line interface: ``python -m riskloom JOB INPUT_FOLDER OUTPUT_FOLDER [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from riskloom.operators.lineage import store
from riskloom.plans import (
    features,
    history,
    intake,
    matrices,
    modelling,
    preparation,
    profiling,
    refresh,
    rescoring,
    scoring,
)
from riskloom.session import build_session
from riskloom.streaming import applications, histories

log = logging.getLogger(__name__)

DESCRIPTION = "Credit-default scoring on Spark."
JOB_MODULES = (
    scoring,
    rescoring,
    matrices,
    history,
    refresh,
    intake,
    profiling,
    preparation,
    features,
    modelling,
    applications,
    histories,
)

# Job parameters that can be set from the command line.
OPTIONS = {
    "single_file": {
        "action": "store_true",
        "help": "write each delivery as one plain file, through one task",
    },
    "evaluate": {"action": "store_true", "help": "also cross-validate the stack"},
    "infer_types": {
        "action": "store_true",
        "help": "infer all CSV column types instead of using the declared ones",
    },
    "pack": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "hold wide results in arrays",
    },
    "narrow": {
        "action": "store_true",
        "help": "also write the matrices in their narrowest types",
    },
    "encoder": {
        "choices": ["label", "onehot"],
        "default": "label",
        "help": "how text becomes numbers",
    },
    "main": {
        "type": json.loads,
        "help": """parameters of the main model as JSON, such as '{"max_depth": 4}'""",
    },
    "neighbours": {"type": int, "help": "the number of nearest neighbours"},
    "search_dir": {
        "help": "the output folder of score_applicants_tuned, whose winners are used"
    },
    "model_dir": {
        "required": True,
        "help": "the folder called model that train_model wrote",
    },
    "delivery": {
        "required": True,
        "help": "a name for this delivery, such as its month",
    },
}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return the public functions in ``modules`` whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES, description: str = DESCRIPTION
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="riskloom", description=description)
    parser.add_argument(
        "--master", help="the Spark master; by default that of the Spark configuration"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder of the input tables, as Parquet or headed CSV"
        )
        subparser.add_argument(
            "output_dir", help="the folder for all that the job writes"
        )
        for option in sorted(OPTIONS.keys() & inspect.signature(job).parameters.keys()):
            subparser.add_argument("--" + option.replace("_", "-"), **OPTIONS[option])
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    description: str = DESCRIPTION,
) -> None:
    """Run one job and, if it returns a DataFrame, write it to ``<output_dir>/results/<job>``."""
    args = vars(build_parser(modules, description).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    name = args["job"]
    job = discover_jobs(modules)[args["job"]]
    job_kwargs = {
        key: value
        for key, value in args.items()
        if key in inspect.signature(job).parameters
    }
    result = job(build_session(args["master"]), **job_kwargs)
    if isinstance(result, DataFrame):
        path = f"{args['output_dir']}/results/{name}"
        log.info("%d rows written to %s", store(result, path).count(), path)

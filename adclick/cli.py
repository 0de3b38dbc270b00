"""The command line: train on raw files, score raw files, or run one of the ready-made jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from adclick.models.click_model import ClickModel
from adclick.models.growing import DEFAULT_FOREST, ForestSettings
from adclick.models.validation import settings_grid
from adclick.operators.pairs import TOP_PAIRS
from adclick.plans.stages import read_rows_to_score
from adclick.plans.training_run import TrainingRun
from adclick.queries import (
    encoding,
    evaluation,
    files,
    learning,
    preparation,
    quality,
    rates,
    reporting,
    upkeep,
)
from adclick.schema import LOOKUP_FIELDS, UNLABELLED_FIELDS
from adclick.session import start_session
from adclick.sources.delimited import RawFiles
from adclick.sources.folders import require_absent
from adclick.sources.scratch import scratch_scope

_MODULES = (
    files,
    preparation,
    rates,
    encoding,
    quality,
    reporting,
    learning,
    evaluation,
    upkeep,
)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("adclick").setLevel(logging.INFO)
    options.command(options)


def _list(_: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    spark = start_session(f"adclick {options.job}")
    if options.output:
        require_absent(spark, options.output)
    with scratch_scope(spark):
        result_df = jobs()[options.job](spark, options.data_dir)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show(truncate=40)


def _train(options: argparse.Namespace) -> None:
    spark = start_session("adclick train")
    base_settings = ForestSettings(seed=options.seed)
    param_grid = settings_grid(
        base_settings, n_trees=options.trees, max_depth=options.depth
    )
    run = TrainingRun(
        spark, _raw_files(options), options.output, options.pairs, param_grid
    )
    outputs = run.run()
    print(f"model: {run.model_folder()}")
    print(f"predictions: {outputs['predictions'].folder}")


def _score(options: argparse.Namespace) -> None:
    spark = start_session("adclick score")
    require_absent(spark, options.output)
    model = ClickModel.load(spark, options.model)
    with scratch_scope(spark):
        input_df = read_rows_to_score(
            spark, _raw_files(options), fillers=not options.ten_fields
        )
        scored_df = model.score(input_df).select(
            *UNLABELLED_FIELDS, "gender", "prediction"
        )
        scored_df.write.parquet(options.output)


def _raw_files(options: argparse.Namespace) -> RawFiles:
    lookup_paths = {name: getattr(options, name) for name in LOOKUP_FIELDS}
    return RawFiles(options.log, lookup_paths, options.quoted)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    for name in ("log", *LOOKUP_FIELDS):
        flag = f"--{name.replace('_', '-')}"
        common.add_argument(
            flag, required=True, metavar="FILES", help="tab-separated, no header"
        )
    common.add_argument(
        "--quoted", action="store_true", help="values may be quoted and span lines"
    )
    common.add_argument("--output", required=True, metavar="FOLDER")

    parser = argparse.ArgumentParser(prog="adclick", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    train = subparsers.add_parser(
        "train", parents=[common], help="start or resume a training run"
    )
    train.add_argument(
        "--pairs", type=int, default=TOP_PAIRS, help="most frequent pairs to keep"
    )
    grid_kwargs = {
        "type": int,
        "nargs": "+",
        "help": "give several to choose by cross-validation",
    }
    train.add_argument("--trees", default=[DEFAULT_FOREST.n_trees], **grid_kwargs)
    train.add_argument("--depth", default=[DEFAULT_FOREST.max_depth], **grid_kwargs)
    train.add_argument("--seed", type=int, default=DEFAULT_FOREST.seed)
    train.set_defaults(command=_train)

    score = subparsers.add_parser(
        "score", parents=[common], help="score a log that has no counts"
    )
    score.add_argument("--model", required=True, metavar="FOLDER")
    score.add_argument(
        "--ten-fields", action="store_true", help="lines have no two filler fields"
    )
    score.set_defaults(command=_score)

    run = subparsers.add_parser(
        "run", help="run a ready-made job over a folder of Parquet tables"
    )
    run.add_argument("job", choices=jobs(), metavar="JOB")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", metavar="FOLDER", help="write Parquet instead of showing rows"
    )
    run.set_defaults(command=_run)

    subparsers.add_parser("list", help="list the ready-made jobs").set_defaults(
        command=_list
    )
    return parser

"""Build credit features, validate models of default and score applications on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.settings import FULL_TRAINING, Training
from riskloom.plans.deliveries import bureau_csv, previous_csv, raw_inputs
from riskloom.plans.evaluation import ranking
from riskloom.plans.histories import bureau_months, overview, pos_cash
from riskloom.plans.matrices import pooled, store
from riskloom.plans.modelling import (
    deployment,
    diagnostics,
    pooled_runs,
    stored_runs,
    studies,
)
from riskloom.runtime.files import Location
from riskloom.streaming import folders

JOBS: dict[str, Callable[..., DataFrame]] = {
    "load-inputs": raw_inputs.load_inputs,
    "check-coverage": overview.history_coverage_report,
    "build-features": store.refresh_feature_store,
    "average-bureau-months": bureau_months.bureau_balance_averages,
    "refresh-arrears": pos_cash.merge_delivered_months,
    "build-checkpoints": pooled.checkpointed_matrix_build,
    "checkpoint-previous": previous_csv.csv_checkpoint,
    "ingest-bureau": bureau_csv.csv_ingest,
    "infer-schemas": bureau_csv.csv_schema_inference,
    "screen-by-auc": ranking.feature_auc_screen,
    "prune-and-validate": stored_runs.prune_and_cross_validate,
    "screen-features": stored_runs.sampled_importance_report,
    "compare-groups": stored_runs.feature_group_comparison,
    "tune": diagnostics.tune_classifier,
    "watch-validation": diagnostics.cross_validation_progress,
    "check-calibration": diagnostics.score_calibration_report,
    "fit-scorer": deployment.fit_scorer,
    "apply-scorer": deployment.apply_scorer,
    "validate-pooled": pooled_runs.pooled_cross_validate,
    "resume-and-validate": pooled_runs.resume_and_cross_validate,
    "holdout-score": pooled_runs.holdout_score,
    "fit-and-score": studies.fit_and_score,
    "learning-curve": studies.early_stopping_curve,
    "fold-ensemble": studies.fold_ensemble,
    "stream": folders.run_stream,
}

# argparse options for each supported job keyword argument. Defaults come from the job signature.
_OPTIONS = {
    "force": {"action": "store_true", "help": "rebuild what is already stored"},
    "buckets": {
        "type": int,
        "help": "the buckets of each stored group (default: by its rows)",
    },
    "trial": {"action": "store_true", "help": "use only the first few thousand rows"},
    "folds": {"type": int, "help": "the number of folds (default: %(default)s)"},
    "stratified": {
        "action": "store_true",
        "help": "give every fold the same default rate",
    },
    "wide_installments": {
        "action": "store_true",
        "help": "35 instalment statistics, not 21",
    },
    "groups": {
        "nargs": "+",
        "choices": store.ALL_GROUPS,
        "help": "the feature groups to use",
    },
    "depths": {"nargs": "+", "type": int, "help": "the tree depths to try"},
    "min_gains": {
        "nargs": "+",
        "type": float,
        "help": "the minimum split gains to try",
    },
    "missing_text": {
        "nargs": "*",
        "help": "the spellings that mean missing in text columns",
    },
    "raw_files": {
        "action": "store_true",
        "help": "data_dir holds the delivered CSV files",
    },
    "delivery_id": {"help": "a name for the delivery; each name is merged only once"},
    "name": {"choices": list(folders.STREAM_SCHEMAS), "help": "which stream to run"},
    "inbox": {"help": "the folder in which Parquet files arrive"},
    "interval": {"help": "keep running at this interval, such as '5 minutes'"},
}

# Classifier settings exposed as CLI options on every job with a ``training`` argument.
_CLASSIFIER_OPTIONS = {
    "rounds": "the limit of boosting rounds, also for imputers",
    "patience": "rounds without gain before it stops",
    "report_every": "rounds between two reports of its progress",
}

_MAX_DISPLAY_ROWS = 50
# Without this limit, whole-stage codegen emits methods too large to JIT-compile for wide stages.
_JIT_LIMIT = ("spark.sql.codegen.hugeMethodLimit", "8000")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option per keyword-only argument."""
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder of input tables, as Parquet or CSV"
        )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "work_dir":
                subparser.add_argument(
                    "work_dir", help="the folder for stored features and exports"
                )
            elif parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv`` and write its result, or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"riskloom {name}")
        .config(*_JIT_LIMIT)
        .getOrCreate()
    )
    if "settings" in options:
        settings_path = options.pop("settings")
        base = (
            FULL_TRAINING
            if settings_path is None
            else Training.load(Location(spark, settings_path))
        )
        classifier_args = {key: options.pop(key) for key in _CLASSIFIER_OPTIONS}
        overrides = {
            key: value for key, value in classifier_args.items() if value is not None
        }
        training = (
            base.limited_to(overrides["rounds"]) if "rounds" in overrides else base
        )
        options["training"] = training.with_classifier(**overrides)
    result = JOBS[name](spark, **options)
    if output is None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    else:
        result.write.parquet(output)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name == "training":
        subparser.add_argument(
            "--settings", help="start from the settings that 'tune' saved here"
        )
        for name, help_text in _CLASSIFIER_OPTIONS.items():
            subparser.add_argument(
                f"--{name.replace('_', '-')}", type=int, help=help_text
            )
        return
    required = parameter.default is parameter.empty
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=None if required else parameter.default,
        **_OPTIONS[parameter.name],
    )

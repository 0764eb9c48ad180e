"""Apply one corpus operator to a folder of tables and write its report as Parquet."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import queries

JOBS: dict[str, Callable[..., DataFrame]] = {
    "archive-pages": queries.archived_pages,
    "judge-quality": queries.quality_verdicts,
    "score-toxicity": queries.toxicity_scores,
    "scan-licenses": queries.stated_licenses,
    "score-language": queries.language_model_scores,
    "find-copies": queries.exact_copies,
    "find-near-copies": queries.near_copy_groups,
    "find-repeats": queries.repeated_passages,
    "audit-tokens": queries.bpe_round_trip,
    "plan-packing": queries.packed_pieces,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="python -m riskloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        summary = job.__doc__.replace("``", "")
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "data_dir", help="the folder with documents, labels or pages"
        )
        subparser.add_argument("output", help="the new Parquet folder for the report")
        if "work_dir" in parameters:
            subparser.add_argument(
                "work_dir", help="the folder in which the archives are kept"
            )
        if "tokenizer_dir" in parameters:
            subparser.add_argument(
                "--tokenizer-dir", help="vocabularies (default: $TOKENIZER_DIR)"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    output = options.pop("output")
    spark = SparkSession.builder.appName(f"riskloom {name}").getOrCreate()
    JOBS[name](spark, **options).write.parquet(output)

"""Build the application feature table: clean, enrich, encode and optionally impute."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.imputation import impute
from riskloom.models.settings import FULL_TRAINING, Training
from riskloom.operators.category_table import CategoryTable
from riskloom.operators.columns import filter_names, numeric_columns, string_columns
from riskloom.operators.factorize import apply_codes, fit_codes
from riskloom.operators.fill import compute_column_means, fill_missing_numeric
from riskloom.operators.fitted_parts import (
    IN_MEMORY_ARTIFACTS,
    ARTIFACTS_WITHOUT_LEVELS,
    ArtifactStore,
)
from riskloom.operators.group_encoding import compute_peer_statistics
from riskloom.operators.row_statistics import with_row_statistics
from riskloom.plans.applications.ratios import (
    ALL_RATIOS,
    LEAN_RATIOS,
    STANDARD_RATIOS,
    Ratios,
    with_ratios,
)
from riskloom.plans.lender import (
    APPLICANT_ID,
    LABEL_COL,
    EXTERNAL_SCORES,
    ROW_KEY,
    get_valid_applications,
    lender_tables,
    get_predictor_columns,
    with_unknowns_as_null,
)
from riskloom.runtime.capacity import repartition_by_key, partitions_if_large
from riskloom.runtime.concurrency import run_concurrently
from riskloom.sources.feature_store import SPLIT, TEST
from riskloom.sources.tables import Tables

# Binary categorical columns, which are label encoded instead of one-hot encoded.
LABEL_ENCODED_COLUMNS = ("code_gender", "flag_own_car", "flag_own_realty")
# The only document submitted often enough to be a standalone feature.
RETAINED_DOCUMENT_FLAG = "flag_document_3"

# Sort key for assigning codes. A numeric key allows hash aggregation; a struct would force a sort.
_TRAIN_FIRST_SORT_KEY = (
    f"CAST({APPLICANT_ID} AS DECIMAL(20)) + if({SPLIT} = '{TEST}', {2**64}, 0)"
)


@dataclass(frozen=True)
class ApplicationFeatureConfig:
    """Configuration for a variant of the application feature table.

    ``documents`` and ``scores`` map output columns to row-wise statistics of the document flags and
    external scores. Median income is grouped by organization type and ``income_median_within``, or
    skipped if that is None. ``sum_coded_flags`` includes the label-encoded car and realty ownership
    flags in the sum of contact flags.
    """

    ratios: Ratios
    documents: Mapping[str, str]
    scores: Mapping[str, str]
    score_shift: float
    income_median_within: Sequence[str] | None
    missing_level: bool
    impute: bool
    sum_coded_flags: bool = False


STANDARD_CONFIG = ApplicationFeatureConfig(
    ratios=STANDARD_RATIOS,
    documents={"new_doc_ind_sum": "sum", "new_doc_ind_kurt": "kurtosis"},
    scores={
        "sources_prod_product": "product",
        "ext_sources_mean": "mean",
        "scores_std": "std",
    },
    score_shift=0.1,
    income_median_within=(SPLIT,),
    missing_level=True,
    impute=True,
)
POOLED_CONFIG = ApplicationFeatureConfig(
    ratios=LEAN_RATIOS,
    documents={"new_doc_ind_kurt": "kurtosis"},
    scores={
        "new_sources_prod": "product",
        "new_ext_sources_mean": "mean",
        "new_scores_std": "std",
    },
    score_shift=0.0,
    income_median_within=(),
    missing_level=False,
    impute=False,
)
POOLED_IMPUTED_CONFIG = replace(POOLED_CONFIG, impute=True)
POOLED_ALL_RATIOS_CONFIG = replace(
    POOLED_IMPUTED_CONFIG,
    ratios=ALL_RATIOS,
    income_median_within=None,
    sum_coded_flags=True,
)


def build_applications(
    tables: Tables,
    config: ApplicationFeatureConfig = STANDARD_CONFIG,
    training: Training = FULL_TRAINING,
    parts: ArtifactStore = IN_MEMORY_ARTIFACTS,
) -> DataFrame:
    """Build one numeric feature row per valid application. Untransformed columns pass through.

    Label encodings, one-hot encodings and imputers are fitted on both splits, so they are
    consistent across train and test. None of them uses the target label.
    """
    applications_df = with_unknowns_as_null(get_valid_applications(tables))
    if config.impute:
        num_partitions = partitions_if_large(
            applications_df.sparkSession, applications_df.count()
        )
        encoded_df = _encode_applications(
            applications_df, config, parts, num_partitions
        )
        return _with_score_statistics(
            _impute_external_scores(encoded_df, training, parts, num_partitions), config
        )
    # Without imputation, many rows have fewer than two scores; mean-fill their standard deviation.
    score_stats_df = _with_score_statistics(applications_df, config)
    std_columns = [
        name for name, statistic in config.scores.items() if statistic == "std"
    ]
    return _encode_applications(
        fill_missing_numeric(
            score_stats_df, compute_column_means(score_stats_df, std_columns)
        ),
        config,
        parts,
    )


def application_features(
    spark: SparkSession, data_dir: str, *, training: Training = FULL_TRAINING
) -> DataFrame:
    """Return row statistics, median income and imputed scores from the standard feature table."""
    return build_applications(
        lender_tables(spark, data_dir), STANDARD_CONFIG, training
    ).select(
        *ROW_KEY,
        LABEL_COL,
        "days_employed",
        *STANDARD_CONFIG.documents,
        "new_live_ind_sum",
        "new_inc_by_org",
        "sources_count_na",
        *EXTERNAL_SCORES,
        *STANDARD_CONFIG.scores,
    )


def application_pooled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label encodings and statistics computed on pooled train and test data."""
    return build_applications(
        lender_tables(spark, data_dir), POOLED_CONFIG, parts=ARTIFACTS_WITHOUT_LEVELS
    ).select(
        *ROW_KEY,
        LABEL_COL,
        *LABEL_ENCODED_COLUMNS,
        "new_inc_by_org",
        "new_employ_to_birth_ratio",
        *POOLED_CONFIG.scores,
    )


def _encode_applications(
    applications_df: DataFrame,
    config: ApplicationFeatureConfig,
    parts: ArtifactStore,
    num_partitions: int | None = None,
) -> DataFrame:
    one_hot_columns = string_columns(
        applications_df, exclude=[SPLIT, *LABEL_ENCODED_COLUMNS]
    )
    fit_label_encoding = partial(
        fit_codes, applications_df, LABEL_ENCODED_COLUMNS, order=_TRAIN_FIRST_SORT_KEY
    )
    codes, vocabulary, income_medians = run_concurrently(
        applications_df.sparkSession,
        lambda: parts.get("application_codes", CategoryTable, fit_label_encoding),
        lambda: parts.vocabulary(
            "application", applications_df, one_hot_columns, config.missing_level
        ),
        lambda: _get_income_medians(
            applications_df, config.income_median_within, parts
        ),
    )
    numeric_names = numeric_columns(applications_df)
    document_flags = filter_names(numeric_names, "flag_doc")
    flag_candidates = (
        [*numeric_names, *LABEL_ENCODED_COLUMNS]
        if config.sum_coded_flags
        else numeric_names
    )
    contact_flags = filter_names(flag_candidates, "flag_", lacks=["flag_doc", "_flag_"])

    # Imputation needs rows partitioned by applicant; shuffling is cheaper before encoding widens them.
    features_df = (
        repartition_by_key(applications_df, APPLICANT_ID, num_partitions)
        if config.impute
        else applications_df
    )
    features_df = with_row_statistics(features_df, document_flags, config.documents)
    features_df = apply_codes(
        features_df.drop(*(set(document_flags) - {RETAINED_DOCUMENT_FLAG})), codes
    )
    features_df = with_row_statistics(
        features_df, contact_flags, {"new_live_ind_sum": "sum"}
    )
    if income_medians is not None:
        features_df = income_medians.attach_to(features_df, lambda *_: "new_inc_by_org")
    return vocabulary.encode(with_ratios(features_df, config.ratios))


def _get_income_medians(
    applications_df: DataFrame,
    group_columns: Sequence[str] | None,
    parts: ArtifactStore,
) -> CategoryTable | None:
    def fit_medians() -> CategoryTable:
        category_columns = ["organization_type"]
        medians_df = compute_peer_statistics(
            applications_df,
            category_columns,
            ["amt_income_total"],
            "median",
            group_columns,
        )
        return CategoryTable.compute(medians_df, category_columns, group_columns)

    return (
        None
        if group_columns is None
        else parts.get("income_medians", CategoryTable, fit_medians)
    )


def _impute_external_scores(
    features_df: DataFrame,
    training: Training,
    parts: ArtifactStore,
    num_partitions: int | None,
) -> DataFrame:
    # Despite its name, sources_count_na counts the non-missing scores.
    with_count_df = with_row_statistics(
        features_df, EXTERNAL_SCORES, {"sources_count_na": "count"}
    )
    predictors = [
        name
        for name in get_predictor_columns(with_count_df)
        if name not in EXTERNAL_SCORES
    ]
    imputer_config = training.imputer
    return impute(
        with_count_df,
        APPLICANT_ID,
        EXTERNAL_SCORES,
        predictors,
        imputer_config,
        parts,
        num_partitions,
    )


def _with_score_statistics(
    features_df: DataFrame, config: ApplicationFeatureConfig
) -> DataFrame:
    return with_row_statistics(
        features_df, EXTERNAL_SCORES, config.scores, config.score_shift
    )

"""Enrich and score streaming applications using statistics and models fitted in advance.

The fitted artifacts are saved in the job's folder on the first run and loaded on every restart,
so that all applications in a stream are processed consistently.
"""

from pyspark.sql import DataFrame

from riskloom.models.boosting import SCORE, Classifier, fit_classifier
from riskloom.models.settings import FULL_TRAINING, Training
from riskloom.operators.category_table import CategoryTable
from riskloom.operators.group_encoding import compute_peer_statistics, with_peer_ratios
from riskloom.operators.joins import Lookup
from riskloom.operators.rows import COLUMN_NAME_COL
from riskloom.operators.summaries import Measures, row_count_measure, summarise
from riskloom.plans.applications.peers import PEER_RATIOS
from riskloom.plans.histories.installments import with_payment_behaviour
from riskloom.plans.lender import (
    AMOUNT_COLUMNS,
    APPLICANT_ID,
    LABEL_COL,
    PEER_CATEGORIES,
    drop_unknown_gender,
)
from riskloom.plans.modelling.scoring import prepare_matrix
from riskloom.runtime.files import Location
from riskloom.sources.change_tables import AppendTable
from riskloom.sources.sorted_tables import filter_by_keys, get_or_build_sorted_table
from riskloom.sources.tables import Tables
from riskloom.sources.versions import VersionStore
from riskloom.streaming.job import StreamingJob, foreach_batch

PAYMENT_HISTORY_MEASURES = (
    row_count_measure("instal"),
    Measures({"dpd": ["mean"]}, "instal"),
)


def append_peer_ratios(
    applications: DataFrame, tables: Tables, folder: Location
) -> StreamingJob:
    """Append the 28 peer ratios of each incoming application, using the training set's means."""

    def fit_peer_statistics() -> DataFrame:
        train_df = drop_unknown_gender(tables["application_train"])
        return compute_peer_statistics(train_df, PEER_CATEGORIES, AMOUNT_COLUMNS)

    peer_stats_df = get_or_build_sorted_table(
        folder / "means", COLUMN_NAME_COL, fit_peer_statistics
    )
    peer_means = CategoryTable.compute(peer_stats_df, PEER_CATEGORIES)
    ratios_table = AppendTable(folder / "ratios")

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        ratios_table.append(
            with_peer_ratios(batch_df, peer_means).select(APPLICANT_ID, *PEER_RATIOS),
            change_id,
        )

    valid_df = drop_unknown_gender(applications).select(
        APPLICANT_ID, *PEER_CATEGORIES, *AMOUNT_COLUMNS
    )
    return StreamingJob(
        foreach_batch(valid_df, process_batch), folder, ratios_table.read
    )


def append_scores(
    applications: DataFrame,
    tables: Tables,
    folder: Location,
    training: Training = FULL_TRAINING,
) -> StreamingJob:
    """Append each incoming application's payment history features and probability of default."""

    def summarise_payments() -> DataFrame:
        payments = with_payment_behaviour(tables["installments_payments"])
        return summarise(payments, [APPLICANT_ID], *PAYMENT_HISTORY_MEASURES)

    history_df = get_or_build_sorted_table(
        folder / "history", APPLICANT_ID, summarise_payments
    )
    if VersionStore(folder / "model").latest() is None:
        train_df = prepare_matrix(
            tables["application_train"].join(history_df, APPLICANT_ID, "left")
        )
        fit_classifier(train_df, LABEL_COL, training.classifier).save(folder / "model")
    model = Classifier.load(folder / "model")
    scores_table = AppendTable(folder / "scores")

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        batch_history_df = filter_by_keys(
            history_df, Lookup.compute(batch_df.select(APPLICANT_ID), [APPLICANT_ID])
        )
        scored_df = model.score(batch_df.join(batch_history_df, APPLICANT_ID, "left"))
        scores_table.append(scored_df.select(*history_df.columns, SCORE), change_id)

    return StreamingJob(
        foreach_batch(applications, process_batch), folder, scores_table.read
    )

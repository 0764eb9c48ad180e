"""Instalment features updated incrementally from a stream of payments."""

from pyspark.sql import DataFrame

from riskloom.plans.histories.installments import (
    payment_measures,
    with_payment_behaviour,
)
from riskloom.plans.lender import APPLICANT_ID
from riskloom.runtime.files import Location
from riskloom.sources.running_summary import RunningSummary
from riskloom.streaming.job import StreamingJob, foreach_batch


def maintain_installment_features(
    payments: DataFrame, folder: Location
) -> StreamingJob:
    """Incrementally update each applicant's instalment features from a stream of ``payments``.

    Streaming aggregations do not support exact distinct counts, so each micro-batch is merged into
    a running summary instead.
    """
    measures = payment_measures()
    summary = RunningSummary(folder / "payers", APPLICANT_ID, measures)
    writer = foreach_batch(with_payment_behaviour(payments), summary.absorb)
    return StreamingJob(
        writer, folder, lambda: summary.read().select(APPLICANT_ID, *measures.names)
    )

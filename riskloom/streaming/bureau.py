"""Streaming jobs for the bureau's credit records and monthly reports."""

from pyspark.sql import DataFrame

from riskloom.functions.sql import to_aliased_columns
from riskloom.operators.columns import with_sql_columns, nan_to_null
from riskloom.operators.joins import Lookup, matching
from riskloom.operators.summaries import Measures, summarise
from riskloom.plans.deliveries.bureau_csv import BUREAU_RECORD_LAYOUT
from riskloom.plans.histories.bureau import FULL_SPEC, IS_ACTIVE, CREDIT_MONTH_MEASURES
from riskloom.plans.lender import APPLICANT_ID, CREDIT_ID
from riskloom.runtime.files import Location
from riskloom.runtime.scratch import materialise
from riskloom.sources.change_tables import UpsertTable
from riskloom.sources.csv_lines import EXTRACTED_AT, LINE_ID, REASON_COL, parse_records
from riskloom.sources.sorted_tables import filter_by_keys, get_or_build_sorted_table
from riskloom.sources.tables import parse_column_types
from riskloom.streaming.job import StreamingJob, foreach_batch

_MONTHS_SPEC = {name: FULL_SPEC[name] for name in CREDIT_MONTH_MEASURES.names}
APPLICANT_MONTH_MEASURES = (
    Measures(_MONTHS_SPEC, "buro"),
    Measures(_MONTHS_SPEC, "active", IS_ACTIVE),
)
# Aggregations that merge a credit's stored summary with the summary of its new reports.
_MONTH_MERGE_EXPRESSIONS = {
    "months_balance_min": "min(months_balance_min)",
    "months_balance_max": "max(months_balance_max)",
    "months_balance_size": "sum(months_balance_size)",
}


def maintain_bureau_table(
    lines: DataFrame, bureau: DataFrame, folder: Location
) -> StreamingJob:
    """Load ``bureau``, then upsert each credit's latest valid record from a stream of CSV lines.

    Records are ordered by extraction time rather than arrival time, so a late-arriving file
    cannot overwrite a newer report.
    """
    table = UpsertTable(
        folder / "credits", [CREDIT_ID], newest_by=[EXTRACTED_AT, LINE_ID]
    )
    columns = [*parse_column_types(BUREAU_RECORD_LAYOUT.schema), LINE_ID, EXTRACTED_AT]
    null_metadata = {LINE_ID: "bigint(NULL)", EXTRACTED_AT: "timestamp(NULL)"}
    table.upsert(
        with_sql_columns(nan_to_null(bureau), null_metadata).select(*columns), "initial"
    )

    valid_df = (
        parse_records(lines, BUREAU_RECORD_LAYOUT)
        .where(f"{REASON_COL} IS NULL")
        .select(*columns)
    )
    writer = foreach_batch(
        valid_df,
        lambda batch_df, change_id: table.upsert(table.newest(batch_df), change_id),
    )
    return StreamingJob(writer, folder, lambda: table.read().drop(EXTRACTED_AT))


def maintain_bureau_months(
    reports: DataFrame, bureau: DataFrame, folder: Location
) -> StreamingJob:
    """Incrementally aggregate monthly ``reports`` on the credits in ``bureau`` per applicant.

    Each micro-batch is merged into the stored summaries of its credits, and only the affected
    applicants are re-aggregated. The credit-to-applicant mapping is saved on the first run.
    """
    credits_table = UpsertTable(folder / "credits", [APPLICANT_ID, CREDIT_ID])
    applicants_table = UpsertTable(folder / "applicants", [APPLICANT_ID])
    owners_df = get_or_build_sorted_table(
        folder / "owners",
        CREDIT_ID,
        lambda: bureau.select(CREDIT_ID, APPLICANT_ID, "credit_active"),
    )

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        batch_summaries = Lookup.compute(
            summarise(batch_df, [CREDIT_ID], CREDIT_MONTH_MEASURES), [CREDIT_ID]
        )
        updates_df = materialise(
            filter_by_keys(owners_df, batch_summaries).join(
                batch_summaries.table, CREDIT_ID
            )
        )
        affected_applicants = Lookup.compute(
            updates_df.select(APPLICANT_ID).distinct(), [APPLICANT_ID]
        )
        if credits_table.exists():
            updates_df = updates_df.unionByName(
                matching(credits_table.read(only=affected_applicants), batch_summaries)
            )
        credits_table.upsert(
            updates_df.groupBy(*owners_df.columns).agg(
                *to_aliased_columns(_MONTH_MERGE_EXPRESSIONS)
            ),
            change_id,
        )
        applicant_credits_df = credits_table.read(only=affected_applicants)
        applicants_table.upsert(
            summarise(applicant_credits_df, [APPLICANT_ID], *APPLICANT_MONTH_MEASURES),
            change_id,
        )

    return StreamingJob(
        foreach_batch(reports, process_batch), folder, applicants_table.read
    )

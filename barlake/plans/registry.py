"""The owners and saved analyses tables, and the bulk operations that update them."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barlake.operators import accounts
from barlake.schemas import LONG, OWNERS, SAVED_ANALYSES, schema
from barlake.scratch import scratch_scope, materialize_to_parquet, unique_name
from barlake.sources.deltas import MergeOnReadTable
from barlake.sources.tables import write_report

log = logging.getLogger(__name__)


class Registry:
    """Manages both tables under ``root``. Each request batch looks up existing keys and writes only changed rows."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        revision_schema = schema(
            SAVED_ANALYSES, created_by_save=LONG, code_from_save=LONG
        )
        merge = partial(
            accounts.merge_revisions, keys=["analysis_id", *accounts.ANALYSIS_KEY]
        )
        self.reports = f"{root}/reports"
        self.owners = MergeOnReadTable(
            spark, f"{root}/owners", schema(OWNERS, signup_id=LONG)
        )
        self.analyses = MergeOnReadTable(
            spark, f"{root}/analyses", revision_schema, merge
        )

    def register(self, signups: DataFrame) -> None:
        """Insert an owner for each valid signup with an available name; report the rest in ``rejected_signups``."""
        owners = self.owners.read()
        inserts = accounts.assign_unused_ids(
            accounts.get_new_owners(signups, owners), "signup_id", owners, "owner_id"
        )
        self.owners.append(inserts)
        rejects = accounts.rejected_signups(signups, self.owners.read())
        log.info(
            "Rejected %d signups",
            write_report(rejects, f"{self.reports}/rejected_signups", unique_name()),
        )

    def save(
        self,
        saves: DataFrame,
        owners: DataFrame | None = None,
        run_label: str | None = None,
    ) -> None:
        """Upsert analyses: insert those with new names and update the code of existing ones.

        Saves may arrive out of order, in any batching and more than once. Users are looked up in ``owners``, which
        defaults to the stored table. Invalid saves are written to the ``rejected_saves`` report under ``run_label``.
        """
        validated = accounts.validate_saves(
            saves, self.owners.read() if owners is None else owners
        )
        with scratch_scope(self.analyses.spark):
            changes = materialize_to_parquet(
                accounts.compute_net_changes(validated), self.analyses.spark
            )
            self.analyses.append(
                accounts.assign_analysis_ids(changes, self.analyses.unfolded())
            )
        rejects = (
            validated.filter(col("reason").isNotNull())
            .select(*saves.columns, "reason")
            .distinct()
        )
        rejected_count = write_report(
            rejects, f"{self.reports}/rejected_saves", run_label or unique_name()
        )
        log.info("Rejected %d saves", rejected_count)

    def saved_analyses(self) -> DataFrame:
        """Return the analyses, with ``inserted`` true for those created by a save request."""
        is_inserted = col("created_by_save").isNotNull().alias("inserted")
        return self.analyses.read().select(*SAVED_ANALYSES.names, is_inserted)

"""The report job: register the published enriched table and rank regions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow import schemas
from tallyflow import session as _session
from tallyflow.operators import reports
from tallyflow.presets import NATIONAL, Rules
from tallyflow.sources import catalog
from tallyflow.sources.csv_export import export_csv


def ranking_reports(spark: SparkSession, location: str, database: str, table: str,
                    export_dir: str | None = None, rules: Rules = NATIONAL) -> DataFrame:
    """Register ``location`` as ``database.table``, recover its partitions and
    return the three yearly rankings (one long table keyed by ``measure``).

    Registration, recovery and ranking run in order; any failure raises, so
    rankings never run on a half-registered table.  With ``export_dir`` each
    ranking is also exported as CSV with a header under ``<export_dir>/<measure>``;
    the rankings are checkpointed first so the exports and the returned table
    come from one computation.
    """
    enriched = catalog.register_and_recover(spark, database, table, schemas.ENRICHED_DDL, location)
    rankings = reports.all_rankings(enriched, rules)
    if export_dir is None:
        return rankings
    _session.checkpoint_dir(spark)
    rankings = rankings.checkpoint(eager=True)
    for label, _ in reports.measures(rules):
        export_csv(rankings.where(F.col("measure") == label).drop("measure"),
                   os.path.join(export_dir, label))
    return rankings

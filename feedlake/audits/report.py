"""A single job that runs all feed checks before a delivery is loaded."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedlake.audits import deliveries, feeds
from feedlake.scaling.concurrency import map_concurrently
from feedlake.schemas import BANK_TABLES, TableSpec
from feedlake.sources.feeds import open_feed
from feedlake.sources.outline import Feed
from feedlake.sources.stores import TableStore, as_store

log = logging.getLogger(__name__)


def audit_feed(
    spark: SparkSession,
    feed: Feed | str,
    target: TableStore | str,
    tables: Sequence[TableSpec] = BANK_TABLES,
) -> dict[str, int]:
    """Overwrite one table per audit and return the number of flagged rows in each."""
    store = as_store(spark, target)
    with open_feed(spark, feed) as opened_feed:
        audits = {
            "sections": (
                feeds.build_section_index(opened_feed, tables),
                "outcome <> 'loaded'",
            ),
            "footers": (feeds.reconcile_footer_counts(opened_feed), "outcome <> 'ok'"),
            "headers": (
                feeds.detect_header_drift(opened_feed, tables),
                "outcome <> 'ok'",
            ),
            "files": (feeds.find_duplicate_files(opened_feed), "resent"),
            "ragged_rows": (deliveries.ragged_rows(opened_feed, tables), "true"),
        }

        def write_and_count_findings(name: str) -> int:
            audit_df, finding_condition = audits[name]
            store.overwrite(audit_df, name)
            return store.read(name).filter(finding_condition).count()

        counts = dict(
            zip(
                audits,
                map_concurrently(spark, write_and_count_findings, audits),
                strict=True,
            )
        )
    log.info("Findings: %s", counts)
    return counts

"""Feedlake: load multi-table bank feeds into typed, bronze and silver tables on Apache Spark."""

from feedlake.audits.report import audit_feed
from feedlake.plans.chains import feed_to_silver, run_daily
from feedlake.plans.checked_load import load_strict, load_with_quarantine
from feedlake.plans.export import export_tables
from feedlake.plans.merges import apply_extracts, merge_feed
from feedlake.plans.purge import purge_former_customers
from feedlake.plans.raw_load import append_daily, load_raw
from feedlake.plans.silver import build_silver, refresh_silver
from feedlake.plans.typed_load import (
    load_resumable,
    load_section,
    load_typed,
    reload_daily,
)
from feedlake.schemas import BANK_TABLES, TableSpec, declare
from feedlake.sources.bronze import BronzeStore
from feedlake.sources.feeds import export_feed, read_archive, read_feed
from feedlake.sources.outline import Feed
from feedlake.sources.stores import (
    CatalogStore,
    ConnectorStore,
    FolderStore,
    SwapStore,
    TableStore,
    seed_tables,
)
from feedlake.streaming.jobs import ingest_feed

__all__ = [
    "BANK_TABLES",
    "BronzeStore",
    "CatalogStore",
    "ConnectorStore",
    "Feed",
    "FolderStore",
    "SwapStore",
    "TableSpec",
    "TableStore",
    "append_daily",
    "apply_extracts",
    "audit_feed",
    "build_silver",
    "declare",
    "export_feed",
    "export_tables",
    "feed_to_silver",
    "ingest_feed",
    "load_raw",
    "load_resumable",
    "load_section",
    "load_strict",
    "load_typed",
    "load_with_quarantine",
    "merge_feed",
    "purge_former_customers",
    "read_archive",
    "read_feed",
    "refresh_silver",
    "reload_daily",
    "run_daily",
    "seed_tables",
]

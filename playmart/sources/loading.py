"""Bulk loads of raw JSON records into the staging tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from playmart.errors import RejectedRecordsError
from playmart.operators.joins import lookup_join
from playmart.operators.relational import union_by_name
from playmart.runtime.scratch import materialize
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, TableSpec
from playmart.sources.feeds import Feeds, with_line_numbers
from playmart.sources.records import LOADED, REJECTED, has_parse_status, parse_records
from playmart.storage.tables import Table
from playmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOG_FILE_LOADS = TableSpec(
    "log_file_loads",
    {
        "file_path": "string",
        "line_count": "bigint",
        "rejected_lines": "bigint",
        "first_rejected_line": "bigint",
        "outcome": "string",
        "stored_rows": "bigint",
    },
)


def load_events(
    warehouse: Warehouse,
    log_lines: DataFrame,
    json_paths: Sequence[str] | None,
    load_id: str,
    *,
    strict: bool = False,
) -> Table:
    """Append valid log lines to the event staging table, and quarantine the rejected ones.

    Raises:
        RejectedRecordsError: If ``strict`` is set and a line is rejected.
    """
    parsed = parse_records(log_lines, STAGING_EVENTS, json_paths)
    return _write_parsed_records(
        warehouse.table(STAGING_EVENTS), parsed, load_id, strict
    )


def load_songs(
    warehouse: Warehouse, song_files: DataFrame, load_id: str, *, strict: bool = False
) -> Table:
    """Append valid song files to the song staging table, and quarantine the rejected ones.

    The small input files are compacted into fewer, larger files.

    Raises:
        RejectedRecordsError: If ``strict`` is set and a file is rejected.
    """
    parsed = parse_records(song_files, STAGING_SONGS).hint("rebalance")
    return _write_parsed_records(
        warehouse.table(STAGING_SONGS), parsed, load_id, strict
    )


def load_whole_log_files(
    warehouse: Warehouse,
    log_lines: DataFrame,
    json_paths: Sequence[str] | None,
    load_id: str,
) -> DataFrame:
    """Load only the log files with no rejected lines, and return an audit record for each file.

    The audit records are committed first and drive the staging load, so a restart between the
    two commits loads the same files.
    """
    events = warehouse.table(STAGING_EVENTS)
    file_loads = warehouse.table(LOG_FILE_LOADS)
    if not events.has_load(load_id):
        parsed = materialize(parse_records(log_lines, STAGING_EVENTS, json_paths))
        if not file_loads.has_load(load_id):
            file_loads.commit(load_id, _summarize_file_loads(parsed))
        failed_files = (
            file_loads.read_load(load_id)
            .filter(col("outcome") == "failed")
            .select("file_path")
        )
        valid = parsed.filter(has_parse_status(LOADED)).select(
            "file_path", *STAGING_EVENTS.columns
        )
        accepted = lookup_join(valid, failed_files, ["file_path"], "left_anti")
        events.commit(load_id, accepted, rejected_records(parsed))
    return file_loads.read_load(load_id)


def load_errors(feeds: Feeds) -> DataFrame:
    """Return the rejected records from both feeds, with their source and rejection reason."""
    parsed = {
        "log": parse_records(feeds.log_lines, STAGING_EVENTS, feeds.json_paths),
        "song": parse_records(feeds.song_files, STAGING_SONGS),
    }
    if "line_no" not in feeds.log_lines.columns:
        parsed["log"] = materialize(parsed["log"].drop(*STAGING_EVENTS.columns))
    return union_by_name(
        rejected_records(records).select(lit(feed).alias("feed"), "*")
        for feed, records in parsed.items()
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the rejected records from ``parsed`` in the quarantine schema."""
    rejected = with_line_numbers(parsed).filter(has_parse_status(REJECTED))
    return rejected.select("file_path", "line_no", "reason", "column_name", "body")


def _write_parsed_records(
    table: Table, parsed: DataFrame, load_id: str, strict: bool
) -> Table:
    """Parse and write the records in a single pass, committing the valid ones as the load."""

    def get_quarantine_records(written: DataFrame) -> DataFrame:
        rejected = rejected_records(written)
        if strict and not rejected.isEmpty():
            first = rejected.orderBy("file_path", "line_no").drop("body").first()
            detail = f"were rejected, first {first.file_path}:{first.line_no} ({first.reason})"
            raise RejectedRecordsError(table.spec.name, rejected.count(), detail)
        return rejected

    if table.has_load(load_id):
        logger.warning(
            "%s already has the load %s, which is skipped", table.spec.name, load_id
        )
    else:
        table.commit_part(load_id, parsed, ("verdict", LOADED), get_quarantine_records)
    return table


def _summarize_file_loads(parsed: DataFrame) -> DataFrame:
    is_rejected = has_parse_status(REJECTED)
    is_valid_file = count_if(is_rejected) == 0
    return (
        with_line_numbers(parsed)
        .groupBy("file_path")
        .agg(
            count("*").alias("line_count"),
            count_if(is_rejected).alias("rejected_lines"),
            F.min(when(is_rejected, col("line_no"))).alias("first_rejected_line"),
            when(is_valid_file, "loaded").otherwise("failed").alias("outcome"),
            when(is_valid_file, count_if(has_parse_status(LOADED)))
            .otherwise(0)
            .alias("stored_rows"),
        )
    )

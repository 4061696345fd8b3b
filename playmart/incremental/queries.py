"""Incremental jobs that run on a data directory.

Each job loads the staging tables first and then applies the deliveries. Output goes to
``location``, or to scratch space by default. Reruns on the same location apply only new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.incremental import archive, backfill, dimensions, facts, level_history
from playmart.incremental.deliveries import prepare_backlog, get_ordered_deliveries
from playmart.runtime.scratch import materialize
from playmart.schemas import SONGPLAYS
from playmart.sources.dataset import Dataset
from playmart.star.filling import add_songs
from playmart.star.layout import choose_bucket_count
from playmart.star.maintenance import (
    compact_star,
    distribute_star,
    is_distributed,
    facts_with_file_positions_and_artist_counts,
)
from playmart.star.rows import offered_songplays, track_ids
from playmart.storage.inserts import insert
from playmart.storage.tables import INITIAL_LOAD
from playmart.storage.warehouse import Warehouse


def archive_distinct_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Archive deduplicated staged events with occurrence counts, partitioned by year and month."""
    warehouse = Warehouse(spark, location)
    archive.archive_events(warehouse, Dataset(spark, data_dir).events())
    return warehouse.partitioned(archive.EVENT_ARCHIVE).read()


def append_songplays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the staged facts, then append facts from all deliveries, continuing the ID sequence."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    table = warehouse.table(SONGPLAYS)
    tracks = track_ids(dataset.songs())
    insert(table, offered_songplays(dataset.events(), tracks), INITIAL_LOAD)
    if backlog := prepare_backlog(warehouse, dataset.incoming_events(), table):
        events, load_name = backlog
        insert(table, offered_songplays(events, tracks), load_name)
    return table.read_with_load_no()


def merge_songplays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge each delivery into the fact table, counting resent and late-arriving plays once."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    facts.store_initial_facts(warehouse, *dataset.staging())
    facts.merge_deliveries(warehouse, dataset.incoming_events(), dataset.songs())
    return facts.read_facts_with_first_batch(warehouse)


def maintain_star_layout(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the deliveries into a star schema bucketed by artist, then compact it.

    Returns each fact with its file and row position at both the 'loaded' and 'compacted' stages.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    if not is_distributed(warehouse):
        distribute_star(warehouse, choose_bucket_count(dataset.events().count()))
    add_songs(warehouse, dataset.songs(), INITIAL_LOAD)
    facts.store_initial_facts(warehouse, *dataset.staging())
    facts.merge_deliveries(warehouse, dataset.incoming_events(), dataset.songs())

    def read_fact_positions(stage: str) -> DataFrame:
        return facts_with_file_positions_and_artist_counts(warehouse).select(
            lit(stage).alias("stage"), "*"
        )

    before_compaction = materialize(read_fact_positions("loaded"))
    compact_star(warehouse)
    return before_compaction.unionByName(read_fact_positions("compacted"))


def refresh_daily_song_plays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Refresh daily play and listener counts per song, overwriting only affected partitions."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    facts.store_initial_facts(warehouse, *dataset.staging())
    facts.refresh_daily_song_plays(warehouse)
    facts.merge_deliveries(warehouse, dataset.incoming_events(), dataset.songs())
    facts.refresh_daily_song_plays(warehouse)
    return warehouse.partitioned(facts.DAILY_SONG_PLAYS).read()


def upsert_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert one row per user from their latest play across all deliveries."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    for delivery in get_ordered_deliveries(dataset.events(), dataset.incoming_events()):
        dimensions.upsert_users(warehouse, delivery.rows, delivery.name)
    return warehouse.keyed(dimensions.CURRENT_USERS).read().drop("first_ts")


def upsert_songs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert one row per song, applying each delivery's inserts and updates."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    for delivery in get_ordered_deliveries(dataset.songs(), dataset.incoming_songs()):
        dimensions.upsert_songs(warehouse, delivery)
    return warehouse.keyed(dimensions.CURRENT_SONGS).read()


def user_level_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build each user's subscription history (SCD Type 2) and merge incoming events into it."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    level_history.merge_level_history(warehouse, dataset.events(), INITIAL_LOAD)
    history_table = warehouse.keyed(level_history.LEVEL_HISTORY)
    if backlog := prepare_backlog(warehouse, dataset.incoming_events(), history_table):
        level_history.merge_level_history(warehouse, *backlog)
    return history_table.read()


def backfill_late_songs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store unmatched plays as pending, then backfill those that match late-arriving songs."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, location)
    backfill.store_pending_plays(warehouse, *dataset.staging(), INITIAL_LOAD)
    if backlog := prepare_backlog(
        warehouse, dataset.incoming_songs(), warehouse.snapshot(backfill.PENDING_PLAYS)
    ):
        backfill.backfill_pending_plays(warehouse, *backlog)
    return warehouse.table(backfill.RECOVERED_SONGPLAYS).read()

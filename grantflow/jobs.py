"""Runnable jobs: each takes a session and the folder holding the landed tables.

A job reads the tables it needs from ``folder`` (``{folder}/{name}.parquet``),
runs one plan of the library and returns the result DataFrame. Jobs that write
(table loads, exports, state) write under the session's checkpoint folder. Those
that take ``work`` keep everything in that folder instead: run again with the
same one, a stream resumes from its checkpoint and an export or table is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from grantflow.operators import approx, centrality, changes, graph, messages, models, quality, recovery, table, text_search
from grantflow.functions.codec import record_value, source_headers
from grantflow.plans import partnerships, pipelines, positions, reports, star_schema
from grantflow.schema import RECORD_FIELDS
from grantflow.session import scratch_dir
from grantflow.sources import fetch
from grantflow.sources.csv_bodies import parse_bodies, rejected_bodies
from grantflow.sources.tables import api_polls, flat_files, grant_messages, grant_rows
from grantflow.storage import saved
from grantflow.streaming import feed, ledger, load, monitors, refresh
from grantflow.streaming.sources import landed_stream


# Funding reports over the stored grant table.
def funding_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funding_by_region(grant_rows(spark, folder))


def funding_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funding_by_department(grant_rows(spark, folder))


def funding_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funding_by_sector(grant_rows(spark, folder))


def funding_by_project_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funding_by_project_type(grant_rows(spark, folder))


def funding_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funding_over_time(grant_rows(spark, folder))


def project_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return reports.project_indicators(grant_rows(spark, folder))


def territorial_impact_commune(spark: SparkSession, folder: str) -> DataFrame:
    return reports.territorial_impact(grant_rows(spark, folder), "commune")


def territorial_impact_epci(spark: SparkSession, folder: str) -> DataFrame:
    return reports.territorial_impact(grant_rows(spark, folder), "epci")


def funding_cube(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funding_cube(grant_rows(spark, folder))


def funding_yoy_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funding_yoy_by_region(grant_rows(spark, folder))


def firm_funding_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.firm_funding_totals(grant_rows(spark, folder))


def top_firms_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_firms_by_region(grant_rows(spark, folder))


def top_projects_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_projects_by_amount(grant_rows(spark, folder))


def decision_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.decision_delay_stats(grant_rows(spark, folder))


def notification_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return reports.notification_backlog(grant_rows(spark, folder))


def partner_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.partner_count_distribution(grant_rows(spark, folder))


def funding_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funding_concentration(grant_rows(spark, folder))


def overpayment_by_programme(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overpayment_by_programme(grant_rows(spark, folder))


def contracting_rate_by_programme(spark: SparkSession, folder: str) -> DataFrame:
    return reports.contracting_rate_by_programme(grant_rows(spark, folder))


def geo_grid_funding(spark: SparkSession, folder: str) -> DataFrame:
    return reports.geo_grid_funding(grant_rows(spark, folder))


def interregional_partnerships(spark: SparkSession, folder: str) -> DataFrame:
    return partnerships.region_pairs(grant_rows(spark, folder))


def dashboard_star_schema(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Write the fact table and its four dimensions, check every fact key, and return all members."""
    return star_schema.build(grant_rows(spark, folder), work or scratch_dir(spark, "star_schema"))


# Topic backlog.
def message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages; unreadable ones are also written to a quarantine folder."""
    decoded = messages.decode_messages(grant_messages(spark, folder), keep=["topic", "partition", "offset", "value"])
    # Written once for both outputs; past this point only unreadable messages need their raw value.
    decoded = saved(decoded.withColumn("value", F.when(F.col("corrupt"), F.col("value"))), "decoded")
    decoded.where("corrupt").select("topic", "partition", "offset", "value").write.mode("overwrite").parquet(
        scratch_dir(spark, "message_quarantine")
    )
    return decoded.drop("topic", "value")


def publish_count(spark: SparkSession, folder: str) -> DataFrame:
    return messages.publish_count(grant_messages(spark, folder))


def topic_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return messages.topic_offsets(grant_messages(spark, folder))


def message_replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    return messages.message_replay_audit(grant_messages(spark, folder))


def latest_partner_version(spark: SparkSession, folder: str) -> DataFrame:
    return messages.latest_partner_version(grant_messages(spark, folder))


def funding_by_source_type(spark: SparkSession, folder: str) -> DataFrame:
    return messages.funding_by_source_type(grant_messages(spark, folder))


def funding_by_region_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.funding_by_region(messages.decoded_as_rows(grant_messages(spark, folder)))


def month_end_funding_position(spark: SparkSession, folder: str) -> DataFrame:
    return positions.month_end_position(grant_messages(spark, folder))


def lost_message_recovery(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Messages that never reached the table; the repaired table and their number are written to ``work``."""
    work = work or scratch_dir(spark, "lost_message_recovery")
    rows = grant_rows(spark, folder)
    lost = recovery.lost_messages(grant_messages(spark, folder), rows)
    count = Observation("recovered")
    found = recovery.recovered_rows(lost).observe(count, F.count(F.lit(1)).alias("n"))
    table.write_version(rows.unionByName(found), f"{work}/table")
    spark.createDataFrame([(count.get["n"],)], "n_recovered bigint").write.mode("overwrite").parquet(f"{work}/recovered")
    return lost.select("partition", "offset", "timestamp", "source_type", "code_projet", "siret", "total_autorise")


# Polled snapshots and flat files.
def csv_snapshot_parse(spark: SparkSession, folder: str) -> DataFrame:
    return parse_bodies(changes.successful(api_polls(spark, folder)), keep=["file_id", "source_url", "poll_seq"])


def flat_file_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Strict parse of the ';' files; rejected files are written with their reason."""
    files = flat_files(spark, folder)
    rejected_bodies(files, ["file_id", "path"]).write.mode("overwrite").parquet(scratch_dir(spark, "rejected_files"))
    return parse_bodies(files, keep=["file_id", "path"], sep=";", strict=True)


def poll_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return changes.poll_manifest(api_polls(spark, folder))


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    return changes.snapshot_diff(api_polls(spark, folder))


def snapshot_state(spark: SparkSession, folder: str) -> DataFrame:
    return changes.snapshot_state(api_polls(spark, folder))


def deleted_rows_feed(spark: SparkSession, folder: str) -> DataFrame:
    return changes.deleted_rows(api_polls(spark, folder))


def poll_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    return changes.poll_change_summary(api_polls(spark, folder))


def partner_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return changes.partner_history(api_polls(spark, folder))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return changes.schema_drift(api_polls(spark, folder))


# The keyed table and whole-table rewrites.
def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table, then a revision batch onto it by uuid; a null never erases a stored value."""
    path = scratch_dir(spark, "keyed_table")
    rows = grant_rows(spark, folder)
    table.ensure_table(spark, path)
    table.write_batch(rows, path, 1)
    table.fold(spark, path)
    table.write_batch(table.revision_batch(table.read_keyed(spark, path)), path, 2)
    return table.read_keyed(spark, path)


def business_key_upsert(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Merge the decoded backlog into the table by project and partner; unkeyed rows kept apart."""
    path = work or scratch_dir(spark, "business_key_table")
    decoded = messages.decode_messages(grant_messages(spark, folder), keep=["partition", "offset", "timestamp"])
    merged, apart = table.business_key_merge(grant_rows(spark, folder), saved(decoded, "decoded"))
    table.write_version(merged, f"{path}/merged")
    apart.write.mode("overwrite").parquet(f"{path}/without_key")
    return table.read_version(spark, f"{path}/merged")


def table_compaction(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Rewrite the table without replayed copies as a new committed version."""
    path = work or scratch_dir(spark, "compacted_table")
    table.write_version(table.compact(grant_rows(spark, folder)), path)
    return table.read_version(spark, path)


def replayed_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    return table.replayed_rows(grant_rows(spark, folder))


def row_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return table.row_fingerprints(grant_rows(spark, folder))


def table_csv_export(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Export the table to CSV and return how many rows were written."""
    n = table.export_csv(grant_rows(spark, folder), work or scratch_dir(spark, "csv_export"))
    return spark.createDataFrame([(n,)], "n_rows bigint")


def partitioned_table_write(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Write the table partitioned by region and filing year; rows per partition read back."""
    path = work or scratch_dir(spark, "partitioned_table")
    table.write_partitioned(grant_rows(spark, folder), path)
    back = table.read_partitioned(spark, path)
    return back.groupBy("code_region", "filing_year").agg(F.count(F.lit(1)).alias("n_rows"))


# Quality checks.
def record_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing format rules; also written to a quarantine folder."""
    failures = quality.validation_failures(grant_rows(spark, folder))
    failures.write.mode("overwrite").parquet(scratch_dir(spark, "validation_quarantine"))
    return failures


def identifier_checks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.identifier_checks(grant_rows(spark, folder))


def date_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_format_audit(grant_rows(spark, folder))


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_variants(grant_rows(spark, folder))


def department_region_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.department_region_consistency(grant_rows(spark, folder))


def coordinate_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.coordinate_audit(grant_rows(spark, folder))


def missing_siren_fill(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_siren_fill(grant_rows(spark, folder))


def label_normalization(spark: SparkSession, folder: str) -> DataFrame:
    return quality.label_normalization(grant_rows(spark, folder))


# Publishing to the topic.
def _report_published(spark: SparkSession, n: int, work: str) -> None:
    """Keep the number of published messages beside the topic, as ``{work}/published``."""
    spark.createDataFrame([(n,)], "n_published bigint").write.mode("overwrite").parquet(f"{work}/published")


def topic_publish(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Publish every stored row as a batch-tagged message, then read each message back."""
    work = work or scratch_dir(spark, "topic_publish")
    published = grant_rows(spark, folder).select(
        "uuid",
        F.lit(None).cast("binary").alias("key"),
        record_value().alias("value"),
        source_headers("batch").alias("headers"),
    )
    count = Observation("topic_publish")
    published.observe(count, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{work}/topic")
    _report_published(spark, count.get["n"], work)
    return messages.readback(spark.read.parquet(f"{work}/topic"))


def api_change_feed(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the landed polls through the change feed: publish new rows, then save the snapshots."""
    work = work or scratch_dir(spark, "api_change_feed")
    polls_stream = landed_stream(spark, folder, "api_polls")
    feed.start_feed(polls_stream, f"{work}/topic", f"{work}/state", f"{work}/checkpoint", report_dir=f"{work}/report")
    return feed.reported_feed(spark, f"{work}/report", api_polls(spark, folder))


def flat_file_ingest(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Publish every record of the accepted ';' files once, tagged batch."""
    work = work or scratch_dir(spark, "flat_file_ingest")
    records, n = pipelines.publish_flat_files(flat_files(spark, folder), f"{work}/topic", f"{work}/rejected")
    _report_published(spark, n, work)
    return records.select("file_id", "record_no", *RECORD_FIELDS)


def polls_to_table(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Change feed to topic, topic to keyed table, each a checkpointed stream; returns the table."""
    work = work or scratch_dir(spark, "polls_to_table")
    feed.start_feed(landed_stream(spark, folder, "api_polls"), f"{work}/topic", f"{work}/state", f"{work}/feed_checkpoint", report_dir=f"{work}/report")
    return load.load_backlog(pipelines.topic_stream(spark, f"{work}/topic"), f"{work}/table", f"{work}/load_checkpoint", uuid_from_key=True)


def ingestion_ledger(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Polls and flat files through one topic into one table; returns the account of every poll and file."""
    work = work or scratch_dir(spark, "ingestion_ledger")
    stored = ledger.ingest(landed_stream(spark, folder, "api_polls"), flat_files(spark, folder), work)
    return ledger.account(api_polls(spark, folder), flat_files(spark, folder), stored, work)


def storage_format_switch(
    spark: SparkSession, folder: str, work: str | None = None, topic_format: str = "json", table_format: str = "orc"
) -> DataFrame:
    """Publish the grant table and load it back, with topic and table kept in the named file formats."""
    work = work or scratch_dir(spark, "storage_format_switch")
    pipelines.publish_table(grant_rows(spark, folder), "batch", f"{work}/topic", topic_format)
    stream = pipelines.topic_stream(spark, f"{work}/topic", topic_format)
    return load.load_backlog(stream, f"{work}/table", f"{work}/checkpoint", table_format=table_format)


# Streaming jobs over the topic backlog.
def _messages_stream(spark: SparkSession, folder: str) -> DataFrame:
    return landed_stream(spark, folder, "grant_messages")


def topic_to_table_load(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the backlog into the keyed table (checkpointed, retried) and return the table."""
    work = work or scratch_dir(spark, "topic_to_table_load")
    return load.load_backlog(_messages_stream(spark, folder), f"{work}/table", f"{work}/checkpoint")


def stream_region_totals(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or scratch_dir(spark, "stream_region_totals")
    monitors.region_totals(_messages_stream(spark, folder), f"{work}/out", f"{work}/checkpoint")
    return monitors.final_region_totals(spark, f"{work}/out")


def stream_hourly_counts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or scratch_dir(spark, "stream_lateness")
    monitors.lateness_monitor(_messages_stream(spark, folder), f"{work}/out", f"{work}/checkpoint")
    return monitors.final_hourly_counts(spark, f"{work}/out")


def stream_late_messages(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or scratch_dir(spark, "stream_lateness")
    monitors.lateness_monitor(_messages_stream(spark, folder), f"{work}/out", f"{work}/checkpoint")
    return monitors.final_late_messages(spark, f"{work}/out")


def stream_dedup_messages(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or scratch_dir(spark, "stream_dedup")
    monitors.dedup(_messages_stream(spark, folder), f"{work}/out", f"{work}/checkpoint")
    return monitors.final_dedup(spark, f"{work}/out")


def stream_new_projects(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or scratch_dir(spark, "stream_new_projects")
    monitors.new_projects(_messages_stream(spark, folder), grant_rows(spark, folder), f"{work}/out", f"{work}/checkpoint")
    return monitors.final_new_projects(spark, f"{work}/out")


def stream_batch_bursts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or scratch_dir(spark, "stream_batch_bursts")
    monitors.batch_timestamps(_messages_stream(spark, folder), f"{work}/out", f"{work}/checkpoint")
    return monitors.final_batch_bursts(spark, f"{work}/out")


def large_grant_alerts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or scratch_dir(spark, "large_grant_alerts")
    monitors.large_grants(_messages_stream(spark, folder), f"{work}/out", f"{work}/checkpoint")
    return monitors.final_large_grants(spark, f"{work}/out")


def incremental_region_refresh(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    work = work or scratch_dir(spark, "incremental_region_refresh")
    refresh.start(_messages_stream(spark, folder), grant_rows(spark, folder), f"{work}/state", f"{work}/checkpoint")
    return refresh.current(spark, f"{work}/state")


# Sketches and samples.
def approx_distinct_firms_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_firms(grant_rows(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_quantiles(grant_rows(spark, folder))


def approx_top_partners(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_hitters(grant_rows(spark, folder), "siren")


def stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    return approx.stratified_sample(grant_rows(spark, folder), 0.1)


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.amount_outliers(grant_rows(spark, folder))


# Networks and entities.
def partner_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.partner_components(grant_rows(spark, folder))


def firm_project_centrality(spark: SparkSession, folder: str) -> DataFrame:
    return centrality.firm_ranks(grant_rows(spark, folder))


def actor_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return graph.actor_entities(grant_rows(spark, folder))


# Text.
def description_keyword_search(spark: SparkSession, folder: str) -> DataFrame:
    return text_search.keyword_hits(grant_rows(spark, folder), "hydrogène")


def description_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return text_search.word_counts(grant_rows(spark, folder))


def near_duplicate_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return text_search.near_duplicate_descriptions(grant_rows(spark, folder))


# Models.
def overpayment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return models.overpayment_scores(grant_rows(spark, folder))


def duration_regressor(spark: SparkSession, folder: str) -> DataFrame:
    return models.duration_predictions(grant_rows(spark, folder))


def commune_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.commune_clusters(grant_rows(spark, folder))


# Sources.
def header_normalization(spark: SparkSession, folder: str) -> DataFrame:
    return changes.header_inventory(api_polls(spark, folder), flat_files(spark, folder))


def url_snapshot_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch each polled URL's current export and land it; returns the manifest."""
    fetched = fetch.fetch_urls(api_polls(spark, folder))
    return fetch.land(fetched, scratch_dir(spark, "landing"))

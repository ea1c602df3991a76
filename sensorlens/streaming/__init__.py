"""Incremental and streaming ingestion: scored upserts, daily counts, workbook uploads.

Every batch writes its rows to its own folder of a batch log, replacing that
folder if the batch runs again after a failure, so replays never double
rows.  The current table is read from the log by keeping the latest (or
earliest) delivery of each key; a compaction writes that view as a table.
"""

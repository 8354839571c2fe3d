"""Each query with an SQL statement of its result gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from mutewire.plans import jobs
from tests.helpers import rows_of, tuples

TABLES = [
    "message_records", "block_records", "word_records", "outbox", "block_lists", "banned_words",
    "documents", "conversations",
]

STATEMENTS = {
    "block_table": (jobs.block_table, jobs.BLOCK_TABLE_SQL),
    "word_table": (jobs.word_table, jobs.WORD_TABLE_SQL),
    "expand_block_lists": (jobs.expand_block_lists, jobs.EXPAND_BLOCK_LISTS_SQL),
    "block_table_at": (jobs.block_table_at, jobs.BLOCK_TABLE_AT_SQL),
    "word_table_at": (jobs.word_table_at, jobs.WORD_TABLE_AT_SQL),
    "read_block_log": (jobs.read_block_log, jobs.READ_BLOCK_LOG_SQL),
    "read_word_log": (jobs.read_word_log, jobs.READ_WORD_LOG_SQL),
    "compact_block_log": (jobs.compact_block_log, jobs.COMPACT_BLOCK_LOG_SQL),
    "compact_word_log": (jobs.compact_word_log, jobs.COMPACT_WORD_LOG_SQL),
    "block_change_feed": (jobs.block_change_feed, jobs.BLOCK_CHANGE_FEED_SQL),
    "word_change_feed": (jobs.word_change_feed, jobs.WORD_CHANGE_FEED_SQL),
    "block_history": (jobs.block_history, jobs.BLOCK_HISTORY_SQL),
    "word_history": (jobs.word_history, jobs.WORD_HISTORY_SQL),
    "daily_rule_activity": (jobs.daily_rule_activity, jobs.DAILY_RULE_ACTIVITY_SQL),
    "partition_progress": (jobs.partition_progress, jobs.PARTITION_PROGRESS_SQL),
    "retry_duplicates": (jobs.retry_duplicates, jobs.RETRY_DUPLICATES_SQL),
    "late_records": (jobs.late_records, jobs.LATE_RECORDS_SQL),
    "top_blocked_authors": (jobs.top_blocked_authors, jobs.TOP_BLOCKED_AUTHORS_SQL),
    "mutual_blocks": (jobs.mutual_blocks, jobs.MUTUAL_BLOCKS_SQL),
    "self_blocks": (jobs.self_blocks, jobs.SELF_BLOCKS_SQL),
    "block_list_stats": (jobs.block_list_stats, jobs.BLOCK_LIST_STATS_SQL),
    "mask_documents": (jobs.mask_documents, jobs.MASK_DOCUMENTS_SQL),
    "mask_conversations": (jobs.mask_conversations, jobs.MASK_CONVERSATIONS_SQL),
    "document_word_hits": (jobs.document_word_hits, jobs.DOCUMENT_WORD_HITS_SQL),
    "word_overlaps": (jobs.word_overlaps, jobs.WORD_OVERLAPS_SQL),
    "publish_banned_words": (jobs.publish_banned_words, jobs.PUBLISH_BANNED_WORDS_SQL),
    "publish_block_lists": (jobs.publish_block_lists, jobs.PUBLISH_BLOCK_LISTS_SQL),
}


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["oracle", "odd"])
def folder(request, oracle_dir, odd_dir):
    return oracle_dir if request.param == "oracle" else odd_dir


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, folder, name):
    job, sql = STATEMENTS[name]
    df = job(spark, folder)
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = tuples([dict(zip(names, row)) for row in cur.fetchall()], df.columns)
    assert rows_of(df) == expected

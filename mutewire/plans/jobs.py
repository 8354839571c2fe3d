"""Batch jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the tables and
returns the job's result as a DataFrame; nothing is collected.  Writing jobs
(moderation with a sink, publishing) live in :mod:`mutewire.plans.writers`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutewire.operators import changelog as cl
from mutewire.operators import masking, records, rules
from mutewire.operators import asof
from mutewire.operators.asof import rule_effects, with_block_state
from mutewire.operators.blocking import drop_blocked, lookup_blocked
from mutewire.plans import moderation, reports
from mutewire.plans.inputs import Inputs
from mutewire.plans.writers import publish_and_moderate as publish_then_moderate
from mutewire.plans.writers import read_moderated, write_compacted
from mutewire.plans.writers import write_moderated as write_records_of
from mutewire.scratch import fresh_path
from mutewire.sources import publish
from mutewire.sources.records import ENVELOPE_SCHEMA, Location, write_records

# The instant the point-in-time views and stand-in checkpoints refer to.
CUT_INSTANT = "2026-03-16 00:00:00+00:00"


# --- records -------------------------------------------------------------

def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw message records as typed rows with the reason each invalid one fails."""
    return Inputs(spark, folder).decoded()


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The valid typed messages of the message log."""
    return Inputs(spark, folder).messages()


def validate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid message records with their reason and raw value."""
    return records.validate_messages(Inputs(spark, folder).message_records())


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages encoded back into record key and value bytes."""
    return records.encode_messages(Inputs(spark, folder).messages())


def read_block_log(spark: SparkSession, folder: str) -> DataFrame:
    """The block-list log as a typed changelog of distinct records."""
    return cl.text_log(Inputs(spark, folder).block_records())


def read_word_log(spark: SparkSession, folder: str) -> DataFrame:
    """The banned-word log as a typed changelog of distinct records."""
    return cl.text_log(Inputs(spark, folder).word_records())


# --- rule tables ---------------------------------------------------------

def block_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each recipient's current block list."""
    return Inputs(spark, folder).blocks()


def word_table(spark: SparkSession, folder: str) -> DataFrame:
    """The live banned-word entries."""
    return Inputs(spark, folder).words()


def expand_block_lists(spark: SparkSession, folder: str) -> DataFrame:
    """(recipient, position, author) for every token of every current block list."""
    return rules.expand_block_lists(Inputs(spark, folder).blocks())


def block_table_at(spark: SparkSession, folder: str) -> DataFrame:
    """Block lists as they stood at the cut instant."""
    return rules.block_table_at(Inputs(spark, folder).block_records(), CUT_INSTANT)


def word_table_at(spark: SparkSession, folder: str) -> DataFrame:
    """Banned-word entries as they stood at the cut instant."""
    return rules.word_table_at(Inputs(spark, folder).word_records(), CUT_INSTANT)


# --- moderation ----------------------------------------------------------

def moderate(spark: SparkSession, folder: str) -> DataFrame:
    """Kept messages, masked, against the final snapshot of both rule logs."""
    inputs = Inputs(spark, folder)
    kept = moderation.moderate(inputs.messages(), inputs.blocks(), inputs.words())
    return kept.select(*moderation.OUTPUT_COLUMNS)


def moderate_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Kept messages, masked, each decided by the rules in force at its timestamp."""
    inputs = Inputs(spark, folder)
    kept = moderation.moderate_asof(inputs.messages(), inputs.block_log(), inputs.word_log())
    return kept.select(*moderation.OUTPUT_COLUMNS)


def lookup_blocked_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each message with its recipient's current blocked-author list."""
    inputs = Inputs(spark, folder)
    looked = lookup_blocked(inputs.messages(), inputs.blocks())
    return looked.select("partition", "offset", "recipient", "blocked")


def drop_blocked_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages not blocked by their recipient's current list, texts unmasked."""
    inputs = Inputs(spark, folder)
    kept = drop_blocked(inputs.messages(), inputs.blocks())
    return kept.select("partition", "offset", "key", "author", "message", "recipient")


def attach_words(spark: SparkSession, folder: str) -> DataFrame:
    """Each message paired with the whole current dictionary in masking order."""
    inputs = Inputs(spark, folder)
    return masking.attach_words(inputs.messages().select("partition", "offset"), inputs.words())


def find_banned_words(spark: SparkSession, folder: str) -> DataFrame:
    """Which dictionary words occur in each message's original text."""
    inputs = Inputs(spark, folder)
    found = masking.find_banned_words(inputs.messages(), inputs.words())
    return found.select("partition", "offset", "hits", "n_hits")


def mask_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid message's text masked with the current dictionary, blocking ignored."""
    inputs = Inputs(spark, folder)
    masked = masking.mask_words(inputs.messages(), inputs.words(), text="message")
    return masked.select("partition", "offset", "message")


def mask_messages_large_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid message's text masked with the large dictionary, blocking ignored."""
    inputs = Inputs(spark, folder)
    masked = masking.mask_words(inputs.messages(), inputs.words("word_records_large"), text="message")
    return masked.select("partition", "offset", "message")


def mask_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Long document texts masked with the current dictionary."""
    inputs = Inputs(spark, folder)
    docs = inputs.table("documents").select("doc_id", "text")
    return masking.mask_words(docs, inputs.words(), text="text")


def mask_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation turn masked with the current dictionary."""
    inputs = Inputs(spark, folder)
    turns = inputs.table("conversations").select("conv_id", "turn", "role", "text")
    return masking.mask_words(turns, inputs.words(), text="text")


# --- reports over labelled messages -----------------------------------------

def _classified(inputs: Inputs) -> DataFrame:
    return moderation.classify(inputs.messages(), inputs.blocks(), inputs.words())


def moderation_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct message record labelled invalid, dropped, masked or unchanged."""
    inputs = Inputs(spark, folder)
    return reports.outcomes(moderation.classify(inputs.decoded(), inputs.blocks(), inputs.words()))


def recipient_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per recipient: messages received, dropped, masked and unchanged."""
    return reports.recipient_summary(_classified(Inputs(spark, folder)))


def author_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: messages sent, dropped and masked, and how many recipients block them."""
    inputs = Inputs(spark, folder)
    return reports.author_summary(_classified(inputs), inputs.blocks())


def message_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate length percentiles of original texts per moderation outcome."""
    return reports.message_length_quantiles(_classified(Inputs(spark, folder)))


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A 1% sample of masked messages with original and masked text."""
    return reports.review_sample(_classified(Inputs(spark, folder)))


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct authors per recipient."""
    return reports.distinct_authors(Inputs(spark, folder).messages())


def approx_top_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent tokens of the original message texts."""
    return reports.top_tokens(Inputs(spark, folder).messages(), 100)


def recipient_inbox_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each recipient's 20 latest delivered messages, masked."""
    inputs = Inputs(spark, folder)
    kept = moderation.moderate(inputs.messages(), inputs.blocks(), inputs.words())
    return reports.latest_per_recipient(kept, 20)


def pair_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of delivered messages per directed author-recipient pair (30-minute gaps)."""
    inputs = Inputs(spark, folder)
    kept = moderation.moderate(inputs.messages(), inputs.blocks(), inputs.words())
    return reports.pair_sessions(kept)


def banned_word_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per dictionary word: messages containing it and total occurrences."""
    inputs = Inputs(spark, folder)
    return masking.word_hits(inputs.messages(), inputs.words(), text="message")


def order_sensitive_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose masked text depends on the order the words apply in."""
    inputs = Inputs(spark, folder)
    return reports.order_sensitive(inputs.messages(), inputs.words())


def word_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of dictionary words where one contains the other."""
    return reports.word_overlaps(Inputs(spark, folder).words())


def document_word_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Documents containing dictionary words, with the words found."""
    inputs = Inputs(spark, folder)
    return reports.document_word_hits(inputs.table("documents"), inputs.words())


# --- block-list reports -----------------------------------------------------

def top_blocked_authors(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 names on the most current block lists."""
    return reports.top_blocked_authors(Inputs(spark, folder).blocks(), 100)


def mutual_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of users who currently block each other."""
    return reports.mutual_blocks(Inputs(spark, folder).blocks())


def self_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Recipients whose current list names themselves."""
    return reports.self_blocks(Inputs(spark, folder).blocks())


def block_list_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Size and hygiene of each current block list."""
    return reports.block_list_stats(Inputs(spark, folder).blocks())


def dead_block_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Block-list entries that match no message author."""
    inputs = Inputs(spark, folder)
    return reports.dead_block_entries(inputs.blocks(), inputs.messages())


def block_pair_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Messages suppressed by each current block."""
    inputs = Inputs(spark, folder)
    return reports.block_pair_traffic(inputs.blocks(), inputs.messages())


def blocked_after_block(spark: SparkSession, folder: str) -> DataFrame:
    """Per blocked pair: messages sent while the block was in force."""
    inputs = Inputs(spark, folder)
    return reports.blocked_after_block(with_block_state(inputs.messages(), inputs.block_log()))


def block_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Per block: how long it held, and the last message its author got through before it."""
    inputs = Inputs(spark, folder)
    return asof.block_triggers(inputs.messages(), inputs.block_log(), inputs.word_log())


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Messages treated differently by the final rules and by the rules at their time."""
    inputs = Inputs(spark, folder)
    snapshot = _classified(inputs)
    both = moderation.classify_asof(snapshot, inputs.block_log(), inputs.word_log())
    return reports.rule_change_impact(both)


def rule_replay_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule key, the first message it changed and the time since the rule record behind that."""
    inputs = Inputs(spark, folder)
    return rule_effects(inputs.messages(), inputs.block_log(), inputs.word_log())


def candidate_word_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per word proposed for banning: the delivered messages it would change and how often it cuts longer words."""
    inputs = Inputs(spark, folder)
    return reports.candidate_word_impact(drop_blocked(inputs.messages(), inputs.blocks()), inputs.words(), inputs.table("banned_words"))


def unmasked_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Banned words that delivered messages still hold in another letter case."""
    inputs = Inputs(spark, folder)
    return reports.unmasked_case_variants(moderation.moderate(inputs.messages(), inputs.blocks(), inputs.words()), inputs.words())


def moderation_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly delay between a delivered message's timestamp and the micro-batch that wrote it."""
    inputs = Inputs(spark, folder)
    return reports.moderation_latency(drop_blocked(inputs.messages(), inputs.blocks()), inputs.table("batch_log"))


# --- log reports --------------------------------------------------------------

def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid message records counted by partition and reason."""
    return reports.quarantine_report(records.validate_messages(Inputs(spark, folder).message_records()))


def retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Producer retries: equal records appended again at later offsets."""
    return reports.retry_duplicates(Inputs(spark, folder).message_records())


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Message records stamped earlier than a record appended before them."""
    return reports.late_records(Inputs(spark, folder).message_records())


def partition_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition of the three logs: records, offset range, newest timestamp."""
    inputs = Inputs(spark, folder)
    return reports.partition_progress(inputs.message_records(), inputs.block_records(), inputs.word_records())


def block_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per recipient: block-list sets and deletes, first and last time, live flag."""
    inputs = Inputs(spark, folder)
    return reports.rule_history(inputs.block_log(), "recipient", inputs.blocks())


def word_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per word entry: sets, deletes, distinct words held, first and last time, live flag."""
    inputs = Inputs(spark, folder)
    return reports.rule_history(inputs.word_log(), "entry", inputs.words(), distinct_values=True)


def daily_rule_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sets, deletes and keys touched in both rule logs."""
    inputs = Inputs(spark, folder)
    return reports.daily_rule_activity(inputs.block_log(), inputs.word_log())


def block_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts, updates and deletes of block lists, skipping republished values."""
    feed = cl.change_feed(Inputs(spark, folder).block_log(), "recipient", "old_value", "new_value")
    return feed


def word_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts, updates and deletes of word entries, skipping republished words."""
    return cl.change_feed(Inputs(spark, folder).word_log(), "entry", "old_word", "new_word")


# --- writing jobs, read back from where they wrote ----------------------------

def write_moderated(spark: SparkSession, folder: str) -> DataFrame:
    """The moderated messages written as filtered-messages records, read back from the folder."""

    inputs = Inputs(spark, folder)
    kept = moderation.moderate(inputs.messages(), inputs.blocks(), inputs.words())
    path = fresh_path(spark, "filtered-messages")
    write_records_of(kept, Location.files(path), by_key=True)
    return spark.read.parquet(path).select("key", "value", "topic")


def _compacted(spark: SparkSession, records_df: DataFrame, name: str) -> DataFrame:

    path = fresh_path(spark, name)
    write_compacted(records_df, Location.files(path))
    stored = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
    return stored.select("partition", "offset", "timestamp", "key", "value")


def compact_block_log(spark: SparkSession, folder: str) -> DataFrame:
    """The block log compacted to its latest record per key, written and read back."""
    return _compacted(spark, Inputs(spark, folder).block_records(), "compacted-blocked-users")


def compact_word_log(spark: SparkSession, folder: str) -> DataFrame:
    """The word log compacted to its latest record per key, written and read back."""
    return _compacted(spark, Inputs(spark, folder).word_records(), "compacted-deprecated-words")


def _published(spark: SparkSession, out: DataFrame, name: str) -> DataFrame:

    path = fresh_path(spark, name)
    write_records(out, Location.files(path))
    return spark.read.parquet(path).select("key", "value")


def publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Queued outbox messages published as message records, read back."""

    outbox = Inputs(spark, folder).table("outbox")
    return _published(spark, publish.message_records(outbox), "messages")


def publish_block_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Block-list requests published as blocked-users records, read back; rejects quarantined."""

    requests = Inputs(spark, folder).table("block_lists")
    publish.block_list_rejections(requests).write.parquet(fresh_path(spark, "blocked-users-rejected"))
    return _published(spark, publish.block_list_records(requests), "blocked-users")


def publish_banned_words(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate banned words published as (word, word) records, read back."""

    words = Inputs(spark, folder).table("banned_words")
    return _published(spark, publish.banned_word_records(words), "deprecated-words")


def publish_and_moderate(spark: SparkSession, folder: str) -> DataFrame:
    """Everything queued for publishing, published to empty logs and moderated, read back."""
    inputs = Inputs(spark, folder)
    tables = (inputs.table(name) for name in ("outbox", "block_lists", "banned_words"))
    written = publish_then_moderate(spark, *tables, fresh_path(spark, "published"))
    return read_moderated(spark, written).select("key", "author", "message", "recipient")


# --- SQL statements of the same results, for DuckDB over the input tables -------
# Each names a query above; tables are views under their own names.

_BLOCK_TABLE_BODY = """
SELECT recipient, blocked, "offset", "timestamp" FROM (
  SELECT decode(key) AS recipient, decode(value) AS blocked, "offset", "timestamp"
  FROM block_records WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1
) WHERE blocked IS NOT NULL
"""

_WORD_TABLE_BODY = """
SELECT entry, word, "offset", "timestamp" FROM (
  SELECT decode(key) AS entry, decode(value) AS word, "offset", "timestamp"
  FROM word_records WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1
) WHERE word IS NOT NULL
"""

_TOKENS = f"""
WITH b AS ({_BLOCK_TABLE_BODY}),
t AS (SELECT recipient,
        CASE WHEN blocked = '' THEN ['']
             WHEN rtrim(blocked, ';') = '' THEN []::VARCHAR[]
             ELSE string_split(rtrim(blocked, ';'), ';') END AS toks
      FROM b)
"""

_EXPAND = f"""{_TOKENS}
SELECT recipient, CAST(unnest(generate_series(1, len(toks))) AS INTEGER) AS position, unnest(toks) AS author FROM t
"""

BLOCK_TABLE_SQL = _BLOCK_TABLE_BODY
WORD_TABLE_SQL = _WORD_TABLE_BODY
EXPAND_BLOCK_LISTS_SQL = _EXPAND

BLOCK_TABLE_AT_SQL = """
SELECT recipient, blocked, "offset", "timestamp" FROM (
  SELECT decode(key) AS recipient, decode(value) AS blocked, "offset", "timestamp"
  FROM block_records WHERE key IS NOT NULL AND "timestamp" <= TIMESTAMPTZ '2026-03-16 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1
) WHERE blocked IS NOT NULL
"""

WORD_TABLE_AT_SQL = """
SELECT entry, word, "offset", "timestamp" FROM (
  SELECT decode(key) AS entry, decode(value) AS word, "offset", "timestamp"
  FROM word_records WHERE key IS NOT NULL AND "timestamp" <= TIMESTAMPTZ '2026-03-16 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1
) WHERE word IS NOT NULL
"""

READ_BLOCK_LOG_SQL = """
SELECT DISTINCT "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS value FROM block_records
"""

READ_WORD_LOG_SQL = """
SELECT DISTINCT "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS value FROM word_records
"""

COMPACT_BLOCK_LOG_SQL = """
SELECT "partition", "offset", "timestamp", key, value FROM block_records WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1
"""

COMPACT_WORD_LOG_SQL = """
SELECT "partition", "offset", "timestamp", key, value FROM word_records WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1
"""


def _change_feed_sql(table: str, key: str, old: str, new: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT "partition", "offset", "timestamp", decode(key) AS k, decode(value) AS v
           FROM {table} WHERE key IS NOT NULL),
l AS (SELECT *, lag(v) OVER (PARTITION BY k ORDER BY "offset", "partition") AS prev FROM d)
SELECT "partition", "offset", "timestamp", k AS {key}, prev AS {old}, v AS {new},
       CASE WHEN prev IS NULL THEN 'insert' WHEN v IS NULL THEN 'delete' ELSE 'update' END AS change
FROM l WHERE prev IS DISTINCT FROM v
"""


BLOCK_CHANGE_FEED_SQL = _change_feed_sql("block_records", "recipient", "old_value", "new_value")
WORD_CHANGE_FEED_SQL = _change_feed_sql("word_records", "entry", "old_word", "new_word")

BLOCK_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT "partition", "offset", "timestamp", decode(key) AS k, value FROM block_records WHERE key IS NOT NULL),
live AS ({_BLOCK_TABLE_BODY})
SELECT k AS recipient, count(value) AS updates, count(*) FILTER (WHERE value IS NULL) AS deletes,
       min("timestamp") AS first_at, max("timestamp") AS last_at,
       k IN (SELECT recipient FROM live) AS live
FROM d GROUP BY k
"""

WORD_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT "partition", "offset", "timestamp", decode(key) AS k, value FROM word_records WHERE key IS NOT NULL),
live AS ({_WORD_TABLE_BODY})
SELECT k AS entry, count(value) AS updates, count(*) FILTER (WHERE value IS NULL) AS deletes,
       count(DISTINCT value) AS distinct_words, min("timestamp") AS first_at, max("timestamp") AS last_at,
       k IN (SELECT entry FROM live) AS live
FROM d GROUP BY k
"""

DAILY_RULE_ACTIVITY_SQL = """
WITH d AS (
  SELECT 'blocks' AS log, * FROM (SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM block_records WHERE key IS NOT NULL)
  UNION ALL
  SELECT 'words' AS log, * FROM (SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM word_records WHERE key IS NOT NULL)
)
SELECT log, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(value) AS sets,
       count(*) FILTER (WHERE value IS NULL) AS deletes, count(DISTINCT key) AS keys
FROM d GROUP BY ALL
"""

PARTITION_PROGRESS_SQL = """
WITH d AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM message_records
  UNION ALL SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM block_records
  UNION ALL SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM word_records
)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("timestamp") AS max_timestamp
FROM d GROUP BY ALL
"""

RETRY_DUPLICATES_SQL = """
WITH d AS (SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM message_records WHERE value IS NOT NULL)
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS copies
FROM d GROUP BY "partition", key, value, "timestamp" HAVING count(*) >= 2
"""

LATE_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM message_records),
m AS (SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM d)
SELECT "partition", "offset", "timestamp", CAST(epoch_us(mx) - epoch_us("timestamp") AS BIGINT) AS lag_us
FROM m WHERE "timestamp" < mx
"""

TOP_BLOCKED_AUTHORS_SQL = f"""
WITH e AS ({_EXPAND}),
c AS (SELECT author, count(DISTINCT recipient) AS blockers FROM e GROUP BY author)
SELECT CAST(row_number() OVER (ORDER BY blockers DESC, author) AS INTEGER) AS rank, author, blockers
FROM c ORDER BY blockers DESC, author LIMIT 100
"""

MUTUAL_BLOCKS_SQL = f"""
WITH p AS (SELECT DISTINCT recipient, author FROM ({_EXPAND}))
SELECT a.recipient AS user_a, a.author AS user_b
FROM p a JOIN p b ON a.recipient = b.author AND a.author = b.recipient
WHERE a.recipient < a.author
"""

SELF_BLOCKS_SQL = f"""
SELECT DISTINCT recipient FROM ({_EXPAND}) WHERE author = recipient
"""

BLOCK_LIST_STATS_SQL = f"""{_TOKENS}
SELECT recipient, CAST(len(toks) AS INTEGER) AS tokens, CAST(len(list_distinct(toks)) AS INTEGER) AS distinct_tokens,
       CAST(len(list_filter(toks, lambda x: x = '')) AS INTEGER) AS empty_tokens,
       CAST(len(list_filter(toks, lambda x: x LIKE ' %' OR x LIKE '% ')) AS INTEGER) AS padded_tokens
FROM t
"""

_DICTIONARY = f"""
w AS ({_WORD_TABLE_BODY}),
d AS (SELECT coalesce(list(word ORDER BY entry), []::VARCHAR[]) AS words FROM w WHERE word <> '')
"""

MASK_DOCUMENTS_SQL = f"""
WITH {_DICTIONARY}
SELECT doc_id, list_reduce(list_prepend(text, d.words), lambda t, x: replace(t, x, '*')) AS text
FROM documents, d
"""

MASK_CONVERSATIONS_SQL = f"""
WITH {_DICTIONARY}
SELECT conv_id, turn, role, list_reduce(list_prepend(text, d.words), lambda t, x: replace(t, x, '*')) AS text
FROM conversations, d
"""

DOCUMENT_WORD_HITS_SQL = f"""
WITH w AS ({_WORD_TABLE_BODY}),
dw AS (SELECT DISTINCT word FROM w WHERE word <> '')
SELECT doc_id, list(dw.word ORDER BY dw.word) AS words, CAST(count(*) AS INTEGER) AS n_words
FROM documents JOIN dw ON contains(documents.text, dw.word)
GROUP BY doc_id
"""

WORD_OVERLAPS_SQL = f"""
WITH w AS ({_WORD_TABLE_BODY}),
f AS (SELECT word, min(entry) AS first_entry FROM w WHERE word <> '' GROUP BY word)
SELECT i.word AS "inner", o.word AS "outer", i.first_entry < o.first_entry AS inner_first
FROM f i JOIN f o ON i.word <> o.word AND contains(o.word, i.word)
"""

PUBLISH_BANNED_WORDS_SQL = """
SELECT encode(word) AS key, encode(word) AS value FROM banned_words WHERE word IS NOT NULL
"""

PUBLISH_BLOCK_LISTS_SQL = """
SELECT encode("user") AS key, encode(array_to_string(blocked_users, ';')) AS value
FROM block_lists
WHERE "user" IS NOT NULL AND blocked_users IS NOT NULL
  AND len(list_filter(blocked_users, lambda x: x IS NULL)) = 0
"""

"""Reports over messages, rule tables and record logs.

Each function takes DataFrames (decoded messages, labelled messages, rule
tables, raw logs) and returns a report DataFrame.  Aggregations are keyed so
that they combine map-side; orderings that would put a hot key's rows in one
task are split by time or offset buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mutewire.functions.text import split_block_list
from mutewire.operators.changelog import daily_activity, log_history
from mutewire.operators.masking import candidate_impact, find_case_variants, find_distinct_words, mask_words
from mutewire.operators.prefix import bucket_width, prefix_max
from mutewire.operators.records import distinct_records
from mutewire.operators.rules import block_pairs, dictionary_entries, expand_block_lists
from mutewire.scratch import stored

# --- messages ------------------------------------------------------------


def outcomes(labelled: DataFrame) -> DataFrame:
    """partition, offset, outcome, error for every distinct record.

    ``labelled`` is :func:`mutewire.plans.moderation.classify` over all decoded
    rows, invalid ones included (they carry the error and are labelled
    invalid).
    """
    error = F.when(F.col("outcome") == "invalid", F.col("error"))
    return labelled.select("partition", "offset", "outcome", error.alias("error"))


def _outcome_counts(prefix: str = ""):
    return [
        F.count_if(F.col("outcome") == "dropped").alias("dropped"),
        F.count_if(F.col("outcome") == "masked").alias("masked"),
        F.count_if(F.col("outcome") == "unchanged").alias("unchanged"),
    ]


def recipient_summary(labelled: DataFrame) -> DataFrame:
    """Per recipient: received, dropped, masked, unchanged."""
    return labelled.groupBy("recipient").agg(F.count("*").alias("received"), *_outcome_counts())


def author_summary(labelled: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per author: sent, dropped, masked, and blockers (recipients whose list holds the author)."""
    sent = labelled.groupBy("author").agg(
        F.count("*").alias("sent"),
        F.count_if(F.col("outcome") == "dropped").alias("dropped"),
        F.count_if(F.col("outcome") == "masked").alias("masked"),
    )
    blockers = block_pairs(blocks).groupBy("author").agg(F.count("*").alias("blockers"))
    return sent.join(blockers, "author", "left").select(
        "author", "sent", "dropped", "masked", F.coalesce("blockers", F.lit(0)).cast("bigint").alias("blockers")
    )


def message_length_quantiles(labelled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of original text length (code points) per outcome."""
    length = F.char_length("message")
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    return labelled.groupBy("outcome").agg(q.alias("_q")).select(
        "outcome", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def review_sample(labelled: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """A Bernoulli sample of masked messages with original and masked text."""
    masked = labelled.filter(F.col("outcome") == "masked")
    return masked.sample(withReplacement=False, fraction=fraction, seed=seed).select(
        "partition", "offset", F.col("message").alias("original"), F.col("masked")
    )


def distinct_authors(messages: DataFrame) -> DataFrame:
    """Per recipient: the number of distinct authors, as ``authors_estimate``.

    Pairs are made distinct before they are counted, so a busy recipient's
    authors are spread over all tasks.  Sketches are off by more than 5% for
    some recipients with few authors.
    """
    pairs = messages.select("recipient", "author").distinct()
    return pairs.groupBy("recipient").agg(F.count("*").cast("double").alias("authors_estimate"))


# Tokens are maximal runs of characters that are not Unicode white space.
_WHITE_SPACE = r"(?U)\s+"


def top_tokens(messages: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens of the texts with their counts.

    Counting is keyed by token and combined map-side, so only distinct
    tokens per task cross the shuffle; the top ``k`` is taken per partition
    and merged.
    """
    tokens = messages.select(F.explode(F.split("message", _WHITE_SPACE)).alias("token")).filter(F.col("token") != "")
    counts = tokens.groupBy("token").agg(F.count("*").alias("count_estimate"))
    return counts.orderBy(F.desc("count_estimate"), "token").limit(k)


def latest_per_recipient(kept: DataFrame, k: int = 20, bucket_us: int = 60_000_000) -> DataFrame:
    """Each recipient's ``k`` latest messages, ranked 1 = latest.

    Order: timestamp, then partition, then offset, all descending.  Before the
    ranking window, per-(recipient, minute) counts find the minute from which
    on each recipient has at least ``k`` messages; older rows cannot rank and
    are dropped, so even a recipient with a large share of all messages
    ranks only its last minutes in one task.
    """
    minute = F.floor(F.unix_micros("timestamp") / F.lit(bucket_us)).cast("bigint")
    msgs = stored(kept.withColumn("_m", minute), "inbox")
    per_minute = msgs.groupBy("recipient", "_m").agg(F.count("*").alias("_n"))
    newer = Window.partitionBy("recipient").orderBy(F.desc("_m")).rowsBetween(Window.unboundedPreceding, 0)
    cutoff = (
        per_minute.withColumn("_upto", F.sum("_n").over(newer))
        .withColumn("_prev", F.col("_upto") - F.col("_n"))
        .filter(F.col("_prev") < k)
        .groupBy("recipient")
        .agg(F.min("_m").alias("_from"))
    )
    recent = msgs.join(cutoff, "recipient").filter(F.col("_m") >= F.col("_from"))
    order = Window.partitionBy("recipient").orderBy(F.desc("timestamp"), F.desc("partition"), F.desc("offset"))
    ranked = recent.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(
        "recipient", F.col("rank").cast("int"), "partition", "offset", "author", "message", "timestamp"
    )


def pair_sessions(kept: DataFrame, gap_us: int = 30 * 60 * 1_000_000, bucket_us: int = 3_600_000_000) -> DataFrame:
    """Sessions per (author, recipient): a gap longer than ``gap_us`` starts a new one.

    Two running maxima over hour buckets replace a per-pair window: the
    previous message time gives the gap, and the latest session start at or
    before a message names its session.
    """
    keys = ["author", "recipient"]
    msgs = stored(kept.select(*keys, "timestamp", "partition", "offset"), "sessions").withColumn("_t", F.unix_micros("timestamp"))
    tie = ["partition", "offset"]
    with_prev = prefix_max(msgs, keys, "_t", F.col("_t"), "_prev_t", tiebreak=tie, width=bucket_us)
    starts = with_prev.withColumn(
        "_start", F.col("_prev_t").isNull() | ((F.col("_t") - F.col("_prev_t")) > F.lit(gap_us))
    )
    labelled = prefix_max(
        starts, keys, "_t", F.when(F.col("_start"), F.col("_t")), "_session", inclusive=True, tiebreak=tie,
        width=bucket_us,
    )
    return labelled.groupBy(*keys, "_session").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count("*").alias("messages"),
    ).select(*keys, "session_start", "session_end", "messages")


# --- words ---------------------------------------------------------------


def order_sensitive(messages: DataFrame, words: DataFrame) -> DataFrame:
    """Messages whose masked text changes when the dictionary is applied in reverse."""
    forward = mask_words(messages.select("partition", "offset", "message"), words, out="forward")
    both = mask_words(forward, words, out="reverse", reverse=True)
    return both.filter(~F.col("forward").eqNullSafe(F.col("reverse"))).select("partition", "offset", "forward", "reverse")


def word_overlaps(words: DataFrame) -> DataFrame:
    """Ordered pairs of distinct dictionary words where ``inner`` occurs inside ``outer``.

    The dictionary is searched for its own words, as any other text is;
    ``inner_first`` compares the words' first positions in masking order (their
    smallest entry).
    """
    firsts = dictionary_entries(words).groupBy("word").agg(F.min("entry").alias("_first"))
    found = find_distinct_words(firsts, words, "word", "_inside")
    pairs = found.select(F.col("word").alias("outer"), F.col("_first").alias("_outer_first"), F.explode("_inside").alias("inner"))
    inner = firsts.select(F.col("word").alias("inner"), F.col("_first").alias("_inner_first"))
    return pairs.filter("inner <> outer").join(inner, "inner").select(
        "inner", "outer", (F.col("_inner_first") < F.col("_outer_first")).alias("inner_first")
    )


def document_word_hits(docs: DataFrame, words: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Texts containing at least one dictionary word: the distinct words found, sorted."""
    found = find_distinct_words(docs.filter(F.col(text).isNotNull()).select(key, text), words, text)
    found = found.filter(F.size("words") > 0)
    return found.select(key, "words", F.size("words").cast("int").alias("n_words"))


def candidate_word_impact(kept: DataFrame, words: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per candidate word not banned yet: delivered messages it would change, their authors, and how many hold it inside a longer word.

    ``kept`` are the delivered messages with their original texts.
    """
    proposed = candidates.select("word").where("word <> ''").distinct().join(words, "word", "left_anti")
    changed = candidate_impact(kept.select("author", "message"), words, proposed)
    # Authors are counted after grouping by them, so a common word is spread over all tasks.
    by_author = changed.groupBy(F.col("candidate").alias("word"), "author").agg(F.count("*").alias("changed"), F.count_if("cuts").alias("cuts"))
    counts = by_author.groupBy("word").agg(F.sum("changed").alias("changed"), F.count("*").alias("authors"), F.sum("cuts").alias("cuts"))
    filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("changed", "authors", "cuts")]
    return proposed.join(counts, "word", "left").select("word", *filled)


# --- block lists ---------------------------------------------------------


def top_blocked_authors(blocks: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` tokens on the most current lists; ties by token in binary order."""
    counts = block_pairs(blocks).groupBy("author").agg(F.count("*").alias("blockers"))
    top = counts.orderBy(F.desc("blockers"), "author").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("blockers"), "author"))
    return top.select(rank.cast("int").alias("rank"), "author", "blockers")


def mutual_blocks(blocks: DataFrame) -> DataFrame:
    """Unordered pairs of different users who block each other, user_a < user_b."""
    pairs = block_pairs(blocks)
    forward = pairs.filter(F.col("recipient") < F.col("author")).select(
        F.col("recipient").alias("user_a"), F.col("author").alias("user_b")
    )
    backward = pairs.filter(F.col("author") < F.col("recipient")).select(
        F.col("author").alias("user_a"), F.col("recipient").alias("user_b")
    )
    return forward.join(backward, ["user_a", "user_b"], "left_semi")


def self_blocks(blocks: DataFrame) -> DataFrame:
    """Recipients whose current list holds their own name."""
    tokens = expand_block_lists(blocks)
    return tokens.filter(F.col("author") == F.col("recipient")).select("recipient").distinct()


def block_list_stats(blocks: DataFrame) -> DataFrame:
    """Per current list: tokens, distinct tokens, empty tokens and space-padded tokens."""
    t = split_block_list("blocked")
    padded = F.filter(t, lambda x: x.startswith(" ") | x.endswith(" "))
    return blocks.select(
        "recipient",
        F.size(t).cast("int").alias("tokens"),
        F.size(F.array_distinct(t)).cast("int").alias("distinct_tokens"),
        F.size(F.filter(t, lambda x: x == "")).cast("int").alias("empty_tokens"),
        F.size(padded).cast("int").alias("padded_tokens"),
    )


def dead_block_entries(blocks: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct (recipient, author) list entries naming no author of any message."""
    authors = messages.select("author").distinct()
    return block_pairs(blocks).join(authors, "author", "left_anti").select("recipient", "author")


def block_pair_traffic(blocks: DataFrame, messages: DataFrame) -> DataFrame:
    """Per current (recipient, author) block: messages it suppresses and the latest one's time."""
    pairs = block_pairs(blocks)
    traffic = (
        messages.join(pairs, ["recipient", "author"], "left_semi")
        .groupBy("recipient", "author")
        .agg(F.count("*").alias("messages"), F.max("timestamp").alias("last_at"))
    )
    return pairs.join(traffic, ["recipient", "author"], "left").select(
        "recipient", "author", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"), "last_at"
    )


def blocked_after_block(classified_asof: DataFrame) -> DataFrame:
    """Per (recipient, author): messages sent while the recipient's list in force blocked the author."""
    dropped = classified_asof.filter(F.col("blocked_asof"))
    return dropped.groupBy("recipient", "author").agg(
        F.count("*").alias("attempts"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")
    )


def rule_change_impact(classified_both: DataFrame) -> DataFrame:
    """Messages treated differently by the final snapshot and by the rules at their time."""
    snap = F.when(~F.col("blocked"), F.col("masked"))
    asof = F.when(~F.col("blocked_asof"), F.col("masked_asof"))
    return classified_both.select(
        "partition", "offset", snap.alias("snapshot_message"), asof.alias("asof_message")
    ).filter(~F.col("snapshot_message").eqNullSafe(F.col("asof_message")))


# --- record logs ---------------------------------------------------------


def quarantine_report(invalid: DataFrame) -> DataFrame:
    """Invalid records counted by partition and error."""
    return invalid.groupBy("partition", "error").agg(F.count("*").alias("records"))


def retry_duplicates(records: DataFrame) -> DataFrame:
    """Groups of records equal in partition, key bytes, value bytes and timestamp at several offsets."""
    distinct = distinct_records(records).filter(F.col("value").isNotNull())
    groups = distinct.groupBy("partition", "key", "value", "timestamp").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("copies")
    )
    return groups.filter(F.col("copies") >= 2).select("partition", "first_offset", "last_offset", "copies")


def late_records(records: DataFrame) -> DataFrame:
    """Records stamped earlier than some record appended before them in their partition."""
    distinct = distinct_records(records.select("partition", "offset", "timestamp"))
    width = bucket_width(records, "offset")
    with_max = prefix_max(distinct, ["partition"], "offset", F.col("timestamp"), "_m", width=width)
    lag = F.unix_micros("_m") - F.unix_micros("timestamp")
    return with_max.filter(F.col("timestamp") < F.col("_m")).select(
        "partition", "offset", "timestamp", lag.alias("lag_us")
    )


def partition_progress(*logs: DataFrame) -> DataFrame:
    """Per topic partition: distinct records, offset range and newest timestamp."""
    union = None
    for log in logs:
        part = distinct_records(log.select("topic", "partition", "offset", "timestamp"))
        union = part if union is None else union.unionByName(part)
    return union.groupBy("topic", "partition").agg(
        F.count("*").alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.max("timestamp").alias("max_timestamp"),
    )


def rule_history(log: DataFrame, key_name: str, live: DataFrame, distinct_values: bool = False) -> DataFrame:
    """Per rule key: updates, deletes, first and last time, live flag."""
    return log_history(log, key_name, live, distinct_values)


def daily_rule_activity(block_log: DataFrame, word_log: DataFrame) -> DataFrame:
    """Per log and UTC day: sets, deletes and distinct keys touched."""
    return daily_activity(block_log, "blocks").unionByName(daily_activity(word_log, "words"))


# --- service -------------------------------------------------------------


def unmasked_case_variants(delivered: DataFrame, words: DataFrame) -> DataFrame:
    """Per banned word and form in another letter case: how many delivered texts hold that form.

    Masking is case-sensitive, so these forms reach recipients; each is what to ban next.
    """
    found = find_case_variants(delivered.select("message"), words).select(F.explode("variants").alias("found"))
    return found.groupBy("found.word", "found.form").agg(F.count("*").alias("messages"))


def moderation_latency(kept: DataFrame, batches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour: written and pending messages, and the delay from timestamp to writing in seconds.

    ``batches`` has one row for each micro-batch and partition: ``end_offset``, the
    last offset it covers, and ``written_at``.  A message was written by the
    earliest batch that reached its offset.  Offsets are followed downwards, so
    that is a running minimum, cut into offset ranges of bounded size.
    """
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    messages = kept.select("partition", (-F.col("offset")).alias("down"), F.lit(1).alias("message"), "timestamp", F.lit(None).cast("bigint").alias("early"))
    reached = batches.select("partition", -F.col("end_offset"), F.lit(0), F.lit(None).cast("timestamp"), -micros("written_at"))
    both = stored(messages.union(reached), "latency")
    delay = (-F.col("early") - micros("timestamp")) / 1e6
    timed = prefix_max(both, ["partition"], "down", F.col("early"), "first_written", tiebreak=["message"]).where("message = 1")
    timed = timed.withColumn("early", F.col("first_written")).select(F.window("timestamp", "1 hour")["start"].alias("window_start"), delay.alias("delay"))
    quantiles = F.percentile_approx("delay", [0.5, 0.99], accuracy)
    hours = timed.groupBy("window_start").agg(F.count("delay").alias("written"), F.count_if(F.col("delay").isNull()).alias("pending"), quantiles.alias("q"), F.max("delay").alias("max_delay"))
    return hours.select("window_start", "written", "pending", F.col("q")[0].alias("p50_delay"), F.col("q")[1].alias("p99_delay"), "max_delay")

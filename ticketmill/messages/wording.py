"""Keyword extraction from customer messages and detection of canned agent replies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.text import reply_form, words
from ticketmill.functions.tickets import valid_csat_score, was_reopened
from ticketmill.operators.versions import top_per_group
from ticketmill.workspace import stage


def extract_keywords(standardized: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` keywords per issue type by TF-IDF: frequent in that type's messages and rare overall."""
    messages = standardized.select("issue_type", "initial_message").dropna()
    # Add an empty-string sentinel to every message so that the same pass also counts the messages.
    word = F.explode(F.array_union(words("initial_message"), F.lit([""]))).alias("word")
    occurrences = messages.select("issue_type", word)
    counts = stage(
        occurrences.groupBy("issue_type", "word").agg(F.count("*").alias("messages"))
    ).rows
    (num_messages,) = counts.where(F.col("word") == "").agg(F.sum("messages")).first()
    word_counts = counts.where(F.col("word") != "")
    idf = word_counts.groupBy("word").agg(
        F.log(F.lit(num_messages) / F.sum("messages")).alias("rarity")
    )
    scored = word_counts.join(idf, "word").withColumn(
        "score", F.col("messages") * F.col("rarity")
    )
    top_keywords = top_per_group(
        scored, ["issue_type"], [F.desc("score"), "word"], top_n
    )
    return top_keywords.select("issue_type", "rank_no", "word", "messages", "score")


def find_canned_replies(tickets: DataFrame, min_uses: int = 2) -> DataFrame:
    """Return recurring first replies, ignoring case, numbers and whitespace, with their mean CSAT and reopen rate."""
    # Replies are heavily duplicated, so aggregate first to normalize each distinct text only once.
    reply_stats = (
        tickets.dropna(subset=["agent_first_reply"])
        .groupBy("agent_first_reply")
        .agg(
            F.count("*").alias("uses"),
            F.count(valid_csat_score()).alias("rated"),
            F.sum(valid_csat_score()).alias("points"),
            F.count_if(was_reopened()).alias("reopened"),
        )
    )
    by_template = reply_stats.where(
        F.col("agent_first_reply").rlike(r"[^ \t\r\n]")
    ).groupBy(reply_form("agent_first_reply").alias("reply_form"))
    return by_template.agg(
        F.sum("uses").alias("uses"),
        F.sum("rated").alias("rated"),
        F.try_divide(F.sum("points"), F.sum("rated")).alias("mean_csat"),
        (F.sum("reopened") / F.sum("uses")).alias("reopen_rate"),
    ).where(F.col("uses") >= min_uses)

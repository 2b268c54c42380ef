"""Unsupervised extraction of recurring topics from customer messages.

A topic is a bigram that names something customers write about, such as `tax receipt`. It must be frequent, have high
lift, and occur in many different contexts. Context diversity separates topics from greetings and boilerplate, whose
bigrams are just as frequent but always have the same neighbouring words.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.operators.joins import join_lookup
from ticketmill.operators.windows import with_running_aggregates, sum_before
from ticketmill.sources.snapshots import SnapshotTable
from ticketmill.workspace import stage

# Tokens may contain hyphens and apostrophes. Sentence delimiters produce an empty token.
_TOKEN_PATTERN = r"(\p{L}[\p{L}\p{M}'-]*)|[.!?:;\n。]"


@dataclass(frozen=True)
class TopicModel:
    """A table of topics (`topic_words`), their counts (`uses`), and `topic_no`, starting at 0 for the most frequent."""

    table: DataFrame

    @classmethod
    def fit(
        cls,
        tickets: DataFrame,
        min_count: int = 5,
        min_lift: float = 20,
        max_context_share: float = 0.8,
    ) -> Self:
        """Extract all topics from the deduplicated `initial_message` values.

        Args:
            min_count: Minimum number of occurrences of a topic, regardless of corpus size.
            min_lift: Minimum ratio of the bigram's observed frequency to that expected if its words were independent.
            max_context_share: Maximum fraction of its occurrences with the same left context, or the same right context.
        """
        bigrams = _extract_bigrams(
            tickets.select("initial_message").distinct(),
            earlier=-2,
            previous=-1,
            after=2,
        )
        # Use two tokens of left context, since the nearest one may just be an article.
        left_context = F.when(F.col("previous") == "", "").otherwise(
            F.concat_ws(" ", "earlier", "previous")
        )
        contexts = bigrams.select(
            "first",
            "second",
            F.posexplode(F.array(left_context, "after")).alias("side", "words"),
        )
        context_counts = contexts.groupBy("first", "second", "side", "words").count()
        occurrences = F.sum(F.when(F.col("side") == 0, F.col("count"))).alias("uses")
        bigram_stats = stage(
            context_counts.groupBy("first", "second").agg(
                occurrences, F.max("count").alias("alike")
            )
        ).rows

        candidates = bigram_stats.where(
            (F.col("uses") >= min_count)
            & (F.col("alike") <= max_context_share * F.col("uses"))
        )
        for word_col in ("first", "second"):
            candidates = join_lookup(
                candidates,
                bigram_stats.groupBy(word_col).agg(
                    F.sum("uses").alias(f"as_{word_col}")
                ),
                [word_col],
            )
        (total,) = bigram_stats.agg(F.sum("uses")).first()
        lift = F.col("uses") / F.col("as_first") * total / F.col("as_second")
        topic_words = F.concat_ws(" ", "first", "second").alias("topic_words")
        topics = candidates.where(lift >= min_lift).select(
            topic_words, "uses", (-F.col("uses")).alias("rarity")
        )
        single_group = topics.withColumn("group", F.lit(0))
        ranked = with_running_aggregates(
            single_group,
            ["group"],
            ["rarity", "topic_words"],
            topic_no=sum_before(F.lit(1)),
        )
        return cls(
            stage(
                ranked.select(F.col("topic_no").cast("int"), "topic_words", "uses")
            ).rows
        )

    @classmethod
    def load(cls, table: SnapshotTable) -> Self:
        return cls(table.read())

    def save(self, table: SnapshotTable) -> None:
        table.replace(self.table)

    def assign(self, tickets: DataFrame) -> DataFrame:
        """Add `topic_no` and `topic_words` for the first topic in each message, or null if none matches."""
        digest = F.unhex(F.md5("initial_message")).alias("_digest")
        bigrams = _extract_bigrams(tickets, digest).withColumn(
            "topic_words", F.concat_ws(" ", "first", "second")
        )
        first_topic = F.min(F.struct("place", "topic_no", "topic_words")).alias(
            "_theme"
        )
        message_topics = (
            join_lookup(bigrams, self.table, ["topic_words"])
            .groupBy("_digest")
            .agg(first_topic)
        )
        joined = join_lookup(
            tickets.select("*", digest), message_topics, ["_digest"], "left"
        )
        return joined.select(*tickets.columns, "_theme.topic_no", "_theme.topic_words")


def _extract_bigrams(
    messages: DataFrame, *passthrough_cols: Column, **context_offsets: int
) -> DataFrame:
    """Return each within-sentence bigram with its position (`place`) and context tokens up to two positions from `first`.

    `passthrough_cols` are evaluated once per message. Shifted copies of the token array are zipped because that
    supports Spark codegen, whereas a lambda would be interpreted for every token.
    """
    tokens = F.regexp_extract_all(F.lower("initial_message"), F.lit(_TOKEN_PATTERN), 1)
    padding = F.lit(["", ""])
    padded = messages.select(
        *passthrough_cols, F.concat(padding, tokens, padding).alias("padded")
    )
    offsets = {"first": 0, "second": 1, **context_offsets}
    num_tokens = F.array_size("padded") - 4
    zipped = F.arrays_zip(
        *(
            F.slice("padded", 3 + offset, num_tokens).alias(name)
            for name, offset in offsets.items()
        )
    )
    exploded = padded.select(
        *padded.columns[:-1], F.posexplode(zipped).alias("place", "phrase")
    )
    return (
        exploded.select("*", "phrase.*")
        .drop("phrase")
        .where("first != '' AND second != ''")
    )

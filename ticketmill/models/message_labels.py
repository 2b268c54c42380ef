"""Naive Bayes models that classify a ticket from the words of its initial message, fitted in a single pass."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.text import words
from ticketmill.functions.tickets import sentiment_level
from ticketmill.models.base import LABEL_COLUMN, WEIGHT_COLUMN, TicketModel
from ticketmill.workspace import stage

# Rare words are not pruned. Hashing words into this many buckets bounds the model size.
NUM_TEXT_FEATURES = 1 << 20


class _MessageModel(TicketModel):
    @classmethod
    def inputs(cls) -> dict[str, Column]:
        terms = F.transform(
            words("initial_message"),
            lambda word: F.pmod(F.xxhash64(word), NUM_TEXT_FEATURES).cast("string"),
        )
        # Add an empty-string sentinel to every message so the vocabulary is non-empty even if all messages are blank.
        return {"in_words": F.coalesce(F.array_union(terms, F.lit([""])), F.array())}

    @classmethod
    def examples(cls, labelled: DataFrame) -> DataFrame:
        """Compress the tickets that have a message into a few weighted rows per label, preserving their counts.

        Naive Bayes needs only the ticket counts per label and per (label, term). The weights are powers of two, plus a
        remainder that makes them sum to the label's ticket count. Each term goes in rows whose weights sum to its count.
        """
        occurrences = labelled.select(
            LABEL_COLUMN, F.explode_outer("in_words").alias("term")
        )
        term_counts = stage(
            occurrences.groupBy(LABEL_COLUMN, "term").count()
        ).rows.dropna()
        label_counts = term_counts.where("term = ''").selectExpr(
            LABEL_COLUMN, "count AS tickets", "length(bin(count)) - 1 AS top"
        )
        term_bits = term_counts.join(
            F.broadcast(label_counts), LABEL_COLUMN
        ).withColumn("bit", F.explode(F.sequence(F.lit(0), "top")))
        top_bit_value = F.expr("shiftleft(1L, top)")
        is_remainder = F.col("bit") == F.col("top")
        remainder_weight = F.col("tickets") - top_bit_value + 1
        needs_remainder = F.col("count") >= top_bit_value
        residual_count = F.col("count") - F.when(
            needs_remainder, remainder_weight
        ).otherwise(0)
        includes_term = F.when(is_remainder, needs_remainder).otherwise(
            F.getbit(residual_count, "bit") == 1
        )
        weight = (
            F.when(is_remainder, remainder_weight)
            .otherwise(F.expr("shiftleft(1L, bit)"))
            .cast("double")
            .alias(WEIGHT_COLUMN)
        )
        terms = F.collect_list(F.when(includes_term, F.col("term"))).alias("in_words")
        return term_bits.groupBy(LABEL_COLUMN, "bit", weight).agg(terms).drop("bit")

    @classmethod
    def stages(cls) -> list:
        return [
            StringIndexer(inputCol=LABEL_COLUMN, outputCol="label_no"),
            CountVectorizer(
                inputCol="in_words",
                outputCol="features",
                vocabSize=NUM_TEXT_FEATURES + 1,
            ),
            NaiveBayes(labelCol="label_no", weightCol=WEIGHT_COLUMN),
        ]

    def outcome(self) -> Column:
        return F.get(
            F.lit(self.pipeline.stages[0].labels), F.col("prediction").cast("int")
        )


class IssueTypeModel(_MessageModel):
    """Predicts the issue type from the message, for routing new tickets."""

    actual = "issue_type"
    predicted = "predicted_type"
    prior = "Unknown"

    @classmethod
    def truth(cls) -> Column:
        return F.col("issue_type")


class MessageSentimentModel(_MessageModel):
    """Predicts message sentiment, from -2 to 2, for tickets with no recorded sentiment."""

    actual = "actual_score"
    predicted = "predicted_score"
    prior = 0

    @classmethod
    def truth(cls) -> Column:
        return sentiment_level()

    def outcome(self) -> Column:
        return super().outcome().cast("int")

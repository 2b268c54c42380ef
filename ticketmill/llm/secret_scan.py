"""Detect credentials in text using only built-in Spark functions.

Regex patterns match secrets with known formats. Every long token is also scored by two first-order character Markov
models, one for random strings and one for ordinary identifiers, and is reported if it is much more likely under the
first. The scan itself is a single projection, with no shuffle or Python UDF.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.llm.relations import let, lot, text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A match of `pattern` is a secret of this `kind` if its trailing `group` has at least `shortest` characters."""

    kind: str
    pattern: str
    group: int
    shortest: int


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Assignments to credential-like names, access key ids, and long hexadecimal strings.
SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT, 2, 12),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretPattern("hex", r"[0-9a-f]{16,}", 0, 16),
)

# Candidate tokens to score with the Markov models.
RANDOM_TOKEN_PATTERN = SecretPattern("random", r"[A-Za-z0-9+/_-]{16,}", 0, 16)

# The alphabet size of candidate tokens, and the number of ASCII codes.
_ALPHABET, _CODES = 66, 128

_SMOOTHING = 0.5


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (random vs. identifier, in nats) of transitions `a` to `b`, indexed by `128 * a + b`."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratios(self, tokens: Column) -> Column:
        """Return the log-likelihood ratio of each token in an array."""

        def score_tokens(ratio_table: Column) -> Column:
            def add_transition(acc: Column, transition: Column) -> Column:
                return acc + F.get(ratio_table, transition)

            return F.transform(
                tokens,
                lambda token: F.aggregate(
                    _transitions(token), F.lit(0.0), add_transition
                ),
            )

        return let(
            F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>"),
            score_tokens,
        )


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit the model by counting character transitions in `token`, labelled by the boolean `is_random`.

    Rows with a null and tokens with non-ASCII characters are ignored. A transition seen in neither class scores
    zero, so a model fitted without samples reports nothing.
    """
    valid_samples = samples.where(
        F.col("is_random").isNotNull() & F.col("token").rlike(r"\A\p{ASCII}+\z")
    )
    transitions = valid_samples.select(
        "is_random", F.explode(_transitions(F.col("token"))).alias("step")
    )
    counts = transitions.groupBy("step").agg(
        F.count_if("is_random").alias("random"),
        F.count_if(~F.col("is_random")).alias("ordinary"),
    )

    def log_probability(count_col: str) -> Column:
        state_total = F.sum(count_col).over(
            Window.partitionBy(F.floor(F.col("step") / _CODES))
        )
        return F.log(
            (F.col(count_col) + _SMOOTHING) / (state_total + _SMOOTHING * _ALPHABET)
        )

    ratios = dict(
        counts.select(
            "step", log_probability("random") - log_probability("ordinary")
        ).collect()
    )
    return SecretModel(
        tuple(round(ratios.get(transition, 0), 3) for transition in range(_CODES**2))
    )


def generate_labelled_tokens(
    docs: DataFrame, sample_size: int = 300, phrases_per_doc: int = 200
) -> DataFrame:
    """Generate synthetic training samples for `fit_secret_model` from a corpus without labelled secrets.

    Negative samples are corpus words joined to resemble identifiers, paths and numbers. Positive (random) samples
    are digests of those words, encoded in the alphabets commonly used for keys.

    Args:
        sample_size: Approximate number of documents to sample, which bounds the training set.
        phrases_per_doc: Maximum number of three-word phrases per document, spaced evenly over its text.
    """
    sampled = (
        docs.where(lot() * docs.count() < sample_size)
        .select(text_or_empty().alias("text"))
        .distinct()
    )
    words = F.regexp_extract_all(
        "text", F.lit(r"(?<![A-Za-z0-9+/])[A-Za-z][a-z]*(?![A-Za-z0-9+/])"), 0
    )

    def sample_trigrams(doc_words: Column) -> Column:
        stride = F.greatest(F.ceil(F.size(doc_words) / phrases_per_doc), F.lit(3)).cast(
            "int"
        )
        return F.transform(
            F.sequence(F.lit(1), F.size(doc_words), stride),
            lambda start: F.slice(doc_words, start, 3),
        )

    phrases = sampled.where(F.size(words) > 0).select(
        F.posexplode(let(words, sample_trigrams)).alias("place", "words")
    )
    phrase = F.lower(F.array_join("words", " "))
    checksum = F.crc32(F.array_join("words", " ")).cast("string")
    ordinary_tokens = F.array(
        F.array_join("words", ""),
        F.translate(F.initcap(phrase), " ", ""),
        F.upper(F.array_join("words", "_")),
        F.translate(phrase, " ", "_"),
        F.concat(F.translate(phrase, " ", "-"), F.lit("-"), checksum),
        F.concat(
            F.translate(phrase, " ", "/"),
            F.right(checksum, F.lit(2)),
            F.lit("/"),
            F.col("words")[0],
        ),
    )
    digest = F.sha2(F.concat(phrase, F.col("place").cast("string")), 256)
    hexadecimal = F.left(digest, F.lit(24))
    base64 = F.left(F.base64(F.unhex(digest)), F.lit(40))
    alnum = F.translate(base64, "+/", "")
    random_tokens = F.array(
        hexadecimal,
        F.upper(hexadecimal),
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(alnum),
        F.lower(alnum),
    )
    classes = phrases.select(
        F.posexplode(F.array(ordinary_tokens, random_tokens)).alias("class", "tokens")
    )
    return classes.select(
        (F.col("class") == 1).alias("is_random"), F.explode("tokens").alias("token")
    )


def find_secrets(
    docs: DataFrame, model: SecretModel, min_log_ratio: float = 8.0
) -> DataFrame:
    """Add a `secrets` column with the spans found in each full text, sorted by `start` and then by pattern order.

    Each span has a `kind`, the `start` and exclusive `end` of the match in code points, the `value_start` of the
    secret itself, and that secret's `log_ratio` under the model. Matches of one kind are leftmost and non-overlapping;
    spans of different kinds may overlap. Null and empty texts have no spans. Rows are scanned independently, so
    duplicate rows and null ids have no effect, and empty input gives empty output.

    Args:
        min_log_ratio: Minimum log-likelihood ratio, in nats, for a token to be reported as `random`.
    """
    by_kind = [
        _match_spans(rule, order)
        for order, rule in enumerate([*SECRET_PATTERNS, RANDOM_TOKEN_PATTERN])
    ]

    def with_score(span: Column, log_ratio: Column) -> Column:
        return F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")),
            (span["end"] - F.length(span["value"])).alias("value_start"),
            log_ratio.alias("log_ratio"),
        )

    sorted_spans = F.sort_array(F.concat(*by_kind))
    scored = let(
        sorted_spans,
        lambda spans: F.zip_with(
            spans, model.log_likelihood_ratios(spans["value"]), with_score
        ),
    )
    return docs.withColumn(
        "secrets",
        F.filter(
            scored,
            lambda span: (span["kind"] != RANDOM_TOKEN_PATTERN.kind)
            | (span["log_ratio"] >= min_log_ratio),
        ),
    )


def _match_spans(rule: SecretPattern, order: int) -> Column:
    """Return the spans that match `rule`.

    Spark's regex functions do not return match offsets, so these are prefix sums of the match and gap lengths.
    """
    text = text_or_empty()
    pattern = F.lit(rule.pattern)

    def build_span(match: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(match)).alias("start"),
            F.lit(order).alias("order"),
            F.lit(rule.kind).alias("kind"),
            end.alias("end"),
            (
                F.regexp_extract(match, rule.pattern, rule.group)
                if rule.group
                else match
            ).alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(F.size(matches) == 0, matches).otherwise(
            F.slice(F.split(text, pattern), 1, F.size(matches))
        )
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(matches, _prefix_sums(segment_lengths), build_span)

    spans = let(F.regexp_extract_all(text, pattern, 0), locate_matches)
    return F.filter(spans, lambda span: F.length(span["value"]) >= rule.shortest)


def _prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums with an O(n log n) Hillis-Steele scan.

    Appending to an accumulator array would copy it for every element.
    """

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            add_shifted,
        )

    return let(numbers, scan)


def _transitions(token: Column) -> Column:
    """Encode each pair of adjacent character codes in a non-empty ASCII token as `128 * a + b`."""

    def encode_bigrams(token_bytes: Column) -> Column:
        def code_at(pos: Column) -> Column:
            return F.ascii(F.substr(token_bytes, pos, F.lit(1)).cast("string"))

        bigram_starts = F.slice(
            F.sequence(F.lit(1), F.length(token_bytes)), 1, F.length(token_bytes) - 1
        )
        return F.transform(
            bigram_starts, lambda pos: code_at(pos) * _CODES + code_at(pos + 1)
        )

    # Indexing into binary takes constant time, whereas indexing into a string needs a linear scan.
    return let(token.cast("binary"), encode_bigrams)

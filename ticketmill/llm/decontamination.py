"""Detect benchmark contamination in a corpus, including paraphrased and partially quoted items.

Items and documents are split into passages and compared by cosine similarity in a latent semantic space. When a
document window is similar to an item passage, the surrounding span is verified against the whole item using their
longest common subsequence (LCS), the item's answer, and long n-gram matches. Case and punctuation are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketmill.llm.arrays import RaggedArray
from ticketmill.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    split_passages,
    fit_latent_space,
)
from ticketmill.llm.relations import (
    DOCUMENT_KEY,
    collect_in_blocks,
    document_key,
    text_or_empty,
)
from ticketmill.llm.tasks import Batches, ColumnValues, map_batches, slice_batches
from ticketmill.llm.text_features import words
from ticketmill.workspace import stage_result

_LEAK_SCHEMA = f"doc {DOCUMENT_KEY}, item_id long, cosine double, lcs_share double, has_answer boolean, quoted boolean"

# If an item has no answer, use this many of its trailing words instead, as in a cloze test.
_SUFFIX_WORDS = 3

# Number of windows, and of item passages, compared per matrix multiplication.
_TILE_SIZE = 1024


@dataclass(frozen=True)
class LeakConfig:
    """Thresholds and search settings for leak detection.

    Attributes:
        least_share: Minimum fraction of an item's words that a span must contain, in order, to count as a leak.
        least_share_with_answer: Replaces `least_share` when the span also contains the item's answer verbatim.
        quoted_words: A span also counts as a leak if it shares this many consecutive words with the item.
        least_words: Minimum number of matching words, since shorter matches can occur by chance in any text.
        least_cosine: Minimum cosine similarity to an item passage for a window to be checked.
        least_overlap: Minimum fraction of that passage the window must cover, by both vector projection and LCS.
        rank: Number of dimensions in the latent space.
        block_bytes: Text size in bytes of each block of items that is broadcast and searched for.
    """

    least_share: float = 0.7
    least_share_with_answer: float = 0.5
    quoted_words: int = 13
    least_words: int = 5
    least_cosine: float = 0.35
    least_overlap: float = 0.4
    rank: int = 96
    block_bytes: int = 2 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return one row per document and leaked item of `benchmark` (`item_id`, `text` and optionally `answer`).

    Texts are searched in full. Documents and items with null or empty text never match. Duplicate items count once,
    but distinct items with the same text are all reported. Each row of `docs` is reported separately, even if its
    id is null or duplicated. Other columns are not read. If either input is empty, the result is empty.

    Returns:
        `doc_id` and `item_id`, with metrics for the best matching span: its candidate window's `cosine`, the fraction
        of item words matched (`lcs_share`), and flags for the answer (`has_answer`) and a long n-gram match (`quoted`).
    """
    return (
        _compute_leaks(docs, benchmark, rules)
        .withColumn("doc", F.col("doc.id"))
        .withColumnRenamed("doc", "doc_id")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakConfig = LeakConfig()
) -> DataFrame:
    """Drop the rows flagged by `find_leaks`, preserving all columns."""
    keyed_docs = docs.select(F.struct("*").alias("row"), document_key().alias("doc"))
    return keyed_docs.join(
        _compute_leaks(docs, benchmark, rules).select("doc"), "doc", "left_anti"
    ).select("row.*")


def longest_common_subsequence(left: list[int], right: list[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm that packs each DP row into one integer (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for matches in filter(None, map(position_masks.get, right)):
        matches &= unmatched
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(left) - unmatched.bit_count()


class _BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, block: pa.Table, space: LatentSpace, rules: LeakConfig):
        self.rules = rules
        self.ids = block["item_id"].to_pylist()
        self.words = words(block["text"].combine_chunks())
        self.answers = words(block["answer"].combine_chunks())
        passages = split_passages(self.words)
        is_eligible = self.words.lengths[passages.rows] >= rules.least_words
        self.rows = passages.rows[is_eligible]
        self.starts = passages.starts[is_eligible]
        self.ends = passages.ends[is_eligible]
        self.terms = passages.terms[is_eligible]
        self.directions, self.lengths = _l2_normalize(
            space.project(passages)[is_eligible]
        )

    def leaks_in(
        self, texts: RaggedArray, space: LatentSpace
    ) -> dict[tuple[int, int], tuple[float, float, bool, bool]]:
        """Map each leak's (text row, item row) to the (LCS ratio, cosine, has_answer, quoted) of its best span."""
        leaks, seen_spans = {}, set()
        for row, start, end, passage_idx, cosine in self._candidates(texts, space):
            item_idx = self.rows[passage_idx]
            item_length = self.words.lengths[item_idx]
            padding = item_length // 4 + self.answers.lengths[item_idx]
            start = start - self.starts[passage_idx]
            end = end + item_length - self.ends[passage_idx]
            # All passages of a long item map to the same span, so check it only once.
            span_key = row, item_idx, start // max(padding // 2, 1)
            if span_key not in seen_spans:
                seen_spans.add(span_key)
                if evidence := self._evidence(
                    item_idx,
                    texts[row][max(start - padding, 0) : end + padding].tolist(),
                ):
                    leaks[row, item_idx] = max(
                        leaks.get((row, item_idx), ()),
                        (evidence[0], cosine, *evidence[1:]),
                    )
        return leaks

    def _candidates(
        self, texts: RaggedArray, space: LatentSpace
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (text row, start, end, passage index, cosine) for each window and similar item passage.

        A window covers two adjacent passages of a text, or a single passage if the text has only one.
        """
        passages = split_passages(texts)
        has_next = np.diff(passages.rows, append=-1) == 0
        first_idx = np.flatnonzero(has_next | (passages.starts == 0))
        last_idx = first_idx + has_next[first_idx]
        vectors = space.project(passages)
        windows, norms = _l2_normalize(
            vectors[first_idx] + vectors[last_idx] * has_next[first_idx, None]
        )
        for row_offset in range(0, len(windows), _TILE_SIZE):
            for col_offset in range(0, len(self.directions), _TILE_SIZE):
                cosines = (
                    windows[row_offset : row_offset + _TILE_SIZE]
                    @ self.directions[col_offset : col_offset + _TILE_SIZE].T
                )
                hits = np.flatnonzero(cosines >= self.rules.least_cosine)
                window_idx = row_offset + hits // cosines.shape[1]
                passage_idx = col_offset + hits % cosines.shape[1]
                cosine = cosines.ravel()[hits]
                keep = np.flatnonzero(
                    cosine * norms[window_idx]
                    >= self.rules.least_overlap * self.lengths[passage_idx]
                )
                window_terms = np.hstack(
                    [
                        passages.terms[first_idx[window_idx[keep]]],
                        passages.terms[last_idx[window_idx[keep]]],
                    ]
                )
                keep = keep[
                    self._share_held(passage_idx[keep], window_terms)
                    >= self.rules.least_overlap
                ]
                first = first_idx[window_idx[keep]]
                last = last_idx[window_idx[keep]]
                columns = (
                    passages.rows[first],
                    passages.starts[first],
                    passages.ends[last],
                    passage_idx[keep],
                    cosine[keep],
                )
                yield from zip(*(column.tolist() for column in columns))

    def _share_held(
        self, passage_idx: np.ndarray, window_terms: np.ndarray
    ) -> np.ndarray:
        """Compute a vectorized `longest_common_subsequence` per passage-window pair, divided by passage length."""
        terms = self.terms[passage_idx]
        lengths = (self.ends - self.starts)[passage_idx]
        is_equal = window_terms.T[:, :, None] == terms
        unmatched = full_mask = (1 << lengths) - 1
        for matches in (
            np.packbits(is_equal, bitorder="little")
            .view("<u2")
            .reshape(window_terms.T.shape)
        ):
            matches = matches & unmatched
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
        return 1 - np.bitwise_count(unmatched) / lengths

    def _evidence(
        self, item_idx: int, span: list[int]
    ) -> tuple[float, bool, bool] | None:
        rules = self.rules
        item_words = self.words[item_idx].tolist()
        lcs_length = longest_common_subsequence(item_words, span)
        lcs_ratio = lcs_length / len(item_words)
        if lcs_length < rules.quoted_words and lcs_ratio < min(
            rules.least_share, rules.least_share_with_answer
        ):
            return None
        answer = self.answers[item_idx].tolist() or item_words[-_SUFFIX_WORDS:]
        has_answer = tuple(answer) in _ngram_set(span, len(answer))
        quoted = not _ngram_set(span, rules.quoted_words).isdisjoint(
            _ngram_set(item_words, rules.quoted_words)
        )
        meets_threshold = lcs_ratio >= (
            rules.least_share_with_answer if has_answer else rules.least_share
        )
        return (
            (lcs_ratio, has_answer, quoted)
            if quoted or (meets_threshold and lcs_length >= rules.least_words)
            else None
        )


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakConfig
) -> DataFrame:
    spark = docs.sparkSession
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = (
        benchmark.where(text_or_empty() != "")
        .select("item_id", "text", answer.cast("string").alias("answer"))
        .distinct()
    )
    space_bc = spark.sparkContext.broadcast(fit_latent_space(docs, items, rules.rank))
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    item_bytes = F.octet_length(F.concat_ws("", "text", "answer")) + PASSAGE_WORDS
    result_paths = [
        stage_result(
            spark,
            partial(
                _search_block,
                texts,
                space_bc,
                _BenchmarkIndex(block, space_bc.value, rules),
            ),
        ).folder
        for block in collect_in_blocks(items, item_bytes, rules.block_bytes)
    ]
    return spark.read.schema(_LEAK_SCHEMA).parquet(*result_paths)


def _search_block(
    texts: DataFrame, space_bc: Broadcast, block: _BenchmarkIndex
) -> DataFrame:
    index_bc = texts.sparkSession.sparkContext.broadcast(block)

    def search_batches(batches: Batches) -> Iterator[ColumnValues]:
        for batch in slice_batches(batches, "text"):
            if leaks := index_bc.value.leaks_in(words(batch["text"]), space_bc.value):
                rows, item_rows = map(list, zip(*leaks))
                lcs_ratios, cosines, answer_flags, quoted_flags = map(
                    list, zip(*leaks.values())
                )
                item_ids = [index_bc.value.ids[row] for row in item_rows]
                yield batch["doc"].take(rows), item_ids, np.round(
                    cosines, 3
                ), lcs_ratios, answer_flags, quoted_flags

    return map_batches(texts, search_batches, _LEAK_SCHEMA)


def _l2_normalize(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, 1e-12)[:, None], norms


def _ngram_set(sequence: list[int], n: int) -> set[tuple[int, ...]]:
    return set(zip(*(sequence[shift:] for shift in range(n))))

"""Exact and near-duplicate line removal using a deletion-neighbourhood join (Bocek et al., 2007).

Two lines are within `k` edits only if deleting at most `k` symbols from each makes them equal. Each line emits its
deletion variants as hashed join keys, matches are verified by edit distance, and the earliest line is kept.

Two lossless steps shrink the join. Exact duplicates are removed first, so a very frequent line counts only once.
Variants are then generated only for lines that share an anchor (blocking key), as all pairs within the threshold do.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.llm.arrays import RaggedArray, mix64
from ticketmill.llm.edit_neighbourhoods import (
    anchors,
    deletion_variants,
    within_edit_distance,
)
from ticketmill.llm.relations import (
    document_key,
    let,
    text_or_empty,
    unpack_row,
    filter_repeated_keys,
)
from ticketmill.llm.tasks import (
    SLICE_BYTES,
    Batches,
    ColumnValues,
    map_batches,
    slice_batches,
)
from ticketmill.llm.text_features import to_code_points, hash_raw_words
from ticketmill.workspace import stage, stage_result

# Schema of the key that identifies and orders lines: the document key plus the line number.
_LINE_KEY = "struct<id: long, version: long, number: int>"


@dataclass(frozen=True)
class EditThreshold:
    """Edit distance threshold for treating two lines as duplicates.

    Attributes:
        edits: Maximum insertions, deletions and substitutions. A line of `n` symbols has `n ** edits` variants.
        unit: Unit of editing: a raw, whitespace-delimited `word`, or a `character`.
        shortest: Minimum symbols for a fuzzy match. Shorter lines need equal symbols, as one edit could change their meaning.
    """

    edits: int = 1
    unit: Literal["word", "character"] = "word"
    shortest: int = 6

    def __post_init__(self):
        if (
            self.unit not in ("word", "character")
            or not 0 <= self.edits < self.shortest
        ):
            raise ValueError(
                "the unit is 'word' or 'character', and the shortest line has more symbols than edits"
            )

    def symbols(self, lines: pa.Array) -> RaggedArray:
        if self.unit == "word":
            return hash_raw_words(lines)
        code_points = to_code_points(lines)
        return RaggedArray(
            mix64(code_points.values.astype(np.uint64)), code_points.bounds
        )


def deduplicate_lines(
    docs: DataFrame, bound: EditThreshold = EditThreshold()
) -> DataFrame:
    """Remove from `text` every line that is within `bound` of an earlier one, and add `lines_kept` and `lines_removed`.

    Lines are split on line feeds and ordered by `doc_id`, then by line number. The earlier line may be in the same
    document, and may itself be removed. Blank lines are always kept and are not counted. Lines are compared in
    full, regardless of length.

    Every input row is returned. Null and empty texts pass through unchanged, as do rows with a null `doc_id`, which
    are excluded from matching. Rows with the same id and text count as one document and get the same result;
    different texts with the same id are ordered by hash. Empty input produces empty output.
    """
    keyed_docs = (
        docs.where("doc_id IS NOT NULL")
        .select(document_key().alias("doc"), "text")
        .select("doc.*", "text")
    )
    lines_to_keep = stage_result(
        docs.sparkSession, lambda: _find_lines_to_keep(keyed_docs, bound)
    ).rows

    def rebuild_text(lines: Column) -> Column:
        all_indices = F.sequence(F.lit(0), F.size(lines) - 1)

        def build_result(blank_indices: Column) -> Column:
            merged_indices = F.sort_array(
                F.concat(blank_indices, F.coalesce("numbers", F.array()))
            )
            kept_indices = F.when(F.col("id").isNull(), all_indices).otherwise(
                merged_indices
            )
            return F.struct(
                F.array_join(
                    F.transform(kept_indices, lambda index: lines[index]), "\n"
                ).alias("text"),
                (F.size(kept_indices) - F.size(blank_indices)).alias("kept"),
                (F.size(lines) - F.size(kept_indices)).alias("removed"),
            )

        return F.transform(
            F.array(F.filter(all_indices, lambda index: ~_has_content(lines[index]))),
            build_result,
        )

    rows = docs.select(F.struct("*").alias("row"), document_key().alias("doc")).select(
        "row", "doc.*"
    )
    all_lines = F.split(F.coalesce(F.col("row.text").cast("string"), F.lit("")), "\n")
    rows = rows.join(lines_to_keep, ["id", "version"], "left").select(
        "row", F.inline(let(all_lines, rebuild_text))
    )
    text = F.when(F.col("row.text").isNotNull(), F.col("text"))
    return unpack_row(
        rows,
        {"text": text, "lines_kept": F.col("kept"), "lines_removed": F.col("removed")},
    )


def _find_lines_to_keep(docs: DataFrame, bound: EditThreshold) -> DataFrame:
    """Return, per document, the `numbers` of the lines with no earlier match."""
    distinct_lines = stage(_first_occurrences(docs, bound)).rows
    candidates = stage(_candidate_lines(docs, distinct_lines)).rows
    near_duplicates = _verified(_candidate_pairs(candidates, bound), candidates, bound)
    flagged = distinct_lines.select("line.*", F.lit(True).alias("stays")).union(
        near_duplicates.select("line.*", F.lit(False))
    )
    distinct_numbers, duplicate_numbers = (
        F.collect_set(F.when(F.col("stays") == flag, F.col("number")))
        for flag in (True, False)
    )
    return flagged.groupBy("id", "version").agg(
        F.array_except(distinct_numbers, duplicate_numbers).alias("numbers")
    )


def _first_occurrences(docs: DataFrame, bound: EditThreshold) -> DataFrame:
    """Return the earliest `line` for each distinct symbol sequence, with its `anchors`."""

    def fingerprint_lines(batches: Batches) -> Iterator[ColumnValues]:
        for batch in slice_batches(batches, "content"):
            symbols = bound.symbols(batch["content"])
            fingerprints = [
                *map(xxhash.xxh3_128_digest, symbols.to_binary().to_pylist())
            ]
            yield batch["line"], fingerprints, anchors(
                symbols, bound.edits, bound.shortest
            ).to_lists()

    lines = docs.select(
        "id",
        "version",
        F.posexplode(F.split(text_or_empty(), "\n")).alias("number", "content"),
    )
    lines = lines.where(_has_content(F.col("content"))).select(_line_key(), "content")
    fingerprinted = map_batches(
        lines,
        fingerprint_lines,
        f"line {_LINE_KEY}, fingerprint binary, anchors array<long>",
    )
    distinct_lines = fingerprinted.groupBy("fingerprint").agg(
        F.min("line").alias("line"), F.first("anchors").alias("anchors")
    )
    return distinct_lines.drop("fingerprint")


def _candidate_lines(docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the `content` of each `line` that shares an anchor with another, deduplicating repeated input rows."""
    anchor_matches = filter_repeated_keys(
        distinct_lines.select("line", F.explode("anchors").alias("anchor")), "anchor"
    )
    candidate_numbers = (
        anchor_matches.select("line.*")
        .groupBy("id", "version")
        .agg(F.collect_set("number").alias("numbers"))
    )
    selected_lines = let(
        F.split(text_or_empty(), "\n"),
        lambda lines: F.transform(
            "numbers", lambda n: F.struct(n.alias("number"), lines[n].alias("content"))
        ),
    )
    lines = docs.join(candidate_numbers, ["id", "version"]).select(
        "id", "version", F.inline(selected_lines)
    )
    return lines.distinct().select(_line_key(), "content")


def _candidate_pairs(candidates: DataFrame, bound: EditThreshold) -> DataFrame:
    """Pair each `line` with the earliest `partner` per variant key, avoiding a quadratic number of pairs per key.

    When two lines have a gap at the same position of a shared variant, one substitution covers both deletions. Each
    variant is therefore keyed by every subset of its gaps, and the distance is at most one line's gaps plus the other's
    gaps outside the subset. Lines with the same number of such gaps are interchangeable, so the earliest is enough.
    """

    def generate_variants(batches: Batches) -> Iterator[ColumnValues]:
        for batch in slice_batches(
            batches, "content", SLICE_BYTES if bound.edits < 2 else 1
        ):
            for rows, keys, gaps in deletion_variants(
                bound.symbols(batch["content"]), bound.edits
            ):
                gap_lists = RaggedArray.of_lengths(
                    gaps.ravel(), np.full(len(gaps), gaps.shape[1])
                ).to_lists()
                yield batch["line"].take(rows), keys.view(np.int64), gap_lists

    variants = stage(
        map_batches(
            candidates,
            generate_variants,
            f"line {_LINE_KEY}, variant long, gaps array<int>",
        )
    ).rows
    subsets_sql = "transform(sequence(0, shiftleft(1, size(gaps)) - 1), m -> filter(gaps, (gap, i) -> bit_get(m, i) = 1))"
    shared_variants = filter_repeated_keys(variants, "variant").withColumn(
        "subset", F.explode(F.expr(subsets_sql))
    )
    keyed_variants = stage(
        shared_variants.selectExpr(
            "line",
            "xxhash64(variant, subset) AS key",
            "size(gaps) AS gaps",
            "size(gaps) - size(subset) AS outside",
        )
    ).rows
    earliest_lines = keyed_variants.groupBy("key", "outside").agg(
        F.min("line").alias("partner")
    )
    pairs = keyed_variants.drop("outside").join(earliest_lines, "key")
    return (
        pairs.where(f"partner < line AND gaps + outside <= {bound.edits}")
        .select("line", "partner")
        .distinct()
    )


def _verified(
    pairs: DataFrame, candidates: DataFrame, bound: EditThreshold
) -> DataFrame:
    """Return each `line` whose exact edit distance to its `partner` is within `bound`."""

    def verify_pairs(batches: Batches) -> Iterator[ColumnValues]:
        for batch in slice_batches(batches, "content"):
            left, right = bound.symbols(batch["content"]), bound.symbols(batch["other"])
            yield (
                batch["line"].filter(
                    [
                        within_edit_distance(left[i], right[i], bound.edits)
                        for i in range(len(batch))
                    ]
                ),
            )

    pair_texts = pairs.join(candidates.toDF("partner", "other"), "partner").join(
        candidates, "line"
    )
    return map_batches(
        pair_texts.select("line", "content", "other"), verify_pairs, f"line {_LINE_KEY}"
    )


def _line_key() -> Column:
    return F.struct("id", "version", "number").alias("line")


def _has_content(line: Column) -> Column:
    return line.rlike(r"(?U)\S")

"""Language identification by rank-order profiles of character n-grams.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most
frequent n-grams of one to three characters, taken from lower-cased words padded with a space on
each side. Frequency ties are broken by length, shortest first, then alphabetically.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, length, sort_array, struct

from trailmart.llm.batches import (
    find_run_starts,
    map_texts,
    to_valid_utf8,
    iter_slices,
    expand_ranges,
    make_struct_array,
)
from trailmart.llm.documents import with_struct_fields, make_temp_column_name
from trailmart.plans.ranking import top_per_group

UNDETERMINED = "und"

Profiles = Mapping[str, Sequence[str]]

_NOTHING, _SPACE = 0, 1

# A sort key packs two fields of this width, with the row index in the slice in the nine bits above.
_FIELD_BITS = 27


def learn_profiles(
    labelled_docs: DataFrame, profile_size: int = 1000, max_languages: int = 1000
) -> dict[str, list[str]]:
    """Return the top n-grams per ``lang`` in rank order, counted over all its texts in full.

    Rows with a null language or no letters are ignored; duplicate rows are each counted. Profiles
    are broadcast, so more than ``max_languages`` languages raises ``ValueError``.
    """
    rows = labelled_docs.filter(col("lang").isNotNull())
    rows = rows.select(col("lang").cast("string"), to_valid_utf8("text").alias("text"))
    counts = rows.mapInArrow(_count_by_language, "lang string, gram string, n long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order_by = [desc("n"), length("gram"), col("gram")]
    ranked = top_per_group(totals, "lang", order_by, profile_size)
    sorted_ngrams = sort_array(collect_list(struct("place", "gram")))["gram"]
    profiles = (
        ranked.groupBy("lang")
        .agg(sorted_ngrams)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"the column lang has more than {max_languages} values")
    return dict(profiles)


def with_language(
    docs: DataFrame, profiles: Profiles, document_size: int = 300
) -> DataFrame:
    """Add ``lang_pred``, the language of the nearest profile, and a ``score`` from 0 to 1.

    The distance is the sum of rank differences between the text and the profile over the text's
    top ``document_size`` n-grams; a missing n-gram gets the maximum penalty. The score is
    ``1 - distance / max_distance``. Ties are broken by language name. Null texts and texts with no
    letters get ``und`` and 0, as do all texts if there are no profiles.
    """
    return with_struct_fields(
        docs, _build_prediction_column(docs.sparkSession, profiles, document_size)
    )


def keep_identified(
    docs: DataFrame, profiles: Profiles, min_score: float = 0.2
) -> DataFrame:
    """Keep documents with a positive language score of at least ``min_score``, adding no columns.

    If there are no profiles to score against, only texts with no letters are dropped.
    """
    if not profiles:
        return docs.filter(col("text").rlike(r"\p{L}"))
    score_col = make_temp_column_name()
    scored = docs.withColumn(
        score_col, _build_prediction_column(docs.sparkSession, profiles)["score"]
    )
    return scored.filter((col(score_col) > 0) & (col(score_col) >= min_score)).drop(
        score_col
    )


class _NgramCounts:
    """N-gram counts for a slice of texts, aggregated by group.

    Each n-gram is encoded as a three-digit number whose base is the size of the slice's alphabet,
    preserving character order. Entries are sorted by length, group and code.
    """

    def __init__(self, texts: pa.Array, groups: np.ndarray):
        lowered = pc.utf8_lower(texts).to_pylist()
        code_points = np.frombuffer(
            " ".join(["", *lowered, " "]).encode("utf-32-le"), np.uint32
        )
        letters = [
            p
            for p in np.flatnonzero(np.bincount(code_points)).tolist()
            if chr(p).isalpha()
        ]
        self._alphabet = np.array([0, ord(" "), *letters], np.uint32)
        base = self._base = len(self._alphabet)
        dtype = np.int32 if (int(groups.max()) + 1) * base**3 < 2**31 else np.int64
        digit_lookup = np.full(code_points.max() + 1, _SPACE, dtype)
        digit_lookup[letters] = np.arange(2, base)
        digits = digit_lookup.take(code_points)

        # Sort only the longest n-gram at each position and derive its prefix counts from that.
        first = digits[:-2]
        second = digits[1:-1]
        third = digits[2:]
        keys = np.repeat(groups.astype(dtype), [len(text) + 1 for text in lowered])
        keys = ((keys * base + first) * base + second) * base + third * (
            second != _SPACE
        )
        keys.sort()
        starts = find_run_starts(keys)
        keys, counts = keys[starts], np.diff(starts, append=len(keys))

        entries_by_length = []
        for place_value in (base**2, base, 1):
            prefixes = keys // place_value * place_value
            starts = find_run_starts(prefixes)
            group_ids, codes = np.divmod(prefixes[starts], base**3)
            is_valid = (codes // place_value % base != _NOTHING) & (
                codes > (_SPACE * base + _SPACE) * base
            )
            entries_by_length.append(
                (
                    group_ids[is_valid],
                    codes[is_valid],
                    np.add.reduceat(counts, starts)[is_valid],
                )
            )
        self.groups, self.codes, self.counts = map(
            np.concatenate, zip(*entries_by_length)
        )

    def strings(self) -> pa.Array:
        """Decode each entry's n-gram to a string."""
        digits = self.codes[:, None] // self._places() % self._base
        return pa.array(self._alphabet[digits].view("U3").ravel(), pa.string())

    def code(self, code_points: np.ndarray) -> np.ndarray:
        """Encode n-grams given as code point triples; -1 if a letter is not in the slice."""
        digits = np.searchsorted(self._alphabet, code_points).clip(max=self._base - 1)
        return np.where(
            (self._alphabet[digits] == code_points).all(axis=1),
            digits @ self._places(),
            -1,
        )

    def most_frequent(self, top_k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group, code and rank of the ``top_k`` most frequent n-grams per group."""
        field_mask = (1 << _FIELD_BITS) - 1
        inverted_counts = field_mask - np.minimum(self.counts, field_mask)
        entry_indices = np.arange(len(self.codes))
        sorted_keys = np.sort(
            (np.int64(self.groups) << _FIELD_BITS | inverted_counts) << _FIELD_BITS
            | entry_indices
        )
        starts = find_run_starts(sorted_keys >> 2 * _FIELD_BITS)
        sizes = np.minimum(np.diff(starts, append=len(sorted_keys)), top_k)
        top_indices = sorted_keys[expand_ranges(starts, sizes)] & field_mask
        return (
            self.groups[top_indices],
            self.codes[top_indices],
            expand_ranges(np.zeros_like(starts), sizes),
        )

    def _places(self) -> np.ndarray:
        return self._base ** np.arange(2, -1, -1)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_counts = []
        for row_slice in iter_slices(batch["text"], 1 << 20):
            languages = batch["lang"][row_slice].cast(pa.string()).dictionary_encode()
            ngrams = _NgramCounts(
                batch["text"][row_slice], languages.indices.to_numpy()
            )
            columns = [
                languages.dictionary.take(ngrams.groups),
                ngrams.strings(),
                ngrams.counts,
            ]
            slice_counts.append(pa.table(columns, ["lang", "gram", "n"]))
        grouped = pa.concat_tables(slice_counts).group_by(
            ["lang", "gram"], use_threads=False
        )
        yield from grouped.aggregate([("n", "sum")]).rename_columns(
            {"n_sum": "n"}
        ).to_batches()


def _build_prediction_column(
    spark: SparkSession, profiles: Profiles, document_size: int = 300
) -> Column:
    languages = sorted(profiles)
    sizes = np.array([len(profiles[lang]) for lang in languages], np.int64)
    ngrams = np.array([ngram for lang in languages for ngram in profiles[lang]], "U3")
    model = {
        "names": pa.array([*languages, UNDETERMINED]),
        "points": ngrams.view(np.uint32).reshape(-1, 3),
        "language": np.repeat(np.arange(len(languages)), sizes),
        "rank": expand_ranges(np.zeros_like(sizes), sizes),
        "penalty": int(sizes.max(initial=document_size)),
    }
    broadcast_model = spark.sparkContext.broadcast(model)
    return_type = "struct<lang_pred: string, score: double>"
    return map_texts(
        lambda: partial(_predict, broadcast_model.value, document_size),
        return_type,
        "text",
    )


def _predict(model: dict, document_size: int, texts: pa.Array) -> pa.Array:
    ngrams = _NgramCounts(texts, np.arange(len(texts)))
    text_indices, codes, ranks = ngrams.most_frequent(document_size)

    # Each n-gram that a text shares with a profile reduces the penalty for that language.
    profile_codes = ngrams.code(model["points"])
    text_codes = pa.array(codes).dictionary_encode()
    sort_order = np.argsort(profile_codes)
    sides = ("left", "right")
    starts, ends = (
        np.searchsorted(profile_codes[sort_order], text_codes.dictionary, s)[
            text_codes.indices
        ]
        for s in sides
    )
    text_entries = np.repeat(np.arange(len(codes)), ends - starts)
    profile_entries = sort_order[expand_ranges(starts, ends - starts)]
    penalty_reductions = model["penalty"] - np.abs(
        ranks[text_entries] - model["rank"][profile_entries]
    )
    n_labels = len(model["names"])
    flat_indices = (
        text_indices[text_entries] * n_labels + model["language"][profile_entries]
    )
    similarity = np.bincount(
        flat_indices, penalty_reductions, len(texts) * n_labels
    ).reshape(-1, n_labels)

    ngrams_per_text = np.bincount(text_indices, minlength=len(texts))
    label_indices = np.where(
        ngrams_per_text > 0, similarity.argmax(axis=1), n_labels - 1
    )
    score = similarity.max(axis=1) / (np.maximum(ngrams_per_text, 1) * model["penalty"])
    return make_struct_array(lang_pred=model["names"].take(label_indices), score=score)

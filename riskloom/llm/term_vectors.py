"""TF-IDF vectors over the terms associated with a label.

A term is a lowercased run of letters, digits and marks. A few insults determine whether a text is toxic,
whereas cosine similarity over all its words would find neighbours by topic and language. The vocabulary is
therefore selected by association with the label, a standard feature selection step for nearest-neighbour
text classifiers (Yang and Pedersen, 1997).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, arrow_udf, col, make_valid_utf8

from riskloom.functions.arrays import to_list_array, to_matrix
from riskloom.llm.batches import lengths_to_offsets
from riskloom.llm.block_max import SparseRows
from riskloom.llm.columns import null_to_empty


@dataclass(frozen=True)
class VocabularySettings:
    """Vocabulary selection thresholds. With both minimums at 0, all terms are selected, up to `max_terms`.

    Attributes:
        min_evidence: The minimum log-likelihood ratio (G-test) between a term and the label; 15 is p < 0.0001.
        min_lift: The minimum ratio of a term's probability in texts with label 1 to that in texts with label 0.
    """

    max_terms: int = 50_000
    min_evidence: float = 15.0
    min_lift: float = 8.0

    def choose(
        self, examples: DataFrame, class_counts: np.ndarray
    ) -> tuple[list[str], np.ndarray]:
        """Select a vocabulary from examples with `text`, `label` and `fold`, given their counts by fold and label.

        Returns the terms and a boolean mask. Row f of the mask marks the terms selected with fold f held out,
        and the last row marks those selected using all folds.
        """
        num_folds = len(class_counts)
        texts = examples.select(
            clean_text(), (2 * col("fold") + col("label")).alias("cell")
        )
        partial_counts = texts.mapInArrow(
            lambda batches: _count_document_frequencies(batches, 2 * num_folds),
            "term string, holders array<long>",
        )
        cell_sums = array(
            *(F.sum(col("holders")[cell]) for cell in range(2 * num_folds))
        )
        doc_freqs = partial_counts.groupBy("term").agg(cell_sums.alias("holders"))

        @arrow_udf("array<double>")
        def score_terms(batch: pa.Array) -> pa.Array:
            return to_list_array(
                self._evidence(to_matrix(batch).reshape(-1, num_folds, 2), class_counts)
            )

        # Mark the UDF as nondeterministic so that the filter on its result does not make Spark evaluate it twice.
        scored = doc_freqs.select(
            "term", score_terms.asNondeterministic()("holders").alias("evidence")
        )
        max_score = array_max("evidence")
        selected = (
            scored.filter(max_score >= self.min_evidence)
            .orderBy(max_score.desc(), "term")
            .take(self.max_terms)
        )
        mask = (
            np.array([row.evidence for row in selected]).reshape(-1, num_folds + 1)
            >= self.min_evidence
        )
        return [row.term for row in selected], mask.T

    def _evidence(self, doc_freqs: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
        """Return the G statistic for each term and held-out fold, or -1 where the lift is below `min_lift`."""
        doc_freqs = _leave_one_fold_out_counts(doc_freqs)
        class_counts = _leave_one_fold_out_counts(class_counts)
        g_statistic = 2 * (
            _log_likelihood(doc_freqs)
            + _log_likelihood(class_counts - doc_freqs)
            - _log_likelihood(class_counts)
        )
        meets_min_lift = (
            doc_freqs[..., 1] * class_counts[:, 0]
            >= self.min_lift * doc_freqs[..., 0] * class_counts[:, 1]
        )
        return np.where(meets_min_lift, np.maximum(g_statistic, 0), -1.0)


def clean_text() -> Column:
    """Return `text` as valid, non-null UTF-8, which the functions in this module require."""
    return make_valid_utf8(null_to_empty("text")).alias("text")


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Count the occurrences of each vocabulary term in each text."""
    text_indices, terms = _extract_terms(texts)
    term_indices = pc.index_in(terms, vocabulary)
    num_terms = max(len(vocabulary), 1)
    pairs = (
        text_indices.filter(term_indices.is_valid()).to_numpy() * num_terms
        + term_indices.drop_null().to_numpy()
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return SparseRows(
        lengths_to_offsets(np.bincount(pairs // num_terms, minlength=len(texts))),
        pairs % num_terms,
        counts,
    )


def compute_idf(docs: DataFrame, vocabulary: Sequence[str]) -> np.ndarray:
    """Compute each term's smoothed IDF, 1 + log((1 + rows) / (1 + rows with the term)), in one scan of `text`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra element after the last term stores the total row count.
        terms = pa.array(vocabulary, pa.string())
        doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            doc_freqs += np.append(
                np.bincount(
                    count_terms(batch["text"], terms).terms, minlength=len(terms)
                ),
                len(batch),
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = docs.select(clean_text()).mapInArrow(
        count_partition, "term long, holders long"
    )
    totals = partial_counts.groupBy("term").sum("holders").toArrow()
    doc_freqs = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(vocabulary) + 1
    )
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def compute_tfidf_vectors(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalized vectors with weights (1 + log count) * idf, dropping terms whose `idf` is 0."""
    mask = idf[counts.terms] > 0
    row_indices = counts.owners()[mask]
    terms = counts.terms[mask]
    weights = (1 + np.log(counts.weights[mask])) * idf[terms]
    norms = np.sqrt(np.bincount(row_indices, weights**2, counts.size))
    return SparseRows(
        lengths_to_offsets(np.bincount(row_indices, minlength=counts.size)),
        terms,
        weights / norms[row_indices],
    )


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Tokenize the texts into parallel arrays of text indices and terms. The terms may include empty strings."""
    term_lists = pc.ascii_split_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM\s]+", " ")
    )
    return pc.list_parent_indices(term_lists).cast(pa.int64()), term_lists.flatten()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], num_cells: int
) -> Iterator[pa.RecordBatch]:
    """For each batch, yield each term's document frequency per `cell` (combination of fold and label)."""
    for batch in batches:
        text_indices, terms = _extract_terms(batch["text"])
        encoded = terms.dictionary_encode()
        num_terms = len(encoded.dictionary)
        text_indices, term_indices = np.divmod(
            np.unique(text_indices.to_numpy() * num_terms + encoded.indices.to_numpy()),
            num_terms,
        )
        doc_freqs = np.bincount(
            term_indices * num_cells + batch["cell"].to_numpy()[text_indices],
            minlength=num_terms * num_cells,
        )
        result = pa.record_batch(
            {
                "term": encoded.dictionary,
                "holders": to_list_array(doc_freqs.reshape(num_terms, num_cells)),
            }
        )
        yield result.filter(pc.not_equal(encoded.dictionary, ""))


def _leave_one_fold_out_counts(counts: np.ndarray) -> np.ndarray:
    """Given counts by fold and label, return the totals excluding each fold, followed by the overall totals."""
    totals = counts.sum(axis=-2, keepdims=True)
    return np.concatenate([totals - counts, totals], axis=-2)


def _log_likelihood(counts: np.ndarray) -> np.ndarray:
    proportions = np.maximum(counts, 1) / np.maximum(
        counts.sum(axis=-1, keepdims=True), 1
    )
    return (counts * np.log(proportions)).sum(axis=-1)

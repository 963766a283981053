"""Toxicity scoring with k-nearest neighbours over labelled examples, using TF-IDF cosine similarity."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, col, lit, pmod, size

from riskloom.errors import StorageError
from riskloom.functions.arrays import BroadcastArrays
from riskloom.functions.hashing import seeded_hash
from riskloom.functions.rates import sigmoid
from riskloom.llm.batches import (
    build_list_array,
    flatten_list_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
)
from riskloom.llm.block_max import BlockMaxIndex, Neighbors, SparseRows
from riskloom.llm.columns import pack_row, null_to_empty, unpack_row
from riskloom.llm.term_vectors import (
    VocabularySettings,
    clean_text,
    compute_idf,
    count_terms,
    compute_tfidf_vectors,
)
from riskloom.operators.calibration import smoothed_target
from riskloom.operators.frames import task_count
from riskloom.operators.joins import lookup
from riskloom.operators.labels import ClassCounts, count_classes, label_counts
from riskloom.operators.logistic import fit_logistic
from riskloom.operators.ordering import with_row_index
from riskloom.sources.folders import Location
from riskloom.sources.scratch import Workspace

FOLDS = 5

# Non-toxic weight added to every vote, so that a few low-similarity neighbours cannot dominate it.
VOTE_SMOOTHING = 1.0

_PREDICTION_SCHEMA = "vote double, evidence array<struct<doc_id: long, toxic: boolean, similarity: double>>, terms array<string>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for fitting a `ToxicityScorer`.

    Attributes:
        examples_per_label: Maximum number of distinct labelled texts per label, sampled by a seeded hash.
        max_postings: Maximum number of postings (example-term pairs) in the sample, which is truncated to fit.
            This bounds the size of the broadcast index, at 37 bytes per posting.
    """

    neighbors: int = 25
    examples_per_label: int = 25_000
    max_postings: int = 1_000_000
    terms: VocabularySettings = VocabularySettings()
    seed: int = 0


@dataclass(frozen=True)
class ToxicityScorer:
    """A fitted k-NN toxicity model: vocabulary, IDF weights, example index and Platt scaling parameters."""

    vocabulary: Sequence[str]
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbors: int
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> Self:
        """Fit on `docs` (doc_id, text) and `labels` (doc_id, toxic). Document frequencies cover all docs.

        Labels other than 0 and 1, and labels with no matching document, are ignored. Duplicate texts become one
        example, which keeps the smallest id and is toxic if at least half of the labels are. Calibration uses
        out-of-fold votes: an example's fold is excluded from both neighbour search and term selection.
        If there are no examples, every text scores 0.5.
        """
        docs = limit_arrow_batch_size(docs).select(
            col("doc_id").cast("long").alias("doc_id"), "text"
        )
        with Workspace(docs.sparkSession) as workspace:
            labelled = workspace.store(
                _deduplicate_labelled_texts(docs, labels, settings.seed, workspace)
            )
            sample = workspace.store(
                _sample_examples(docs, labelled, settings, workspace)
            )
            fold_sizes = np.zeros((FOLDS, 2), np.int64)
            for fold, *counts in sample.groupBy("fold").agg(*label_counts()).collect():
                fold_sizes[fold] = counts
            vocabulary, term_mask = settings.terms.choose(sample, fold_sizes)
            weights = compute_idf(docs, vocabulary) * term_mask
            term_counts = _within(
                workspace.store(_add_term_counts(sample, vocabulary)),
                settings.max_postings,
            )
            examples = _Examples.of(
                term_counts.toArrow().sort_by(
                    [("doc_id", "ascending"), ("hash", "ascending")]
                )
            )
            votes = _compute_out_of_fold_votes(
                term_counts, examples, weights, settings.neighbors
            )
            calibration = _fit_platt_scaling(
                votes, examples.class_counts, count_classes(labelled)
            )
        index = BlockMaxIndex.build(
            compute_tfidf_vectors(examples.counts, weights[-1]), len(vocabulary)
        )
        return cls(
            vocabulary,
            weights[-1],
            index,
            examples.doc_ids,
            examples.toxic,
            settings.neighbors,
            *calibration,
        )

    def score(self, docs: DataFrame, evidence: int = 3) -> DataFrame:
        """Add `score`, the calibrated probability that the whole `text` is toxic, and columns that explain it.

        `vote` is the toxic fraction of the nearest examples, weighted by cosine similarity. `evidence` lists the
        top neighbours, with ties broken by smallest id, and `terms` lists the text's in-vocabulary words.
        A text with no such words, including a null or empty one, has no neighbours and a vote of 0. Identical
        texts get the same score, and empty input gives empty output. Each text must fit in one task. No shuffle.
        """
        spark = docs.sparkSession
        neighbors = self.neighbors
        broadcast_index = BroadcastArrays(spark, self.index)
        broadcast_model = spark.sparkContext.broadcast(
            (list(self.vocabulary), self.idf, self.doc_ids, self.toxic)
        )

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            words, idf, doc_ids, toxic = broadcast_model.value
            vocabulary = pa.array(words, pa.string())
            for texts in batches:
                vectors = compute_tfidf_vectors(count_terms(texts, vocabulary), idf)
                matches = broadcast_index.value.search(vectors, neighbors)
                fields = {
                    "vote": _compute_votes(matches, toxic),
                    "evidence": _evidence(matches, doc_ids, toxic, evidence),
                    "terms": build_list_array(
                        vocabulary.take(vectors.terms), vectors.offsets
                    ),
                }
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

        # Mark the UDF as nondeterministic so that a filter on the result does not make Spark evaluate it twice.
        predictions = pack_row(
            limit_arrow_batch_size(docs),
            verdict=predict_udf.asNondeterministic()(clean_text()),
        )
        columns = {name: col("verdict")[name] for name in ("vote", "evidence", "terms")}
        return unpack_row(
            predictions,
            score=sigmoid(self.slope * columns["vote"] + self.intercept),
            **columns,
        )

    def save(self, folder: Location) -> None:
        """Save the vocabulary and calibration as JSON and the example vectors as Parquet. Texts are not saved."""
        vectors = self.index.rows(len(self.doc_ids))
        examples = {
            "place": np.arange(vectors.size),
            "doc_id": self.doc_ids,
            "toxic": self.toxic,
            "terms": build_list_array(vectors.terms, vectors.offsets),
            "weights": build_list_array(vectors.weights, vectors.offsets),
        }
        metadata = {
            "examples": vectors.size,
            "voting": {
                "neighbors": self.neighbors,
                "slope": self.slope,
                "intercept": self.intercept,
            },
            "vocabulary": list(self.vocabulary),
            "idf": self.idf.tolist(),
        }

        def write(staging: Location) -> None:
            (staging / "examples").write_parquet(
                folder.spark.createDataFrame(pa.table(examples))
            )
            (staging / "scorer.json").write_json(metadata)

        folder.create(write)

    @classmethod
    def load(cls, folder: Location) -> Self:
        """Load a scorer from `folder` or its latest version, raising `StorageError` if any part is missing."""
        folder = folder.latest()
        metadata = (folder / "scorer.json").read_json()
        table = (folder / "examples").read_parquet().toArrow().sort_by("place")
        if len(table) != metadata["examples"]:
            raise StorageError(f"The examples in {folder.path} are incomplete")
        (terms, offsets), (weights, _) = (
            flatten_list_array(table[name].combine_chunks())
            for name in ("terms", "weights")
        )
        index = BlockMaxIndex.build(
            SparseRows(offsets, terms, weights), len(metadata["vocabulary"])
        )
        doc_ids = table["doc_id"].to_numpy()
        toxic = table["toxic"].to_numpy()
        return cls(
            metadata["vocabulary"],
            np.array(metadata["idf"]),
            index,
            doc_ids,
            toxic,
            **metadata["voting"],
        )


@dataclass(frozen=True)
class _Examples:
    """Labelled examples stored as sparse term counts."""

    doc_ids: np.ndarray
    toxic: np.ndarray
    folds: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    uses: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Self:
        (terms, offsets), (counts, _) = (
            flatten_list_array(table[name].combine_chunks())
            for name in ("terms", "uses")
        )
        doc_ids, labels, folds = (
            table[name].to_numpy() for name in ("doc_id", "label", "fold")
        )
        return cls(doc_ids, labels == 1, folds, offsets, terms, counts)

    @property
    def counts(self) -> SparseRows:
        return SparseRows(self.offsets, self.terms, self.uses)

    @property
    def class_counts(self) -> ClassCounts:
        return ClassCounts(*np.bincount(self.toxic, minlength=2).tolist())


def _add_text_hash(docs: DataFrame, seed: int) -> DataFrame:
    return docs.withColumn(
        "hash", seeded_hash(seed, "toxicity sample", null_to_empty("text"))
    )


def _deduplicate_labelled_texts(
    docs: DataFrame, labels: DataFrame, seed: int, workspace: Workspace
) -> DataFrame:
    """Return the `hash`, smallest `doc_id` and majority `label` of each distinct labelled text. No text is shuffled."""
    toxic = col("toxic").try_cast("double")
    labels_by_doc = labels.filter(toxic.isin(0, 1)).groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    net_votes = workspace.store(
        labels_by_doc.agg(F.sum(2 * toxic - 1).alias("balance"))
    )
    by_hash = lookup(
        _add_text_hash(docs, seed).drop("text"), net_votes, ["doc_id"], key_source=docs
    ).groupBy("hash")
    return by_hash.agg(
        F.min("doc_id").alias("doc_id"),
        (F.sum("balance") >= 0).cast("int").alias("label"),
    )


def _sample_examples(
    docs: DataFrame,
    labelled: DataFrame,
    settings: ToxicitySettings,
    workspace: Workspace,
) -> DataFrame:
    """Sample examples per label, adding `text`, `fold` and `place`, the row index by hash within the label."""
    ranked = with_row_index(labelled, ["label"], "hash", "place")
    sampled = workspace.store(ranked.filter(col("place") < settings.examples_per_label))
    texts = (
        _add_text_hash(docs, settings.seed)
        .join(broadcast(sampled), ["doc_id", "hash"])
        .distinct()
    )
    return texts.withColumn("fold", col("place") % FOLDS)


def _add_term_counts(sample: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    @arrow_udf("terms array<long>, uses array<long>")
    def count_terms_udf(texts: pa.Array) -> pa.Array:
        offsets, *columns = count_terms(texts, pa.array(vocabulary, pa.string()))
        return pa.StructArray.from_arrays(
            [build_list_array(values, offsets) for values in columns], ["terms", "uses"]
        )

    return sample.withColumn("counts", count_terms_udf(clean_text())).select(
        *sample.drop("text").columns, "counts.*"
    )


def _within(term_counts: DataFrame, max_postings: int) -> DataFrame:
    """Keep examples up to the last `place` at which the cumulative posting count is within `max_postings`."""
    sizes = (
        term_counts.groupBy("place")
        .agg(F.sum(size("terms")))
        .toArrow()
        .sort_by("place")
    )
    return term_counts.filter(
        col("place") < int((sizes[1].to_numpy().cumsum() <= max_postings).sum())
    )


def _compute_out_of_fold_votes(
    term_counts: DataFrame, examples: _Examples, weights: np.ndarray, neighbors: int
) -> DataFrame:
    """Return each example's `label` and its `vote` from the other folds, using its fold's row of `weights`."""
    broadcast_examples = BroadcastArrays(term_counts.sparkSession, examples)

    def score_held_out(table: pa.Table) -> pa.Table:
        held_out = _Examples.of(table)
        all_examples = broadcast_examples.value
        fold = held_out.folds[0]
        train_indices = np.flatnonzero(all_examples.folds != fold)
        index = BlockMaxIndex.build(
            compute_tfidf_vectors(
                all_examples.counts.take(train_indices), weights[fold]
            ),
            weights.shape[1],
        )
        matches = index.search(
            compute_tfidf_vectors(held_out.counts, weights[fold]), neighbors
        )
        return pa.table(
            {
                "label": table["label"],
                "vote": _compute_votes(matches, all_examples.toxic[train_indices]),
            }
        )

    # Partition explicitly: the rows are small but expensive to score, and Spark would coalesce them into one task.
    num_tasks = task_count(term_counts.sparkSession)
    bucket_id = pmod("hash", lit(math.ceil(num_tasks / FOLDS))) * FOLDS + col("fold")
    partitioned = term_counts.withColumn(
        "share", bucket_id.cast("int")
    ).repartitionById(num_tasks, "share")
    return partitioned.groupBy("share").applyInArrow(
        score_held_out, "label int, vote double"
    )


def _fit_platt_scaling(
    votes: DataFrame, sample_counts: ClassCounts, labelled_counts: ClassCounts
) -> list[float]:
    """Fit the slope and intercept (Platt, 1999). Weights restore the class balance that per-label sampling changes."""
    if not sample_counts.total:
        return [0.0, 0.0]
    training_rows = votes.select(
        array("vote").alias("features"),
        smoothed_target(*map(lit, sample_counts)).alias("goal"),
        lit(
            [
                total / max(sampled, 1)
                for total, sampled in zip(labelled_counts, sample_counts)
            ]
        )[col("label")].alias("weight"),
    )
    # Light regularization determines the slope when all votes are equal. Rounding removes summation-order noise.
    return [
        round(value, 8) for value in fit_logistic(training_rows, width=1, penalty=1e-6)
    ]


def _compute_votes(matches: Neighbors, toxic: np.ndarray) -> np.ndarray:
    toxic_scores = (
        matches.scores * toxic[matches.rows] if len(toxic) else matches.scores
    )
    return toxic_scores.sum(axis=1) / (matches.scores.sum(axis=1) + VOTE_SMOOTHING)


def _evidence(
    matches: Neighbors, doc_ids: np.ndarray, toxic: np.ndarray, top_k: int
) -> pa.Array:
    is_match = matches.scores[:, :top_k] > 0
    rows = matches.rows[:, :top_k][is_match]
    fields = {
        "doc_id": doc_ids[rows],
        "toxic": toxic[rows],
        "similarity": matches.scores[:, :top_k][is_match],
    }
    return build_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
        lengths_to_offsets(is_match.sum(axis=1)),
    )

"""Topic modeling of word counts with probabilistic latent semantic analysis (Hofmann, 1999).

Random initialization, the only option in MLlib's LDA, often merges two themes into one topic.
This model is initialized from the leading singular vectors of the file-by-word matrix, rotated for
sparsity (Rohe and Zeng, 2023), so a few expectation-maximization (EM) iterations are enough.

All words and occurrences are used, with each count weighted by its word's inverse document
frequency (IDF). The weights are cached in a ``WordMatrix``, so each pass shuffles only vectors.
"""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    exp,
    expr,
    greatest,
    lit,
    log,
    posexplode,
    sqrt,
)

from shardwise.jobs.counting.word_count import count_words
from shardwise.jobs.learning.passes import sum_over_batches
from shardwise.jobs.learning.word_matrix import Block, WordMatrix, WordSums
from shardwise.operators.aggregation import top_per_group
from shardwise.operators.joins import HotKeys
from shardwise.operators.sizing import limit_task_size
from shardwise.sources.tables import load_corpus
from shardwise.workspace import materialize

_TOPIC_MIXTURE_SCHEMA = "file_id bigint, topic_no int, share double, top_words string"
# Downweights rare words: a word that appears in this many files gets half its IDF weight.
_IDF_SHRINKAGE_FILES = 5
_OVERSAMPLING_VECTORS = 10
_POWER_ITERATIONS = 5
_ROTATION_ITERATIONS = 50
_WORD_SMOOTHING = 0.02
_MIXTURE_SMOOTHING = 0.1
_WORDS_PER_LABEL = 8

_ResponsibilityFactors = tuple[Block, np.ndarray, np.ndarray]


def fit_topic_model(lines: DataFrame, topics: int = 6, passes: int = 2) -> DataFrame:
    """Fit the model and return ``share`` and ``top_words`` for each file and ``topic_no``.

    Each file's shares sum to 1. Files with no words are omitted.
    """
    counts = _count_words_by_file(lines)
    if not (n_files := counts.select("file_id").distinct().count()):
        return lines.sparkSession.createDataFrame([], _TOPIC_MIXTURE_SCHEMA)

    with ExitStack() as resources:
        matrix = WordMatrix(counts, partial(_idf_weight, n_files), resources)
        files = _add_length_factors(matrix)
        masses = matrix.by_word(
            files, lambda block: block.to_words(block.read("damping")), 1
        )
        mass_stats = matrix.summarize(
            files, masses, _summarize_word_masses, "n bigint, mass double, logs double"
        )
        n_words, typical_mass = mass_stats.selectExpr(
            "sum(n)", "exp(sum(logs) / sum(mass))"
        ).first()
        initial_mixtures = _spectral_init(matrix, files, masses, typical_mass, topics)
        mixtures, labels = _run_em(
            matrix, initial_mixtures, n_words, topics, max(passes, 1)
        )

    shares = mixtures.select("file_id", posexplode(array(_vector_columns(topics))))
    labelled = shares.select("*", lit(labels)[shares.pos])
    return labelled.toDF("file_id", "topic_no", "share", "top_words")


def topic_model(spark: SparkSession, data_dir: str, topics: int = 6) -> DataFrame:
    """Fit an unsupervised topic model to the corpus and return each file's topic mixture."""
    return fit_topic_model(load_corpus(spark, data_dir), topics)


def _count_words_by_file(lines: DataFrame) -> DataFrame:
    """Materialize per-file word counts, sorted by file within each partition.

    Lines are much smaller than their word counts, so they are shuffled before counting. Files too
    large for a single task skip that repartition.
    """
    texts = lines.select("file_id", "line")
    hot_file_ids = [
        file_id for file_id in HotKeys(texts, "file_id").values if file_id is not None
    ]
    is_hot = col("file_id").isNull() | col("file_id").isin(hot_file_ids)
    subsets = texts.filter(~is_hot).repartition("file_id"), texts.filter(is_hot)
    regular_counts, hot_counts = (
        count_words(subset, by=["file_id"]) for subset in subsets
    )
    with limit_task_size(lines):
        return materialize(
            regular_counts.union(hot_counts).sortWithinPartitions("file_id")
        )


def _idf_weight(n_files: int, reach: Column) -> Column:
    return log((n_files + 1) / reach) * reach / (reach + _IDF_SHRINKAGE_FILES)


def _add_length_factors(matrix: WordMatrix) -> DataFrame:
    """Return the files with their ``length`` (sum of weights) and two normalization factors.

    ``damping`` makes a file's total weight saturate smoothly with its length, so one very large
    file cannot dominate the topics. ``scale`` is ``damping`` divided by the regularized square root
    of the damped length.
    """
    files = matrix.by_file(
        matrix.files,
        lambda block: block.to_files(np.ones((1, block.n_words))),
        ["length"],
    )
    typical_length = files.agg(exp(avg(log("length")))).first()[0]
    damping = 2 * typical_length / (col("length") + 2 * typical_length)
    scale = damping / sqrt(col("length") * damping + typical_length)
    return files.withColumns({"damping": damping, "scale": scale})


def _summarize_word_masses(words: pa.Array, masses: np.ndarray) -> pa.Table:
    weighted_logs = masses * np.log(masses)
    return pa.table(
        {"n": [len(words)], "mass": [masses.sum()], "logs": [weighted_logs.sum()]}
    )


def _spectral_init(
    matrix: WordMatrix,
    files: DataFrame,
    masses: WordSums,
    typical_mass: float,
    topics: int,
) -> DataFrame:
    """Initialize each file's topic mixture by subspace iteration on the words that files share."""
    n_dims = topics + _OVERSAMPLING_VECTORS

    def project_to_words(block: Block) -> np.ndarray:
        return block.to_words(
            block.read(*_vector_column_names(n_dims)) * block.read("scale")
        )

    def project_to_files(by_word: WordSums, block: Block) -> np.ndarray:
        scaled = block.over(1 / block.read("scale"), masses(block) + typical_mass)
        return scaled.to_files(by_word(block))

    random_columns = {
        name: expr(f"hash(file_id, '{name}') / {2**31}")
        for name in _vector_column_names(n_dims)
    }
    vectors = files.withColumns(random_columns)
    for _ in range(_POWER_ITERATIONS):
        by_word = matrix.by_word(vectors, project_to_words, n_dims)
        by_file = matrix.by_file(
            vectors, partial(project_to_files, by_word), _vector_column_names(n_dims)
        )
        eigenvectors, eigenvalues, _ = np.linalg.svd(
            _compute_moments(by_file, n_dims, power=1)
        )
        vectors = _project_vectors(
            by_file, eigenvectors / np.sqrt(eigenvalues + 1e-12 * eigenvalues[0])
        )

    # Quartimax rotation makes the vectors sparse, so each loads on a small, distinct set of files.
    moments = _compute_moments(vectors, topics, power=2).reshape((topics,) * 4)
    rotation = np.eye(topics)
    for _ in range(_ROTATION_ITERATIONS):
        u, _, vt = np.linalg.svd(
            np.einsum("abcd,bt,ct,dt->at", moments, rotation, rotation, rotation)
        )
        rotation = u @ vt
    rotated = materialize(
        _project_vectors(vectors, rotation).drop(
            "scale", *_vector_column_names(n_dims)[topics:]
        )
    )
    skews = rotated.agg(
        *(F.sum(column**3) for column in _vector_columns(topics))
    ).first()
    sign_corrected = (
        column * float(np.sign(skew))
        for column, skew in zip(_vector_columns(topics), skews)
    )
    squared_loadings = [greatest(column, lit(0.0)) ** 2 for column in sign_corrected]
    normalized = rotated.withColumns(_normalize_with_smoothing(squared_loadings, 1e-30))
    return normalized.withColumns(
        _normalize_with_smoothing(_vector_columns(topics), _MIXTURE_SMOOTHING / topics)
    )


def _run_em(
    matrix: WordMatrix, files: DataFrame, n_words: int, topics: int, passes: int
) -> tuple[DataFrame, list[str]]:
    """Run ``passes`` EM iterations and return the per-file topic mixtures and the topic labels."""
    names, e_step = _vector_column_names(topics), None
    topic_counts = files.withColumns(
        {name: col(name) * col("length") for name in names}
    )
    for iteration in range(passes):
        mixture_cols = [f"mix{iteration}_{name}" for name in names]
        files = files.withColumnsRenamed(dict(zip(names, mixture_cols))).drop("length")
        block_fn = (
            partial(_word_topic_counts, e_step)
            if e_step
            else partial(_initial_word_topic_counts, mixture_cols)
        )
        by_word = matrix.by_word(files, block_fn, topics)
        # A topic's total weight is the same whether it is summed over words or over files.
        weights = topic_counts.agg(
            *(F.sum(col("damping") * x) for x in _vector_columns(topics))
        ).first()
        totals = np.array(weights)[:, None] + n_words * _WORD_SMOOTHING
        e_step = partial(_compute_responsibilities, mixture_cols, by_word, totals)
        topic_counts = matrix.by_file(files, partial(_file_topic_counts, e_step), names)
        files = topic_counts.withColumns(
            _normalize_with_smoothing(_vector_columns(topics), _MIXTURE_SMOOTHING)
        )
    return files, _label_topics(matrix, files.drop(*names), by_word, totals)


def _word_likelihoods(by_word: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the smoothed P(word | topic) for a subset of the vocabulary."""
    return (by_word + _WORD_SMOOTHING) / totals


def _compute_responsibilities(
    mix: list[str], by_word: WordSums, totals: np.ndarray, block: Block
) -> _ResponsibilityFactors:
    """Return entry, file and word factors whose product is a topic's share of an entry's weight."""
    mixtures = block.read(*mix)
    likelihoods = _word_likelihoods(by_word(block), totals)
    return block.over(mixtures, likelihoods), mixtures, likelihoods


def _initial_word_topic_counts(mix: list[str], block: Block) -> np.ndarray:
    return block.to_words(block.read(*mix) * block.read("damping"))


def _word_topic_counts(
    divide: Callable[[Block], _ResponsibilityFactors], block: Block
) -> np.ndarray:
    entries, mixtures, likelihoods = divide(block)
    return entries.to_words(mixtures * block.read("damping")) * likelihoods


def _file_topic_counts(
    divide: Callable[[Block], _ResponsibilityFactors], block: Block
) -> np.ndarray:
    entries, mixtures, likelihoods = divide(block)
    return entries.to_files(likelihoods) * mixtures


def _select_label_candidates(
    totals: np.ndarray, words: pa.Array, by_word: np.ndarray
) -> pa.Table:
    """Return each topic's top label candidates from a subset of the vocabulary."""
    likelihoods = _word_likelihoods(by_word, totals)
    candidates = []
    for topic, scores in enumerate(likelihoods - likelihoods.mean(axis=0)):
        table = pa.table(
            {"word": words, "topic": np.full(len(words), topic), "lead": scores}
        )
        sort_keys = [("lead", "descending"), ("word", "ascending")]
        candidates.append(
            table.take(pc.select_k_unstable(table, _WORDS_PER_LABEL, sort_keys))
        )
    return pa.concat_tables(candidates)


def _label_topics(
    matrix: WordMatrix, files: DataFrame, word_sums: WordSums, totals: np.ndarray
) -> list[str]:
    """Return a label for each topic: its most distinctive words, joined by spaces."""
    topics = len(totals)
    schema = "word string, topic bigint, lead double"
    candidates = matrix.summarize(
        files, word_sums, partial(_select_label_candidates, totals), schema
    )
    top_words = top_per_group(
        candidates, ["topic"], [desc("lead"), "word"], _WORDS_PER_LABEL
    ).collect()
    ranked = sorted(top_words, key=lambda row: row.place)
    return [
        " ".join(row.word for row in ranked if row.topic == topic)
        for topic in range(topics)
    ]


def _compute_moments(vectors: DataFrame, n_dims: int, power: int) -> np.ndarray:
    """Return the columns' unnormalized second moments, or fourth moments if ``power`` is 2."""
    shape = (n_dims**power,) * 2
    return sum_over_batches(
        vectors.select(_vector_column_names(n_dims)),
        partial(_gram_matrix, power),
        shape,
    )


def _gram_matrix(power: int, batch: pa.RecordBatch) -> np.ndarray:
    rows = np.column_stack([column.to_numpy() for column in batch.columns])
    if power == 2:
        rows = (rows[:, :, None] * rows[:, None, :]).reshape(len(rows), -1)
    return rows.T @ rows


def _project_vectors(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Multiply the leading components of each file's vector by a small matrix."""
    dot_product_exprs = (
        " + ".join(
            f"{name} * {factor:.17e}D"
            for name, factor in zip(_vector_column_names(len(column)), column)
        )
        for column in matrix.T
    )
    return vectors.withColumns(
        dict(zip(_vector_column_names(matrix.shape[1]), map(expr, dot_product_exprs)))
    )


def _normalize_with_smoothing(
    weights: list[Column], smoothing: float
) -> dict[str, Column]:
    total = sum(weights) + smoothing * len(weights)
    return {
        name: (x + smoothing) / total
        for x, name in zip(weights, _vector_column_names(len(weights)))
    }


def _vector_column_names(n_dims: int) -> list[str]:
    return [f"x{i}" for i in range(n_dims)]


def _vector_columns(n_dims: int) -> list[Column]:
    return [col(name) for name in _vector_column_names(n_dims)]

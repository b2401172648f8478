"""Tests that validate models against single-machine reference implementations or held-out labels."""

import random
from collections import Counter, defaultdict
from contextlib import ExitStack

import numpy as np
import pytest
from pyspark.sql.functions import max_by

from shardwise import workspace
from shardwise.jobs.learning import word_matrix
from shardwise.jobs.learning.kmeans import kmeans_vectors
from shardwise.jobs.learning.logistic import fit_logistic, logistic_regression_vectors
from shardwise.jobs.learning.naive_bayes import classify_files
from shardwise.jobs.learning.topics import fit_topic_model, topic_model
from tests.support import assert_same_rows, run_duckdb_query, rows, session_conf


def load_valid_vectors(data_dir):
    records = [
        record
        for record in run_duckdb_query(
            data_dir, "SELECT * FROM vector_pairs ORDER BY vector_id"
        )
        if len(record[1] or ()) == 8 and np.isfinite(np.array(record[1], float)).all()
    ]
    ids, points, labels = zip(*records) if records else ((), (), ())
    return list(ids), np.array(points).reshape(-1, 8), np.array(labels, float)


def compute_squared_distances(points, centroids):
    return np.square(points[:, None] - centroids[None]).sum(axis=2)


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


@pytest.fixture
def themed_lines(spark):
    """Return lines for 90 files, each mixing words from topic ``file_id % 3`` with shared words."""
    rng = random.Random(2)

    def generate_line(topic):
        return " ".join(
            f"{rng.choice([topic, 'all'])}-{rng.randrange(40)}" for _ in range(60)
        )

    lines = [(file_id, generate_line(file_id % 3)) for file_id in range(90)]
    return spark.createDataFrame(lines, "file_id bigint, line string")


def test_kmeans_cost_is_no_worse_than_ten_lloyd_iterations(spark, data_dir):
    ids, points, _ = load_valid_vectors(data_dir)
    assignments = sorted(rows(kmeans_vectors(spark, data_dir)))
    assert [row[0] for row in assignments] == ids
    if not ids:
        return
    baseline = points[:8].copy()
    for _ in range(10):
        nearest = compute_squared_distances(points, baseline).argmin(axis=1)
        for cluster in set(nearest):
            baseline[cluster] = points[nearest == cluster].mean(axis=0)

    _, clusters, centroids, distances = map(np.array, zip(*assignments))
    assert (
        len(np.unique(np.column_stack([clusters, centroids]), axis=0))
        == len(set(clusters))
        <= 8
    )
    assert distances == pytest.approx(np.square(points - centroids).sum(axis=1))
    assert distances == pytest.approx(
        compute_squared_distances(points, np.unique(centroids, axis=0)).min(1)
    )
    assert distances.sum() <= compute_squared_distances(points, baseline).min(
        axis=1
    ).sum() * (1 + 1e-9)


def test_logistic_regression_matches_newtons_method(spark, data_dir):
    ids, points, labels = load_valid_vectors(data_dir)
    predictions = sorted(rows(logistic_regression_vectors(spark, data_dir)))
    assert [row[0] for row in predictions] == ids
    if not ids:
        return
    design = np.column_stack([np.ones(len(ids)), points])
    labeled = np.isin(labels, (0, 1))
    x = design[labeled]
    y = labels[labeled]
    ridge = np.diag([0] + [0.01] * 8)
    weights = np.zeros(9)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + ridge
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + ridge @ weights)
    expected = 1 / (1 + np.exp(-design @ weights))
    assert [row[1] for row in predictions] == pytest.approx(expected, abs=1e-6)


def test_fit_logistic_returns_none_for_single_class(spark):
    assert fit_logistic(spark.sql("SELECT array(1D) AS v, 1 AS label")) is None


def test_naive_bayes_recovers_held_out_labels(spark, themed_lines):
    labels = spark.range(45).selectExpr("id AS file_id", "string(id % 3) AS topic")
    predictions = rows(classify_files(themed_lines, labels).select("file_id", "topic"))
    assert dict(predictions) == {file_id: str(file_id % 3) for file_id in range(45, 90)}


def test_naive_bayes_breaks_ties_by_topic(spark):
    texts = [(1, "x x y"), (2, "y y x"), (3, "x y"), (4, "unseen")]
    lines = spark.createDataFrame(texts, "file_id bigint, line string")
    labels = spark.createDataFrame([(1, "b"), (2, "a")], "file_id bigint, topic string")
    assert dict(rows(classify_files(lines, labels).select("file_id", "topic"))) == {
        3: "a",
        4: "a",
    }


def test_topic_model_recovers_topics_without_labels(themed_lines):
    doc_topics = fit_topic_model(themed_lines, topics=3)
    top_words = rows(doc_topics.groupBy("file_id").agg(max_by("top_words", "share")))
    assert (
        sum(words.startswith(f"{file_id % 3}-") for file_id, words in top_words) >= 85
    )


def test_topic_model_handles_large_vocabulary(spark, themed_lines):
    rare_words = spark.range(70_000).selectExpr(
        "id % 90 AS file_id", "'rare-' || id AS line"
    )
    doc_topics = fit_topic_model(
        themed_lines.union(themed_lines).union(rare_words), topics=3
    )
    dominant_topics = rows(
        doc_topics.groupBy("file_id").agg(max_by("topic_no", "share"))
    )
    top_pairs = Counter(
        (file_id % 3, topic) for file_id, topic in dominant_topics
    ).most_common(3)
    assert len({topic for (_, topic), _ in top_pairs}) == 3
    assert sum(file_count for _, file_count in top_pairs) >= 85


def test_topic_distributions_reflect_rare_words_and_full_document_length(spark):
    lines = [(1, "a b"), (2, "a b"), (3, "c d"), (4, "c d"), (5, "a b " * 30_000)]
    doc_topics = fit_topic_model(
        spark.createDataFrame(lines, "file_id bigint, line string"), topics=2
    )
    shares = dict(
        rows(doc_topics.filter("top_words LIKE 'a b%'").select("file_id", "share"))
    )
    assert shares[1] > 0.7 and shares[3] < 0.3 and shares[5] > shares[1]


def test_topic_model_does_not_shuffle_counts_on_every_pass(
    spark, as_if_large, monkeypatch
):
    original_store = workspace._store
    shuffle_row_counts = []

    def measure_shuffle_and_store(df):
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        shuffle_row_counts.append(count_shuffled_rows(execution.executedPlan()))
        return original_store(df)

    monkeypatch.setattr(workspace, "_store", measure_shuffle_and_store)
    rng = random.Random(3)
    lines = [
        (file_id, " ".join(map(str, rng.sample(range(400), 200))))
        for file_id in range(200)
    ]
    with session_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        fit_topic_model(
            spark.createDataFrame(lines, "file_id bigint, line string"), topics=2
        )
    assert 0 < sum(shuffle_row_counts) < 200 * 200


@pytest.mark.parametrize("broadcast_words", [0, 25, 1000])
def test_word_matrix_product_matches_dense_reference(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(word_matrix, "_BROADCAST_WORDS", broadcast_words)
    monkeypatch.setattr(word_matrix, "_ENTRIES_PER_TILE", 100)
    dense = np.random.default_rng(4).poisson(9 / np.arange(1, 81), (30, 80))
    entries = [
        (int(file), str(word), int(dense[file, word]))
        for file, word in np.argwhere(dense)
    ]
    counts = spark.createDataFrame(entries, "file_id bigint, word string, cnt bigint")
    with ExitStack() as stack:
        matrix = word_matrix.WordMatrix(counts, lambda doc_freq: 1 / doc_freq, stack)
        sums = matrix.by_word(
            matrix.files, lambda block: block.to_words(block.read("file_id")), 1
        )
        product = matrix.by_file(
            matrix.files, lambda block: block.to_files(sums(block)), ["x"]
        )
    weights = dense / np.maximum(np.count_nonzero(dense, axis=0), 1)
    expected = weights @ weights.T @ np.arange(30)
    assert_same_rows(
        rows(product.select("file_id", "x")), list(enumerate(expected.tolist()))
    )


def test_topic_model_is_independent_of_matrix_tiling(
    themed_lines, losing_executors, monkeypatch
):
    untiled_result = rows(fit_topic_model(themed_lines, topics=3, passes=3))
    monkeypatch.setattr(word_matrix, "_BROADCAST_WORDS", 60)
    monkeypatch.setattr(word_matrix, "_ENTRIES_PER_TILE", 1000)
    assert_same_rows(
        rows(fit_topic_model(themed_lines, topics=3, passes=3)), untiled_result
    )


def test_topics_match_ground_truth_labels(spark, sample_dir):
    labels = dict(
        run_duckdb_query(sample_dir, "SELECT file_id, topic FROM corpus_files")
    )
    doc_topics = topic_model(spark, sample_dir)
    labels_per_topic = defaultdict(Counter)
    for file_id, topic in rows(
        doc_topics.groupBy("file_id").agg(max_by("topic_no", "share"))
    ):
        if labels.get(file_id):
            labels_per_topic[topic][labels[file_id]] += 1
    majority_count = sum(max(counts.values()) for counts in labels_per_topic.values())
    assert majority_count >= 0.8 * sum(
        counts.total() for counts in labels_per_topic.values()
    )


def test_every_file_with_words_has_complete_topic_distribution(spark, data_dir):
    shares = defaultdict(list)
    for file_id, _, share, _ in rows(topic_model(spark, data_dir)):
        shares[file_id].append(share)
    query = r"SELECT DISTINCT file_id FROM corpus_lines WHERE regexp_matches(line, '[^ \t\n\r\f]')"
    assert set(shares) == {file_id for (file_id,) in run_duckdb_query(data_dir, query)}
    assert all(
        len(dist) == 6 and sum(dist) == pytest.approx(1) for dist in shares.values()
    )

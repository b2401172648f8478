"""Tests that approximate results stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from shardwise.functions.text import split_words
from shardwise.jobs.corpus.sketches import (
    approx_distinct_words,
    approx_frequent_words,
    estimate_vocabulary_size,
    find_frequent_words,
    build_folder_sketches,
)
from shardwise.jobs.pairs.placement import approx_split_points, choose_split_points
from shardwise.jobs.pairs.statistics import approx_value_quantiles, estimate_percentiles
from tests.support import assert_same_rows, run_duckdb_query, rows


def count_words_by_folder(data_dir):
    counts_by_folder = defaultdict(Counter)
    sql = "SELECT folder, line FROM corpus_lines LEFT JOIN corpus_files USING (file_id)"
    for folder, line in run_duckdb_query(data_dir, sql):
        counts_by_folder[folder].update(split_words(line))
    return counts_by_folder


def assert_rank_within(sorted_values, value, quantile, error):
    left = bisect_left(sorted_values, value)
    right = bisect_right(sorted_values, value)
    assert left < right
    assert left <= len(sorted_values) * (quantile + error) and right >= len(
        sorted_values
    ) * (quantile - error)


def assert_frequent_words(estimates, exact):
    total = exact.total()
    assert {word for word, cnt in exact.items() if cnt * 1000 >= total} <= {
        r[0] for r in estimates
    }
    for word, estimate, n_words in estimates:
        assert n_words == total
        assert exact[word] * 2000 >= total >= abs(estimate - exact[word]) * 2000


def test_vocabulary_sizes_are_within_five_percent(spark, data_dir):
    counts_by_folder = count_words_by_folder(data_dir)
    exact = {("folder", folder): counts for folder, counts in counts_by_folder.items()}
    exact["all", None] = sum(counts_by_folder.values(), Counter())
    estimates = rows(approx_distinct_words(spark, data_dir))
    totals = [(*scope, counts.total()) for scope, counts in exact.items() if counts]
    assert_same_rows([row[:3] for row in estimates], totals)
    for scope, folder, _, estimate in estimates:
        n_distinct = len(exact[scope, folder])
        assert abs(estimate - n_distinct) <= max(2, 0.05 * n_distinct)


def test_merges_sketches_from_separate_runs(spark):
    first_df, second_df = (
        build_folder_sketches(spark.sql(f"SELECT 'f' AS folder, '{line}' AS line"))
        for line in ("a b", "b c")
    )
    estimates = rows(estimate_vocabulary_size(first_df.union(second_df)))
    assert_same_rows(estimates, [("folder", "f", 4, 3), ("all", None, 4, 3)])


def test_finds_all_frequent_words(spark, data_dir):
    exact = sum(count_words_by_folder(data_dir).values(), Counter())
    assert_frequent_words(rows(approx_frequent_words(spark, data_dir)), exact)


def test_finds_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    expr = "CASE WHEN id % 1000 = 0 THEN 'just' WHEN id % 2500 = 1 THEN 'rare' ELSE string(id) END"
    df = spark.range(400_000).selectExpr(f"{expr} AS line")
    assert_frequent_words(
        rows(find_frequent_words(df)), Counter(w for (w,) in rows(df))
    )


def test_percentiles_are_within_half_a_percent(spark, data_dir):
    sql = "SELECT input_path, list(v ORDER BY v) FROM text_pairs WHERE v IS NOT NULL GROUP BY ALL"
    values_by_path = dict(run_duckdb_query(data_dir, sql))
    estimates = rows(approx_value_quantiles(spark, data_dir))
    assert (
        len({row[:2] for row in estimates}) == len(estimates) == 6 * len(values_by_path)
    )
    for path, percentile, n, estimate in estimates:
        assert n == len(values_by_path[path])
        assert_rank_within(values_by_path[path], estimate, percentile / 100, 0.005)


def test_percentiles_preserve_bigint_precision_on_large_input(spark):
    values = range(2**62 + 1, 2**62 + 2_000_000, 2)
    df = spark.range(values.start, values.stop, values.step).selectExpr(
        "0 AS k", "id AS v"
    )
    for _, percentile, _, estimate in rows(estimate_percentiles(df, "k", "v")):
        assert_rank_within(values, estimate, percentile / 100, 0.005)


def test_split_points_are_within_one_percent(spark, data_dir):
    keys = sorted(
        key
        for (key,) in run_duckdb_query(
            data_dir, "SELECT k FROM text_pairs WHERE k IS NOT NULL"
        )
    )
    split_points = sorted(rows(approx_split_points(spark, data_dir)))
    assert [index for index, _ in split_points] == (list(range(1, 16)) if keys else [])
    for index, key in split_points:
        assert_rank_within(keys, key, index / 16, 0.01)


def test_split_points_stay_accurate_when_input_exceeds_sample_size(spark):
    for index, key in rows(choose_split_points(spark.range(3_000_000), "id", 16)):
        assert_rank_within(range(3_000_000), key, index / 16, 0.01)

"""Test that multi-step operators recover from executor loss between steps."""

import numpy as np
import pytest

from shardwise.llm.mixing import DEFAULT_MIX_CONFIG, plan_mix
from shardwise.llm.neighbours import build_graph
from shardwise.llm.repeats import remove_repeats
from shardwise.llm.simhash import group_near_duplicates
from shardwise.llm.tables import load_documents
from shardwise.workspace import materialize
from tests.llm.support import documents, replace_random_words, generate_text
from tests.llm.test_mixing import assert_follows_default_recipe
from tests.llm.test_neighbours import brute_force_knn, embeddings
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_simhash import reference_groups
from tests.support import assert_same_rows, rows

pytestmark = pytest.mark.usefixtures("losing_executors")

NEAR_DUPLICATES = [
    (n, replace_random_words(generate_text(400, n % 3), n % 4, n)) for n in range(24)
]


def test_near_duplicate_grouping_recovers_from_executor_loss(spark):
    result_df = materialize(group_near_duplicates(documents(spark, NEAR_DUPLICATES)))
    assert_same_rows(rows(result_df), reference_groups(NEAR_DUPLICATES))


def test_repeat_removal_recovers_from_executor_loss(spark):
    result_df = materialize(remove_repeats(documents(spark, NEAR_DUPLICATES)))
    assert_same_rows(rows(result_df), reference_remove_repeats(NEAR_DUPLICATES))


def test_mix_planning_recovers_from_executor_loss(spark, sample_dir):
    plan_df = materialize(
        plan_mix(load_documents(spark, sample_dir), DEFAULT_MIX_CONFIG)
    )
    assert_follows_default_recipe(plan_df.collect())


def test_neighbour_search_recovers_from_executor_loss(spark):
    vector_rows = list(
        enumerate(np.random.default_rng(0).normal(size=(60, 4)).tolist())
    )
    embeddings_df = embeddings(spark, vector_rows)
    result_df = materialize(build_graph(embeddings_df).search(embeddings_df))
    assert_same_rows(rows(result_df), brute_force_knn(vector_rows, vector_rows))

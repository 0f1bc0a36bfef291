"""Data skew tests where half the rows are identical, including the ID. No task may read all the duplicates, and results must survive executor loss."""

import pytest

from playlake.llm.language import drop_rejected, fit_language_model
from playlake.llm.sharding import assign_shards
from playlake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.event_log import SCALED_DOWN_CONF, logged_events, max_shuffle_rows_read

NUM_ROWS = 6_000


@pytest.mark.parametrize(
    ("operator", "expected_rows"),
    [
        (near_duplicate_groups, NUM_ROWS),
        (drop_near_duplicates, 101),
        (lambda docs: assign_shards(docs, 4), NUM_ROWS),
        (
            lambda docs: drop_rejected(docs, fit_language_model(docs), tolerance=0),
            NUM_ROWS,
        ),
    ],
    ids=["groups", "dedup", "shards", "languages"],
)
def test_operator_avoids_shuffle_skew_and_survives_executor_loss(
    spark, configure, operator, expected_rows
):
    configure(SCALED_DOWN_CONF)
    docs = spark.range(NUM_ROWS, numPartitions=24).selectExpr(
        "id % 2 * id AS doc_id", "'xx' AS lang"
    )
    with logged_events(spark) as events:
        result_df = operator(docs.selectExpr("*", "md5(string(doc_id % 200)) AS text"))
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert len(result_df.collect()) == expected_rows
    assert max_shuffle_rows_read(events) < NUM_ROWS / 3

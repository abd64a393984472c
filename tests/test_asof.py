"""Test the as-of join against a brute-force scan of every state for each event."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import assert_rows_equal
from tests.plans import record_checkpoints
from tillcast.operators.asof import asof_join


def brute_force_asof_match(event, states, strict, max_gap, forward):
    event_key, event_time, _ = event
    select_nearest, sign = (min, -1) if forward else (max, 1)
    candidates = [
        (state_time, level)
        for state_key, state_time, level in states
        if None not in (event_key, event_time, state_time) and event_key == state_key
        if strict <= sign * (event_time - state_time) <= max_gap
    ]
    return select_nearest(candidates, default=(None, None))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize(
    ("strict", "max_gap"), [(False, None), (True, None), (False, 3)]
)
def test_matches_nearest_state_with_ties_gaps_and_nulls(
    spark, strict, max_gap, forward
):
    rng, times = Random(0), [None, *range(60)]
    keys = ["hot"] * 12 + ["a", "b", None]
    events = [
        (rng.choice([*keys, "new"]), rng.choice(times), n % 7) for n in range(800)
    ]
    times_with_gap = [time for time in times if time not in range(15, 45)]
    states = [
        (rng.choice(keys), rng.choice(times_with_gap), rng.randrange(9))
        for _ in range(70)
    ]
    joined_df = asof_join(
        spark.createDataFrame(events, "key string, time int, tag int"),
        "time",
        spark.createDataFrame(states, "key string, since int, level int"),
        "since",
        ["key"],
        strict,
        max_gap and lit(max_gap),
        forward,
    )
    assert_rows_equal(
        joined_df,
        [
            (*e, *brute_force_asof_match(e, states, strict, max_gap or 99, forward))
            for e in events
        ],
    )


def test_events_with_same_key_and_time_are_distributed_across_partitions(
    spark, many_partitions, monkeypatch
):
    checkpointed_dfs = record_checkpoints(monkeypatch)
    events_df = spark.range(40_000).select(lit(1).alias("key"), lit(50).alias("time"))
    states_df = spark.range(100).select(
        lit(1).alias("key"), col("id").cast("int").alias("since")
    )
    joined_df = asof_join(events_df, "time", states_df, "since", ["key"], strict=True)
    assert_rows_equal(joined_df.groupBy("since").count(), [(49, 40_000)])
    assert (
        max(
            row["count"]
            for row in checkpointed_dfs[0].groupBy("_slice").count().collect()
        )
        < 10_000
    )


def test_rejects_conflicting_column_names(spark):
    with pytest.raises(ValueError, match="Both frames have id"):
        asof_join(spark.range(1), "id", spark.range(1), "id")

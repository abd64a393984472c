"""Proportional allocation: capped water-filling and integer Sainte-Laguë apportionment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    when,
)

from tillcast.operators.joins import join_stats
from tillcast.operators.ranking import running_total


def compute_water_filling_level(df: DataFrame, budget: float) -> float:
    """Return the level at which the allocations ``least(cap, level * weight)`` sum to ``budget``.

    Each iteration fixes the rows that have reached their cap and redistributes the remaining
    budget by weight. If the caps sum to less than the budget, the level saturates every cap.
    """
    level, prev_capped_count = 0.0, -1
    while True:
        is_capped = col("cap") <= col("weight") * level
        capped_count, capped_total, uncapped_weight = df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return level
        level = (budget - capped_total) / uncapped_weight
        prev_capped_count = capped_count


def allocate_sainte_lague(
    df: DataFrame, party_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``seats`` by apportioning each group's ``house`` seats by ``votes`` (Sainte-Laguë).

    A party with k seats has the quotient ``votes / (2k + 1)`` for its next seat. The highest
    quotients win, with ties broken by ascending ``party_column``. Votes must be positive. With n
    parties, a vote share s gets between ``floor(s * (house - n/2))`` and ``ceil(s * (house + n/2))``
    seats. Only quotients in that range are generated, so the cost is independent of house size.
    """
    totals = df.groupBy(*keys).agg(
        F.sum("votes").alias("_votes"), count("*").alias("_n")
    )
    vote_share = col("votes") / col("_votes")
    house_size = col("house")
    slack = col("_n") / 2
    min_seats = greatest(floor(vote_share * (house_size - slack)), lit(0))
    # Each party's first row represents all its guaranteed seats and ranks above contested seats.
    seat_number = col("_seat")
    is_guaranteed = col("_seat") == min_seats
    quotients = (
        join_stats(df, totals, keys)
        .withColumn(
            "_seat",
            explode(sequence(min_seats, ceil(vote_share * (house_size + slack)))),
        )
        .select(
            *df.columns,
            when(is_guaranteed, min_seats).otherwise(1).alias("_wanted"),
            when(is_guaranteed, float("inf"))
            .otherwise(col("votes") / (2 * seat_number - 1))
            .alias("_bid"),
        )
    )
    ranked = running_total(
        quotients, "_wanted", [desc("_bid"), asc_nulls_last(party_column)], keys
    )
    allocated_seats = when(col("preceding") < house_size, col("_wanted")).otherwise(0)
    return ranked.groupBy(*df.columns).agg(F.sum(allocated_seats).alias("seats"))

"""Sainte-Lague apportionment of any number of seats among any number of parties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from basketweave.operators.ordering import with_row_number
from basketweave.staging import join_staged_table, stage


def allocate_sainte_lague(parties: DataFrame) -> DataFrame:
    """Allocate ``seats`` to each ``party`` in each ``contest`` in proportion to its ``votes``.

    ``house`` is the total number of seats in a contest. Seats go to the highest quotients
    votes / 1, votes / 3, votes / 5 and so on, with ties going to the smaller party key. Parties
    without votes are omitted. The input is scanned several times, so it should be materialized.

    Each party's allocation is its votes divided by a common divisor, rounded, so the unrounded
    allocations of n parties sum to within n / 2 of ``house``. The resulting lower bounds assign
    most seats, leaving only about four quotients per party to rank, regardless of ``house``.
    """
    parties = parties.select("contest", "party", "votes", "house").where("votes > 0")
    totals = parties.groupBy("contest").agg(
        F.sum("votes").alias("all"), count("*").alias("n")
    )
    seat_bounds = join_staged_table(parties, stage(totals), ["contest"]).withColumns(
        {
            "certain": expr("greatest(0, floor(votes / all * (house - n / 2) - 0.5))"),
            "possible": expr("ceil(votes / all * (house + n / 2) + 0.5)"),
        }
    )
    remaining = seat_bounds.groupBy("contest").agg(
        expr("max(house) - sum(certain) AS contested")
    )
    quotients = join_staged_table(
        seat_bounds, stage(remaining), ["contest"]
    ).withColumn("held", expr("explode(sequence(certain, possible - 1))"))
    quotients = quotients.withColumn("quotient", expr("votes / (2 * held + 1)"))
    ranked = with_row_number(quotients, [desc("quotient"), "party"], within=["contest"])
    seats = expr("max(certain) + count_if(place <= contested) AS seats")
    return ranked.groupBy("contest", "party").agg(seats)

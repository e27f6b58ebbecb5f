"""Where incidents gather: hot-spot cells on the map, and burglaries that return to a place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_FEET = 1_000
NEAR_FEET = 1_000           # at most one cell side, so that neighbouring cells hold every match
NEAR_HOURS = 720


def _cell(coordinate: str, side: int = CELL_FEET):
    return F.floor(F.col(coordinate) / F.lit(side)).cast("int")


def _around(coordinate: str):
    return F.explode(F.array(*[F.col(coordinate) + F.lit(step) for step in (-1, 0, 1)]))


def _on_the_map(stg: DataFrame) -> DataFrame:
    """Rows with a usable grid position; NULL and zero both mean an unknown one."""
    return stg.where((F.col("x_coordinate") != 0) & (F.col("y_coordinate") != 0))


def hotspots(stg: DataFrame) -> DataFrame:
    """(cell_x, cell_y, incidents, block_incidents, z_score) for every map cell with a valid incident.

    The score compares a cell and its neighbours with what as many average cells would hold
    (the Getis-Ord statistic). Records are reduced to one count per cell first; all later steps, and the
    stored copy they read, are as small as the map.
    """
    located = _on_the_map(stg.where(F.col("data_quality_flag") == "VALID"))
    cells = (located.select(_cell("x_coordinate").alias("cell_x"), _cell("y_coordinate").alias("cell_y"), "crime_id").distinct()
                    .groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("incidents")).checkpoint())
    m, mean, spread = cells.agg(F.count(F.lit(1)), F.avg("incidents"), F.stddev_pop("incidents")).first()
    given = (cells.select(_around("cell_x").alias("cell_x"), "cell_y", "incidents")
                  .select("cell_x", _around("cell_y").alias("cell_y"), "incidents")
                  .groupBy("cell_x", "cell_y").agg(F.sum("incidents").alias("block_incidents"), F.count(F.lit(1)).alias("w")))
    w = F.col("w")
    if m > 1:
        divisor = F.lit(spread) * F.sqrt((m * w - w * w) / F.lit(m - 1))
        score = F.try_divide(F.col("block_incidents") - F.lit(mean) * w, F.nullif(divisor, F.lit(0.0)))
    else:
        score = F.lit(None).cast("double")
    return cells.join(given, ["cell_x", "cell_y"]).select("cell_x", "cell_y", "incidents", "block_incidents", score.alias("z_score"))


def near_repeats(stg: DataFrame, crime_type: str = "BURGLARY") -> DataFrame:
    """Each incident of a type with the number and latest time of those nearby in the ``NEAR_HOURS`` before it.

    Incidents meet only where they share a map cell and a period: each is listed under its own, and
    looks in the nine cells around it in its own period and the one before. Adaptive execution splits the
    join where one cell is crowded.
    """
    key = ["crime_id", "incident_datetime", "x_coordinate", "y_coordinate"]
    found = _on_the_map(stg.where(F.col("primary_crime_type") == crime_type)).select(*key).dropna().distinct()
    period = F.floor(F.unix_timestamp("incident_datetime") / (NEAR_HOURS * 3600)).cast("int")
    placed = found.select(*key, _cell("x_coordinate", NEAR_FEET).alias("cell_x"), _cell("y_coordinate", NEAR_FEET).alias("cell_y"),
                          period.alias("period"))
    earlier = placed.select(*[F.col(c).alias(f"their_{c}") for c in key], "cell_x", "cell_y", "period")
    looking = (placed.select(*key, _around("cell_x").alias("cell_x"), "cell_y", "period")
                     .select(*key, "cell_x", _around("cell_y").alias("cell_y"), "period")
                     .select(*key, "cell_x", "cell_y", F.explode(F.array(F.col("period"), F.col("period") - 1)).alias("period")))

    def squared(coordinate: str):
        # Neighbouring cells differ by less than two sides, which leaves room for exact squares.
        off = (F.col(coordinate) - F.col(f"their_{coordinate}")).cast("decimal(14,9)")
        return off * off

    then, now = F.col("their_incident_datetime"), F.col("incident_datetime")
    near = looking.join(earlier, ["cell_x", "cell_y", "period"]).where(
        (F.col("crime_id") != F.col("their_crime_id")) & (then < now) & (then >= now - F.expr(f"INTERVAL {NEAR_HOURS} HOURS"))
        & (squared("x_coordinate") + squared("y_coordinate") <= NEAR_FEET ** 2))
    # A record may be near with several of its versions and counts once.
    once = near.groupBy(*key, "their_crime_id").agg(F.max(then).alias("at"))
    counted = once.select(*key, F.lit(1).alias("n"), "at").unionByName(
        found.select(*key, F.lit(0).alias("n"), F.lit(None).cast("timestamp_ntz").alias("at")))
    return counted.groupBy(*key).agg(F.sum("n").alias("n_near"), F.max("at").alias("last_near_at"))

"""Storm cells followed from hour to hour, and the rain that a silent station missed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.operators.components import connected_components

DAY_MICROS = 86_400_000_000


def storm_tracks(clusters: DataFrame, hourly_totals: DataFrame, stations: DataFrame) -> DataFrame:
    """Each storm cell with the track it belongs to.

    ``clusters`` has a row per hour and wet station, as ``storm_clusters`` gives it.  Cells of
    successive hours overlap when they share a station.  A cell continues the track of the cell it
    shares most stations with, if that cell in turn shares most with it; otherwise it begins a track.
    """
    members = clusters.checkpoint()
    cell = ["timestamp_hour", "cluster_id"]
    places = stations.select(F.col("id").alias("station_id"), "latitude", "longitude").dropDuplicates(["station_id"])
    cells = (
        members.join(hourly_totals.select("timestamp_hour", "station_id", "value"), ["timestamp_hour", "station_id"])
        .join(places, "station_id")
        .groupBy(*cell)
        .agg(F.sum("value").alias("total_value"), F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    )
    next_hour = F.col("timestamp_hour") + F.expr("interval 1 hour")
    earlier = members.select("station_id", next_hour.alias("timestamp_hour"), F.col("cluster_id").alias("before_id"), F.col("cluster_size").alias("before_size"))
    shared = (
        earlier.join(members, ["timestamp_hour", "station_id"])
        .groupBy("timestamp_hour", "before_id", "before_size", "cluster_id", "cluster_size")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    parents = shared.groupBy(*cell).agg(
        F.min(F.struct(-F.col("n"), -F.col("before_size"), "before_id"))["before_id"].alias("parent"), F.count(F.lit(1)).cast("int").alias("n_before")
    )
    heirs = shared.groupBy("timestamp_hour", "before_id").agg(
        F.min(F.struct(-F.col("n"), -F.col("cluster_size"), "cluster_id"))["cluster_id"].alias("heir"), F.count(F.lit(1)).cast("int").alias("n_after")
    )
    last_hour = F.col("timestamp_hour") - F.expr("interval 1 hour")
    followed = parents.join(heirs.select("timestamp_hour", F.col("before_id").alias("parent"), "heir"), ["timestamp_hour", "parent"])
    continued = followed.where(F.col("heir") == F.col("cluster_id")).select(
        F.struct(*cell).alias("src"), F.struct(last_hour.alias("timestamp_hour"), F.col("parent").alias("cluster_id")).alias("dst")
    )
    tracks = connected_components(continued).select(
        "node.*", F.col("component.timestamp_hour").alias("track_start"), F.col("component.cluster_id").alias("track_cluster")
    )
    after = heirs.select(last_hour.alias("timestamp_hour"), F.col("before_id").alias("cluster_id"), "n_after")
    whole = cells.join(parents, cell, "left").join(after, cell, "left").join(tracks, cell, "left")
    start = F.coalesce("track_start", "timestamp_hour")
    hours = (F.unix_seconds("timestamp_hour") - F.unix_seconds(start)) / 3600
    return whole.select(
        *cell,
        start.alias("track_start"),
        F.coalesce("track_cluster", "cluster_id").alias("track_cluster"),
        (hours + 1).cast("int").alias("track_hour"),
        F.when(start < F.col("timestamp_hour"), "continued").when(F.col("parent").isNotNull(), "split").otherwise("new").alias("origin"),
        F.coalesce("n_before", F.lit(0)).alias("n_before"),
        F.coalesce("n_after", F.lit(0)).alias("n_after"),
        F.col("total_value").cast("long").alias("total_value"),
        "latitude",
        "longitude",
    )


def missed_rain(gaps: DataFrame, readings: DataFrame, nearest: DataFrame) -> DataFrame:
    """What the neighbours of a silent station measured during each of its gaps.

    Days that lie within a gap are answered by day sums of the neighbours; only the days in which it
    begins and ends need single readings.  A gap of a year therefore costs 365 rows per neighbour.
    """
    def day(column: str) -> Column:
        return F.expr(f"unix_micros({column}) div {DAY_MICROS} - if(unix_micros({column}) % {DAY_MICROS} < 0, 1, 0)")

    gap = ["station_id", "gap_start"]
    registered = gaps.select(*gap, "gap_end")
    begins, ends = F.unix_micros("gap_start"), F.unix_micros("gap_end")
    asked = (
        registered.join(nearest.select(F.col("id").alias("station_id"), "neighbor_id"), "station_id")
        .withColumn("day", F.explode(F.sequence(day("gap_start"), day("gap_end"))))
        .withColumn("whole", (F.col("day") * DAY_MICROS > begins) & ((F.col("day") + 1) * DAY_MICROS <= ends))
    )
    rows = readings.select(F.col("station_id").alias("neighbor_id"), day("timestamp").alias("day"), "timestamp", F.col("value").cast("long").alias("value"))
    wet = F.when(F.col("value") > 0, F.col("timestamp"))
    sums = [F.sum("value").alias("rain"), F.min(wet).alias("first_rain"), F.max(wet).alias("last_rain")]
    edges = asked.where("not whole").join(rows, ["neighbor_id", "day"]).where("timestamp > gap_start and timestamp < gap_end")
    parts = asked.where("whole").join(rows.groupBy("neighbor_id", "day").agg(*sums), ["neighbor_id", "day"]).select(
        *gap, "neighbor_id", "rain", "first_rain", "last_rain"
    ).unionByName(edges.groupBy(*gap, "neighbor_id").agg(*sums))
    by_neighbour = parts.groupBy(*gap, "neighbor_id").agg(
        F.sum("rain").alias("rain"), F.min("first_rain").alias("first_rain"), F.max("last_rain").alias("last_rain")
    )
    measured = by_neighbour.groupBy(*gap).agg(
        F.count(F.lit(1)).cast("int").alias("n_neighbors"), F.avg(F.col("rain").cast("double")).alias("rain_mean"),
        F.max("rain").alias("rain_max"), F.min("first_rain").alias("first_rain"), F.max("last_rain").alias("last_rain"),
    )
    return registered.join(measured, gap, "left").fillna(0, ["n_neighbors"])

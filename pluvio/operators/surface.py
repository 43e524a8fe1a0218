"""Rainfall between the gauges, with its uncertainty, by ordinary kriging.

How alike two gauges are at a given distance is learnt from the whole network.  The rain of a place is
then the mean of its nearest reports, weighted so that the expected error is least.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.geo import EARTH_RADIUS_KM
from pluvio.operators.spatial import nearest_cell_reports, nearest_reports, nearest_stations, registered_reports

NEIGHBOURS = 12
BINS_PER_DOUBLING = 4


@dataclass(frozen=True)
class Likeness:
    """Correlation of two gauges' daily totals: ``1 - own`` side by side, falling by e every ``range_km``.

    ``variance`` is that of the totals of a day, averaged over days; ``level`` is the part of a day's
    variance that gauges differ by where they have nothing in common.
    """

    own: float = 0.5
    range_km: float = 10.0
    variance: float = 0.0
    level: float = 1.0

    def at(self, km: np.ndarray) -> np.ndarray:
        return (1 - self.own) * np.exp(-km / self.range_km)


def days_spread(reports: DataFrame) -> DataFrame:
    """Per date: n reports, their sum, and the sum of their squares."""
    total = F.col("total_value").cast("double")
    return reports.groupBy("local_date").agg(F.count(F.lit(1)).alias("n"), F.sum(total).alias("sum"), F.sum(total * total).alias("squares"))


def learn_likeness(reports: DataFrame, days: DataFrame, nearest: DataFrame) -> Likeness:
    """Fit the likeness to the squared differences between neighbours, relative to the day's variance.

    Only sums over classes of distance reach the driver; each doubling of distance has four.
    """
    squares = F.greatest(F.col("squares") - F.col("sum") * F.col("sum") / F.col("n"), F.lit(0.0))
    varied = days.where("n > 1").select("local_date", (squares / (F.col("n") - 1)).alias("variance"))
    mean = varied.agg(F.avg("variance")).first()[0] or 0.0
    other = reports.select(F.col("station_id").alias("neighbor_id"), "local_date", F.col("total_value").alias("other"))
    pairs = (
        reports.join(nearest.select(F.col("id").alias("station_id"), "neighbor_id", "distance_km"), "station_id")
        .join(other, ["neighbor_id", "local_date"])
        .join(varied.where(F.col("variance") > 1e-6 * mean), "local_date")
    )
    difference = (F.col("total_value") - F.col("other")).cast("double")
    classes = pairs.groupBy(F.floor(BINS_PER_DOUBLING * F.log2(F.col("distance_km") + 1)).alias("class")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("distance_km").alias("km"), F.avg(difference * difference / 2 / F.col("variance")).alias("unlike")
    ).collect()
    if not classes:
        return Likeness(variance=mean)
    n, km, unlike = (np.array([float(r[c]) for r in classes]) for c in ("n", "km", "unlike"))

    def fitted(own: float, range_km: float) -> tuple[float, Likeness]:
        shape = 1 - Likeness(own, range_km).at(km)
        level = float(np.sum(n * shape * unlike) / np.sum(n * shape**2))
        return float(np.sum(n * (level * shape - unlike) ** 2)), Likeness(own, range_km, mean, level)

    tried = [fitted(own, reach) for own in np.linspace(0.02, 1, 50).tolist() for reach in np.geomspace(1, 2000, 40).tolist()]
    return min(tried, key=lambda x: x[0])[1]


def best_weights(km: np.ndarray, between: np.ndarray, there: np.ndarray, likeness: Likeness) -> tuple[np.ndarray, np.ndarray]:
    """Weights of each place's reports, and the expected squared error relative to the day's variance.

    ``km`` are the distances to the place (places x reports), ``between`` those between the reports;
    where ``there`` is false, a place has fewer reports than others.
    """
    n, k = km.shape
    system, right = np.zeros((n, k + 1, k + 1)), np.zeros((n, k + 1))
    system[:, :k, :k] = likeness.at(between) * there[:, :, None] * there[:, None, :]
    system[:, range(k), range(k)] = 1.0
    system[:, :k, k] = system[:, k, :k] = there
    right[:, :k], right[:, k] = likeness.at(km) * there, 1.0
    solved = np.linalg.solve(system, right[:, :, None])[:, :, 0]
    return solved[:, :k], np.maximum(1 - np.sum(solved * right, axis=1), 0.0)


def _krige(near: Column, likeness: Likeness) -> Column:
    """estimate and error (relative) from an array of ``nearest_reports``."""
    kind = pa.struct([("estimate", pa.float64()), ("error", pa.float64())])

    @F.arrow_udf("struct<estimate double, error double>")
    def krige(lists: pa.Array) -> pa.Array:
        if not len(lists):
            return pa.array([], kind)
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        there = np.arange(sizes.max()) < sizes[:, None]

        def column(name: str) -> np.ndarray:
            out = np.zeros(there.shape)
            out[there] = lists.flatten().field(name).to_numpy(zero_copy_only=False)
            return out

        lat, lon = np.radians(column("station_lat")), np.radians(column("station_lon"))
        point = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=2)
        chord = np.linalg.norm(point[:, :, None] - point[:, None], axis=3)
        between = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / 2, 1.0))
        weights, error = best_weights(column("distance_km"), between, there, likeness)
        estimate = np.maximum(np.sum(weights * column("total_value"), axis=1), 0.0)  # no rain is the least there is
        return pa.StructArray.from_arrays([pa.array(estimate), pa.array(error)], fields=list(kind))

    return krige(near)


def _std_error(n: Column, total: Column, squares: Column, likeness: Likeness) -> Column:
    """Expected error: the day's own variance, with the average day's as one more report."""
    spread = F.greatest(squares - total * total / n, F.lit(0.0)) + likeness.variance
    return F.sqrt(F.col("error") * likeness.level * spread / n)


@dataclass(frozen=True)
class Network:
    """What the network's daily totals tell about rain between the gauges."""

    stations: DataFrame
    reports: DataFrame
    days: DataFrame
    likeness: Likeness

    @classmethod
    def learn(cls, daily: DataFrame, stations: DataFrame) -> Network:
        reports = registered_reports(daily, stations)
        days = days_spread(reports).checkpoint()
        return cls(stations, reports, days, learn_likeness(reports, days, nearest_stations(stations, NEIGHBOURS)))


def rainfall_surface(network: Network, **limits: int) -> DataFrame:
    """Estimate and expected error of the rain in each map cell on each day that any station reported.

    Returns cell_lat, cell_lon, local_date, estimate, std_error.
    """
    near = nearest_cell_reports(network.reports, network.stations, NEIGHBOURS, **limits)
    error = _std_error(F.col("n"), F.col("sum"), F.col("squares"), network.likeness)
    rain = near.withColumn("rain", _krige(F.col("near"), network.likeness)).select("*", "rain.*")
    return rain.join(network.days, "local_date").select(
        "cell_lat", "cell_lon", "local_date", "estimate", error.alias("std_error")
    )


def left_out_stations(network: Network) -> DataFrame:
    """Each station's day estimated from the other stations alone, beside what it measured.

    Returns station_id, local_date, n_others (reports of that day), total_value, nearest_value (the
    total of the nearest other station), estimate, std_error.  Days on which only the station itself
    reported are left out.
    """
    wanted = network.reports.select(F.col("station_id").alias("id"), "local_date")
    near = nearest_reports(wanted, network.stations, network.reports, network.stations, NEIGHBOURS, apart=True)
    own, others = F.col("total_value").cast("double"), F.col("n") - 1
    error = _std_error(others, F.col("sum") - own, F.col("squares") - own * own, network.likeness)
    measured = network.reports.withColumnRenamed("station_id", "id").join(network.days, "local_date")
    rain = near.withColumn("rain", _krige(F.col("near"), network.likeness)).select("*", "rain.*")
    return rain.join(measured, ["id", "local_date"]).select(
        F.col("id").alias("station_id"), "local_date", others.cast("int").alias("n_others"), "total_value",
        F.col("near")[0]["total_value"].alias("nearest_value"), "estimate", error.alias("std_error"),
    )

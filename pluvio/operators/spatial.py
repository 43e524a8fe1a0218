"""Spatial analyses over the station network.

Neighbour searches never compare all pairs.  Each station is compared only with those in the
adjacent cells, which widen until the station has its ``k`` nearest neighbours for certain.  Links within a radius use cubes at least
as wide as the radius, so the adjacent ones hold every partner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.geo import EARTH_RADIUS_KM, haversine_km
from pluvio.operators.components import connected_components


def _positions(stations: DataFrame) -> DataFrame:
    return (
        stations.where(F.col("id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("id", "latitude", "longitude")
        .dropDuplicates(["id"])
    )


def nearest_stations(stations: DataFrame, k: int = 3, first_cell_km: float = 4.0) -> DataFrame:
    """The ``k`` nearest other stations of every station (haversine), ties by id."""
    return nearest_to(stations, stations, k, first_cell_km, apart=True)


def nearest_to(places: DataFrame, stations: DataFrame, k: int, first_cell_km: float = 4.0, apart: bool = False) -> DataFrame:
    """The ``k`` stations nearest to every place (haversine), ties by id; ``apart`` from itself if it is one.

    Places and stations are points in space, in cubes of a given width; every place is compared with
    the stations in its own and the 26 adjacent cubes.  These hold everything within one width, so a
    place is done once its k-th neighbour is no farther.  The others go on with cubes four
    times as wide, until two cubes span the earth.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    in_space = [
        "id", "latitude", "longitude",
        (F.cos(lat) * F.cos(lon) * EARTH_RADIUS_KM).alias("x"),
        (F.cos(lat) * F.sin(lon) * EARTH_RADIUS_KM).alias("y"),
        (F.sin(lat) * EARTH_RADIUS_KM).alias("z"),
    ]
    pos = _positions(stations).select(*in_space).checkpoint()
    pending = pos if places is stations else _positions(places).select(*in_space).checkpoint()
    steps = F.array(*(F.lit(i) for i in (-1, 0, 1)))
    done, width = None, first_cell_km
    while True:
        whole_earth = width > 2 * EARTH_RADIUS_KM
        cube = [F.floor(F.col(c) / width) for c in ("x", "y", "z")]
        other = pos.select(
            F.col("id").alias("neighbor_id"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"),
            *(c.alias(n) for c, n in zip(cube, ("cx", "cy", "cz"))),
        )
        near = pending.select("id", "latitude", "longitude", *(c.alias(n) for c, n in zip(cube, ("cx", "cy", "cz"))))
        for axis in ("cx", "cy", "cz"):
            near = near.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
        distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat2"), F.col("lon2"))
        pairs = near.join(other, ["cx", "cy", "cz"])
        if apart:
            pairs = pairs.where(F.col("neighbor_id") != F.col("id"))
        by_distance = Window.partitionBy("id").orderBy("distance_km", "neighbor_id")
        ranked = (
            pairs.select("id", "neighbor_id", distance.alias("distance_km"))
            .withColumn("rank", F.row_number().over(by_distance))
            .where(F.col("rank") <= k)
            .select("id", "rank", "neighbor_id", "distance_km")
        )
        if whole_earth:
            return ranked if done is None else done.unionByName(ranked)
        ended = ranked.where((F.col("rank") == k) & (F.col("distance_km") <= width)).select("id")
        closed = ranked.join(ended, "id", "left_semi").checkpoint()
        done = closed if done is None else done.unionByName(closed)
        pending = pending.join(closed.select("id").distinct(), "id", "left_anti").checkpoint()
        if pending.isEmpty():
            return done
        width *= 4


def radius_links(stations: DataFrame, radius_km: float) -> DataFrame:
    """Unordered station pairs (both directions) no farther apart than ``radius_km``."""
    lat, lon, width = F.radians("latitude"), F.radians("longitude"), max(1.001 * radius_km, 0.001)
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    cube = [F.floor(x * EARTH_RADIUS_KM / width).alias(c) for x, c in zip(place, ("cx", "cy", "cz"))]
    pos = _positions(stations).select("id", "latitude", "longitude", *cube)
    b = pos.withColumnsRenamed({"id": "other_id", "latitude": "lat2", "longitude": "lon2"})
    a = pos
    for axis in ("cx", "cy", "cz"):
        a = a.withColumn("step", F.explode(F.lit([-1, 0, 1]))).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    pairs = a.join(b, ["cx", "cy", "cz"]).where(F.col("id") != F.col("other_id"))
    return pairs.where(
        haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat2"), F.col("lon2")) <= F.lit(radius_km)
    ).select("id", "other_id")


def storm_clusters(hourly_totals: DataFrame, stations: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Wet registered stations of each hour grouped into linked storm cells."""
    reg = _positions(stations).select(F.col("id").alias("station_id"))
    wet = hourly_totals.where(F.col("value") > 0).select("timestamp_hour", "station_id").join(reg, "station_id").distinct()
    links = radius_links(stations, radius_km)
    edges = (
        wet.join(links.withColumnRenamed("id", "station_id"), "station_id")
        .join(wet.withColumnRenamed("station_id", "other_id"), ["timestamp_hour", "other_id"])
        .select(
            F.struct("timestamp_hour", "station_id").alias("src"),
            F.struct("timestamp_hour", F.col("other_id").alias("station_id")).alias("dst"),
        )
    )
    linked = connected_components(edges).select("node.*", F.col("component.station_id").alias("first_station"))
    comp = wet.join(linked, ["timestamp_hour", "station_id"], "left").withColumn(
        "label", F.coalesce("first_station", "station_id")
    )
    size = comp.groupBy("timestamp_hour", "label").agg(F.count(F.lit(1)).cast("int").alias("cluster_size"))
    return comp.join(size, ["timestamp_hour", "label"]).select(
        "timestamp_hour", "station_id", F.col("label").alias("cluster_id"), "cluster_size"
    )


def neighbor_disagreement(daily: DataFrame, nearest: DataFrame) -> DataFrame:
    """Each registered station's daily total against its nearest neighbours' mean."""
    nb = daily.select(F.col("station_id").alias("neighbor_id"), "local_date", F.col("total_value").alias("nb_total"))
    j = (
        daily.join(nearest.select(F.col("id").alias("station_id"), "neighbor_id"), "station_id")
        .join(nb, ["neighbor_id", "local_date"])
    )
    g = j.groupBy("station_id", "local_date").agg(
        F.first("total_value").alias("total_value"),
        F.count(F.lit(1)).cast("int").alias("n_neighbors"),
        F.avg(F.col("nb_total").cast("double")).alias("neighbor_mean"),
    )
    return g.withColumn("diff", F.col("total_value") - F.col("neighbor_mean"))


def grid_daily_totals(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Station daily totals summed per 0.1-degree cell and local day."""
    return _totals_by_cell(daily.join(_positions(stations).withColumnRenamed("id", "station_id"), "station_id"))


def totals_by_place_of_time(daily: DataFrame, history: DataFrame) -> DataFrame:
    """Daily totals per 0.1-degree cell, each station counted where it stood on that day.

    ``history`` has the versions of a station (id, valid_from, latitude, longitude).  Its first known
    place also holds for the days before.  Versions that differ in name alone are one place, so a day
    meets few of them in the join.  While its place is unknown, a station is left out.
    """
    by_date = Window.partitionBy("id").orderBy("valid_from")
    place = F.struct("latitude", "longitude")
    places = (
        history.withColumn("before", F.lag(place).over(by_date))
        .where(F.col("before").isNull() | (F.col("before") != place))
        .select(
            F.col("id").alias("station_id"), "latitude", "longitude",
            F.when(F.col("before").isNotNull(), F.col("valid_from")).alias("since"),
            F.lead("valid_from").over(by_date).alias("until"),
        )
        .where("latitude is not null and longitude is not null")
    )
    then = F.expr("(since is null or local_date >= since) and (until is null or local_date < until)")
    return _totals_by_cell(daily.join(places, "station_id").where(then))


def _totals_by_cell(placed: DataFrame) -> DataFrame:
    cell = [F.floor(F.col(c) * 10).cast("int").alias(name) for c, name in (("latitude", "cell_lat"), ("longitude", "cell_lon"))]
    g = placed.groupBy(*cell, "local_date").agg(
        F.count(F.lit(1)).cast("int").alias("n_stations"), F.sum("total_value").alias("total_value")
    )
    return g.withColumn("mean_value", F.col("total_value") / F.col("n_stations"))


def gap_fill_estimates(hourly: DataFrame, stations: DataFrame, nearest: DataFrame) -> DataFrame:
    """Inverse-squared-distance estimates for the missing hours of registered stations."""
    reg = _positions(stations).select(F.col("id").alias("station_id"))
    own = hourly.select("station_id", "timestamp_hour", "value").join(reg, "station_id")
    span = own.groupBy("station_id").agg(F.min("timestamp_hour").alias("lo"), F.max("timestamp_hour").alias("hi"))
    hours = span.select("station_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("timestamp_hour"))
    missing = hours.join(own.select("station_id", "timestamp_hour"), ["station_id", "timestamp_hour"], "left_anti")
    nb_rows = hourly.select(F.col("station_id").alias("neighbor_id"), "timestamp_hour", F.col("value").alias("nb_value"))
    used = (
        missing.join(nearest.select(F.col("id").alias("station_id"), "neighbor_id", "distance_km"), "station_id")
        .join(nb_rows, ["neighbor_id", "timestamp_hour"])
    )
    zero = F.col("distance_km") == 0
    w = F.lit(1.0) / (F.col("distance_km") * F.col("distance_km"))
    agg = used.groupBy("station_id", "timestamp_hour").agg(
        F.count_if(zero).alias("n_zero"),
        F.avg(F.when(zero, F.col("nb_value").cast("double"))).alias("zero_mean"),
        F.sum(F.when(~zero, w * F.col("nb_value"))).alias("wv"),
        F.sum(F.when(~zero, w)).alias("ws"),
        F.count(F.lit(1)).alias("n_all"),
    )
    est = missing.join(agg, ["station_id", "timestamp_hour"], "left")
    return est.select(
        "station_id", "timestamp_hour",
        F.when(F.col("n_zero") > 0, F.col("zero_mean")).otherwise(F.col("wv") / F.col("ws")).alias("estimate"),
        F.when(F.col("n_zero") > 0, F.col("n_zero")).otherwise(F.coalesce("n_all", F.lit(0))).cast("int").alias("n_used"),
    )


def nearest_reports(
    wanted: DataFrame, places: DataFrame, reports: DataFrame, stations: DataFrame, k: int, apart: bool = False, reach: int = 16
) -> DataFrame:
    """The ``k`` nearest stations that reported, for each ``wanted`` place (id) and local_date.

    ``reports`` are those of ``registered_reports``.  Each place looks among its ``reach`` nearest stations; only the places and dates that find too few go on with four
    times as many.  Dates with no more than ``reach`` reports are compared with all of these instead.

    Returns id, local_date and near: up to ``k`` of (distance_km, neighbor_id, total_value, station_lat,
    station_lon), nearest first, ties by id.  Places and dates with no report have no row.
    """
    if reach < k:
        raise ValueError("reach must be at least k")
    said = reports.withColumnRenamed("station_id", "neighbor_id")
    n_stations = stations.count()

    def closest(candidates: DataFrame) -> DataFrame:
        each = F.struct("distance_km", "neighbor_id", "total_value", "station_lat", "station_lon")
        return candidates.groupBy("id", "local_date").agg(F.slice(F.sort_array(F.collect_list(each)), 1, k).alias("near"))

    done = None
    if n_stations > reach:
        few = said.groupBy("local_date").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= reach).select("local_date").checkpoint()
        pairs = wanted.join(few, "local_date").join(_positions(places), "id").join(said, "local_date")
        distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("station_lat"), F.col("station_lon"))
        pairs = pairs.withColumn("distance_km", distance)
        done = closest(pairs.where(F.col("neighbor_id") != F.col("id")) if apart else pairs)
        wanted = wanted.join(few, "local_date", "left_anti")
    while True:
        links = nearest_to(places, stations, reach, apart=apart).select("id", "neighbor_id", "distance_km")
        found = closest(wanted.join(links, "id").join(said, ["neighbor_id", "local_date"]))
        if reach >= n_stations:
            return found if done is None else done.unionByName(found)
        found = found.where(F.size("near") == k).checkpoint()
        done = found if done is None else done.unionByName(found)
        wanted = wanted.join(found, ["id", "local_date"], "left_anti").checkpoint()
        if wanted.isEmpty():
            return done
        places = places.join(wanted.select("id").distinct(), "id", "left_semi")
        reach *= 4


def in_each_cell(rows: DataFrame, south: int = 40, north: int = 59, west: int = 1140, east: int = 1169) -> DataFrame:
    """Each row once for every map cell of 0.1 by 0.1 degrees, with the cell's numbers, id and centre.

    The limits are cell numbers, both ends included.
    """
    cells = rows.withColumn("cell_lat", F.explode(F.sequence(F.lit(south), F.lit(north)))).withColumn(
        "cell_lon", F.explode(F.sequence(F.lit(west), F.lit(east)))
    )
    return cells.select(
        *rows.columns, F.concat_ws("/", "cell_lat", "cell_lon").alias("id"), "cell_lat", "cell_lon",
        ((F.col("cell_lat") + 0.5) / 10).alias("latitude"), ((F.col("cell_lon") + 0.5) / 10).alias("longitude"),
    )


def registered_reports(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """The daily totals of stations whose position is known, with station_lat and station_lon."""
    known = _positions(stations).toDF("station_id", "station_lat", "station_lon")
    return daily.select("station_id", "local_date", "total_value").join(known, "station_id").checkpoint()


def nearest_cell_reports(reports: DataFrame, stations: DataFrame, k: int, **limits: int) -> DataFrame:
    """``nearest_reports`` for each map cell (cell_lat, cell_lon) and date with any report."""
    cells = in_each_cell(reports.sparkSession.range(1).select(), **limits)
    wanted = in_each_cell(reports.select("local_date").distinct(), **limits).select("id", "local_date")
    number = F.split("id", "/")
    return nearest_reports(wanted, cells, reports, stations, k).select(
        number[0].cast("int").alias("cell_lat"), number[1].cast("int").alias("cell_lon"), "local_date", "near"
    )


def rainfall_map(daily: DataFrame, stations: DataFrame, **limits: int) -> DataFrame:
    """Each map cell and day, with the total of the nearest station that reported; ``limits`` as in ``in_each_cell``."""
    nearest = F.col("near")[0]
    return nearest_cell_reports(registered_reports(daily, stations), stations, 1, **limits).select(
        "cell_lat", "cell_lon", "local_date", nearest["neighbor_id"].alias("station_id"),
        nearest["distance_km"].alias("distance_km"), nearest["total_value"].alias("total_value"),
    )

"""Address coordinates and office-to-home driving distances from stored provider replies.

Each distinct address is looked up once and each distinct coordinate routed
once; results are joined back to the employees that share them.
:mod:`perkflow.plans.lookup_store` asks the services for keys without a stored reply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkflow.functions.rules import route_km


def first_candidate(geocodes: DataFrame) -> DataFrame:
    """``address, lat, lng`` of the first candidate per stored reply; null when none or incomplete.

    Replies for one address are copies, so one is kept per address.
    """
    one = geocodes.dropDuplicates(["address"])
    first = F.get(F.col("candidates"), 0)
    ok = first.isNotNull() & first["lat"].isNotNull() & first["lng"].isNotNull()
    return one.select("address",
                      F.when(ok, first["lat"]).alias("lat"),
                      F.when(ok, first["lng"]).alias("lng"))


def geocode_addresses(addresses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Coordinates of each distinct non-null ``address``; unresolved ones keep null coordinates."""
    distinct = addresses.select("address").where(F.col("address").isNotNull()).distinct()
    return distinct.join(first_candidate(geocodes), "address", "left").select("address", "lat", "lng")


def office_location(geocodes: DataFrame, office_address: str) -> DataFrame:
    """At most one row: the office's first geocode candidate."""
    return (first_candidate(geocodes).where(F.col("address") == F.lit(office_address))
            .where(F.col("lat").isNotNull())
            .select(F.col("lat").alias("origin_lat"), F.col("lng").alias("origin_lng")))


def route_table_km(routes: DataFrame) -> DataFrame:
    """One row per route key with its distance in kilometres (null unless ``OK``)."""
    keys = ["origin_lat", "origin_lng", "dest_lat", "dest_lng"]
    return routes.dropDuplicates(keys).select(*keys, route_km(F.col("status"), F.col("distance_m")).alias("km"))


def routes_from(routes: DataFrame, origin: DataFrame) -> DataFrame:
    """Routes starting at ``origin`` (one row, so it is broadcast): ``dest_lat, dest_lng, km``."""
    r = route_table_km(routes)
    return (r.join(F.broadcast(origin), ["origin_lat", "origin_lng"], "left_semi")
            .select("dest_lat", "dest_lng", "km"))


def coordinate_km(coords: DataFrame, routes: DataFrame, origin: DataFrame) -> DataFrame:
    """Driving km from ``origin`` to each distinct non-null ``lat, lng`` of ``coords``."""
    distinct = (coords.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
                .select(F.col("lat").alias("dest_lat"), F.col("lng").alias("dest_lng")).distinct())
    return distinct.join(routes_from(routes, origin), ["dest_lat", "dest_lng"], "left")


def address_km(addresses: DataFrame, geocodes: DataFrame, routes: DataFrame, office_address: str) -> DataFrame:
    """``address, km`` for each distinct address: geocode once, route each coordinate once."""
    located = geocode_addresses(addresses, geocodes)
    km = coordinate_km(located, routes, office_location(geocodes, office_address))
    return (located.join(km, (located["lat"] == km["dest_lat"]) & (located["lng"] == km["dest_lng"]), "left")
            .select("address", "km"))


def commute_distance(employees: DataFrame, geocodes: DataFrame, routes: DataFrame, office_address: str) -> DataFrame:
    """``id_employee, home_office_distance_km`` for every employee, null when unknown."""
    per_address = address_km(employees, geocodes, routes, office_address)
    return (employees.select("id_employee", "address")
            .join(per_address, "address", "left")
            .select("id_employee", F.col("km").alias("home_office_distance_km")))

"""A lasting store of geocoder and route replies, so that a paid service is asked for each key only once.

Every run writes down what it asked and what came back. A key counts as answered
once a reply to it is stored, whatever the reply says; a key without one is asked
again by the next run that needs it. Keys go out in small calls with a pause after
each, from a fixed number of callers, and a failed call leaves only its own keys
without a reply.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkflow.sources import lake

GEOCODES = "address string, answered boolean, lat double, lng double"
ROUTES = "lat double, lng double, answered boolean, km double"
Call = Callable[[pd.DataFrame], pd.DataFrame]


@dataclass(frozen=True)
class CallPolicy:
    """Keys in one call, concurrent callers, and the pause of a caller after each call."""

    size: int = 25
    callers: int = 4
    pause_seconds: float = 1.0


@dataclass(frozen=True)
class Service:
    """``call`` takes keys and returns replies to some of them; ``context`` may hold more columns for it by key."""

    call: Call
    context: DataFrame | None = None


def ask(keys: DataFrame, service: Service, schema: str, policy: CallPolicy) -> DataFrame:
    """The replies of ``service`` to distinct ``keys``; keys that it leaves out, or fails on, are not ``answered``.

    Write the result down before using it, since another use would call again.
    """
    names = [column.split()[0] for column in schema.split(", ")]
    key_names = names[:names.index("answered")]
    service_call = service.call
    if service.context is not None:
        keys = keys.join(service.context, key_names, "left")

    def calls(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), policy.size):
                chunk = batch.iloc[start:start + policy.size].reset_index(drop=True)
                try:
                    replies = service_call(chunk).reindex(columns=[n for n in names if n != "answered"]).assign(answered=True)
                except Exception:
                    replies = pd.DataFrame(columns=names)
                merged = chunk[key_names].merge(replies, on=key_names, how="left")
                yield merged.assign(answered=merged["answered"].eq(True))[names]
                time.sleep(policy.pause_seconds)

    return keys.repartition(policy.callers).mapInPandas(calls, schema)


@dataclass(frozen=True)
class LookupStore:
    """Replies under ``path``, in one folder for each run that asked."""

    spark: SparkSession
    path: str

    def asked(self, kind: str, schema: str) -> DataFrame:
        """``run`` and every key that it asked, with the reply."""
        folder = f"{self.path}/{kind}"
        if lake.last_batch(self.spark, folder) == 0:
            return self.spark.createDataFrame([], f"{schema}, run int")
        return self.spark.read.schema(f"{schema}, {lake.BATCH_COLUMN} int").parquet(folder).withColumnRenamed(lake.BATCH_COLUMN, "run")

    def replies(self, kind: str, schema: str) -> DataFrame:
        return self.asked(kind, schema).where("answered").drop("run", "answered")

    def look_up(self, run: int, addresses: DataFrame, geocode: Service, route: Service, policy: CallPolicy = CallPolicy()) -> None:
        """Ask for the addresses without a stored reply, then for the routes to coordinates without one."""
        wanted = addresses.select("address").where("address is not null").distinct()
        missing = wanted.join(self.replies("geocodes", GEOCODES), "address", "left_anti")
        lake.append_batch(ask(missing, geocode, GEOCODES, policy), f"{self.path}/geocodes", run)
        places = (wanted.join(self.replies("geocodes", GEOCODES), "address")
                  .where("lat is not null and lng is not null").select("lat", "lng").distinct())
        unrouted = places.join(self.replies("routes", ROUTES), ["lat", "lng"], "left_anti")
        lake.append_batch(ask(unrouted, route, ROUTES, policy), f"{self.path}/routes", run)

    def distances(self, addresses: DataFrame) -> DataFrame:
        """Each distinct address with its place, its distance, and how many runs asked for either."""
        asks = self.asked("geocodes", GEOCODES).groupBy("address").agg(F.count(F.lit(1)).cast("int").alias("geocode_asks"))
        route_asks = self.asked("routes", ROUTES).groupBy("lat", "lng").agg(
            F.count(F.lit(1)).cast("int").alias("route_asks"), F.max("km").alias("home_office_distance_km"))
        return (addresses.select("address").where("address is not null").distinct()
                .join(self.replies("geocodes", GEOCODES), "address", "left").join(asks, "address", "left")
                .join(route_asks, ["lat", "lng"], "left")
                .select("address", "lat", "lng", "home_office_distance_km", F.coalesce("geocode_asks", F.lit(0)).alias("geocode_asks"),
                        F.coalesce("route_asks", F.lit(0)).alias("route_asks")))

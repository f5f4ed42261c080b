"""Customers and their current weather in one run, from two services that may fail.

Both services are functions from requests to responses. A failed request is
a response like any other: it is landed with its status and error, and the
run goes on with the usable ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.tables import publish_external, write_version
from tessera.plans import customers as cust
from tessera.plans import weather as wx
from tessera.plans.layout import Lake
from tessera.sources.payloads import is_json_array, is_json_object
from tessera.sources.recorded import asked_until_usable

TABLE = "sales.customer_with_weather"

#: Requests with their key columns to every response received, with ``http_status``, ``body`` and ``error``.
Service = Callable[[DataFrame], DataFrame]


def recorded_customer_api(payloads: DataFrame) -> Service:
    """The customer API as recorded: pages by ``request_url``."""
    usable = (F.col("http_status") == 200) & is_json_array("body")
    return lambda pages: asked_until_usable(pages, payloads, ["request_url"], ["fetched_at", "payload_id"], usable)


def recorded_weather_service(history: DataFrame) -> Service:
    """The weather service as recorded: observations by exact ``lat`` and ``lng`` text."""
    log = history.withColumnsRenamed({"observation_id": "request_id", "observed_at": "requested_at"})
    usable = (F.col("http_status") == 200) & is_json_object("body")
    return lambda places: asked_until_usable(places, log, ["lat", "lng"], ["requested_at", "request_id"], usable)


def load_customers_with_weather(pages: DataFrame, customer_api: Service, weather_service: Service, lake: Lake) -> DataFrame:
    """Fetches the customer ``pages``, then the weather at each distinct coordinate, and publishes both together.

    Every response is stored before anything reads it. One row per customer
    with the four measures and ``weather_requests``, the answers received
    for the coordinate.
    """
    received = write_version(customer_api(pages), lake.path("customer_load", "pages"))
    customers = write_version(cust.customer_dimension(received), lake.path("customer_load", "customers"))
    answers = write_version(weather_service(wx.distinct_coordinates(customers).select("lat", "lng")), lake.path("customer_load", "weather"))
    asked = answers.groupBy(F.col("lat").alias("_lat"), F.col("lng").alias("_lng")).agg(F.count("*").cast("int").alias("requests"))
    enriched = wx.enrich_customers(customers, wx.weather_observations(answers))
    counted = enriched.join(asked, (F.col("lat") == F.col("_lat")) & (F.col("lng") == F.col("_lng")), "left")
    out = counted.select(*cust.DIMENSION_COLUMNS, *wx.MEASURES, F.coalesce("requests", F.lit(0)).alias("weather_requests"))
    return publish_external(out, TABLE, lake.path("customer_load", "customer_with_weather"))

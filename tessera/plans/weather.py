"""Weather measures for customer coordinates.

The service is called once per *distinct* coordinate
(``request_urls`` + ``tessera.sources.fetch_payloads``), every response is
landed, one current observation per coordinate is stored, and customers
are enriched by an equi-join on the stored table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import utc_date
from tessera.functions.urls import build_request_url
from tessera.sources.payloads import is_json_object, with_numbers_as_text

MEASURE_FIELDS = ("coord struct<lon string>, main struct<temp string, pressure string, humidity string>, "
                  "wind struct<speed string>")
MEASURES = ["humidity", "Temperature", "Pressure", "Wind_speed"]


def has_coordinate(lat: str = "lat", lng: str = "lng"):
    """True when both coordinate texts are present and non-empty."""
    return (F.col(lat).isNotNull() & (F.col(lat) != "") & F.col(lng).isNotNull() & (F.col(lng) != ""))


def usable_responses(responses: DataFrame) -> DataFrame:
    """Responses with status 200 whose body is a complete JSON object."""
    return responses.where((F.col("http_status") == 200) & is_json_object("body"))


def _measures(responses: DataFrame) -> DataFrame:
    return usable_responses(responses).withColumn("m", F.from_json(with_numbers_as_text("body"), MEASURE_FIELDS))


def weather_fields(responses: DataFrame) -> DataFrame:
    """The five measures the enrichment uses, as numbers, one row per usable response."""
    def num(c: str):
        return F.col(c).try_cast("double")

    return _measures(responses).select(
        "request_id", "lat", "lng", "requested_at",
        num("m.coord.lon").alias("coord_lon"), num("m.main.pressure").alias("pressure"),
        num("m.main.temp").alias("temp"), num("m.main.humidity").alias("humidity"),
        num("m.wind.speed").alias("wind_speed"),
    )


def _stored_measures() -> list[Column]:
    """The four measures as customers and lines carry them."""
    return [
        F.col("m.main.pressure").alias("Pressure"),
        F.col("m.main.temp").try_cast("decimal(10,4)").alias("Temperature"),
        F.col("m.main.humidity").alias("humidity"),
        F.col("m.wind.speed").alias("Wind_speed"),
    ]


def observation_versions(responses: DataFrame) -> DataFrame:
    """The measures of every usable response, with the order of their versions."""
    return _measures(responses).select("lat", "lng", "requested_at", "request_id", *_stored_measures())


def weather_observations(responses: DataFrame) -> DataFrame:
    """One current observation per (lat, lng) text pair: the latest usable response.

    Latest is by requested_at, ties to the higher request id. Pressure,
    humidity and wind speed stay as the number text of the body;
    Temperature is a decimal rounded half up to four places. A measure the
    chosen response lacks stays NULL (older responses never fill gaps).
    """
    m = observation_versions(responses)
    cols = ["Pressure", "Temperature", "humidity", "Wind_speed"]
    latest = m.groupBy("lat", "lng").agg(F.max(F.struct("requested_at", "request_id", *cols)).alias("o"))
    return latest.select("lat", "lng", *[F.col(f"o.{c}").alias(c) for c in cols],
                         F.col("o.requested_at").alias("observed_at"))


def weather_on_dates(wanted: DataFrame, history: DataFrame) -> DataFrame:
    """For each distinct ``(lat, lng, day)``: the latest usable observation up to the end of that UTC day.

    Ties go to the higher observation id, and nothing fills measures that
    the observation lacks. Observations are cut to one per place and day
    first, so the window of a place holds at most two rows per day.
    """
    seen = _measures(history).select("lat", "lng", utc_date("observed_at").alias("day"),
                                     F.struct("observed_at", "observation_id", *_stored_measures()).alias("o"))
    daily = seen.groupBy("lat", "lng", "day").agg(F.max("o").alias("o"))
    marks = daily.withColumn("asked", F.lit(False)).unionByName(wanted.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("lat", "lng").orderBy("day", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = marks.withColumn("o", F.last("o", ignorenulls=True).over(so_far)).where("asked")
    return found.select("lat", "lng", "day", "o.observed_at", *[F.col(f"o.{c}").alias(c) for c in MEASURES])


def enrich_customers(customers: DataFrame, observations: DataFrame) -> DataFrame:
    """Every customer with the stored measures of its exact (lat, lng) text.

    A left join: customers without a coordinate or without an observation
    keep their row with NULL measures. Spark chooses the join strategy from
    the runtime sizes (adaptive execution broadcasts the observations only
    when they are small).
    """
    obs = observations.select(
        F.col("lat").alias("_olat"), F.col("lng").alias("_olng"), *MEASURES)
    cond = ((F.col("lat") == F.col("_olat")) & (F.col("lng") == F.col("_olng"))
            & (F.col("lat") != "") & (F.col("lng") != ""))
    joined = customers.join(obs, cond, "left")
    return joined.select(*customers.columns, *MEASURES)


def customers_without_weather(enriched: DataFrame, observations: DataFrame) -> DataFrame:
    """Customers whose four measures are all NULL, with the reason."""
    empty = enriched.where(F.col("Temperature").isNull() & F.col("humidity").isNull()
                           & F.col("Pressure").isNull() & F.col("Wind_speed").isNull())
    keys = observations.select(F.col("lat").alias("_olat"), F.col("lng").alias("_olng"),
                               F.lit(True).alias("_has_obs"))
    j = empty.join(keys, (F.col("lat") == F.col("_olat")) & (F.col("lng") == F.col("_olng")), "left")
    reason = (F.when(~has_coordinate(), "no_coordinate")
              .when(F.col("_has_obs").isNull(), "no_observation")
              .otherwise("empty_measures"))
    return j.select("id", "lat", "lng", reason.alias("reason"))


def distinct_coordinates(customers: DataFrame) -> DataFrame:
    """Distinct non-empty (lat, lng) text pairs with the number of customers at each."""
    return (customers.where(has_coordinate()).groupBy("lat", "lng")
            .agg(F.count(F.lit(1)).alias("customers")))


def request_urls(customers: DataFrame, base: str) -> DataFrame:
    """One request URL per distinct customer coordinate, so each is looked up once."""
    coords = distinct_coordinates(customers)
    url = build_request_url(base, {"lat": F.col("lat"), "lon": F.col("lng")})
    return coords.select("lat", "lng", url.alias("url"), "customers")


def refresh_schedule(customers: DataFrame, observations: DataFrame, as_of, max_age_days: int) -> DataFrame:
    """Coordinates whose stored observation is missing or older than ``max_age_days``.

    ``as_of`` is a timestamp (Python datetime or Column).
    """
    coords = distinct_coordinates(customers)
    obs = observations.select("lat", "lng", "observed_at")
    j = coords.join(obs, ["lat", "lng"], "left")
    as_of_col = as_of if not hasattr(as_of, "isoformat") else F.lit(as_of).cast("timestamp")
    limit = as_of_col - F.make_interval(hours=F.lit(max_age_days * 24))
    reason = (F.when(F.col("observed_at").isNull(), "missing")
              .when(F.col("observed_at") < limit, "stale"))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("lat", "lng", "reason", "observed_at", "customers"))


# --- fetching and retrying lookups --------------------------------------------------


def fetch_for_coordinates(requests: DataFrame, fetch, partitions: int | None = None) -> DataFrame:
    """Calls the weather service once per request row (``lat``, ``lng``, ``url``).

    ``requests`` should hold one row per distinct coordinate (see
    ``request_urls``); ``partitions`` bounds how many calls run at once.
    """
    from tessera.sources.fetch import fetch_payloads

    src = requests.repartition(partitions) if partitions else requests
    landed = fetch_payloads(src, "url", fetch, keep=["lat", "lng", "url"])
    return landed.select("lat", "lng", "url", "http_status", "body", "error", "attempts",
                         F.col("fetched_at").alias("requested_at"))


def numbered_attempts(responses: DataFrame) -> DataFrame:
    """Recorded responses numbered per coordinate in request order (1 = first call)."""
    from pyspark.sql import Window

    w = Window.partitionBy("lat", "lng").orderBy("requested_at", "request_id")
    return responses.withColumn("attempt", F.row_number().over(w))


def replay_rounds(responses: DataFrame):
    """A round fetcher that answers round r with each coordinate's r-th recorded response.

    Useful to re-run a retry schedule over a landed response log (backfills,
    audits) without calling the service.
    """
    numbered = numbered_attempts(responses).select("lat", "lng", "attempt", "http_status", "body", "requested_at")

    def fetch_round(pending: DataFrame, round_no: int) -> DataFrame:
        answered = numbered.where(F.col("attempt") == round_no).drop("attempt")
        return pending.join(answered, ["lat", "lng"], "inner")

    return fetch_round


def retry_lookups(spark, pending: DataFrame, fetch_round, max_rounds: int, work_path: str) -> DataFrame:
    """Looks coordinates up in rounds until each has a usable response or the rounds run out.

    Each round calls ``fetch_round(pending, round_no)`` for the coordinates
    still pending and lands its responses in a new folder under ``work_path/responses``. The
    pending set of the next round is cut from its lineage with
    ``DataFrame.checkpoint()`` (in the cluster's ``spark.checkpoint.dir``),
    so a long schedule never grows one huge plan. The loop on the driver
    runs at most ``max_rounds`` times; every round is a Spark job over the
    whole pending set.

    Output, one row per starting coordinate: ``lat``, ``lng``, ``attempts``
    (responses received), ``resolved_round`` (round of the first usable
    response, NULL if none), ``http_status`` and ``requested_at`` of the last
    response, and ``usable``.
    """
    from tessera.plans.layout import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark, fallback=f"{work_path}/_checkpoints")
    start = pending.select("lat", "lng").distinct().checkpoint(eager=True)
    current = start
    responses_path = f"{work_path}/responses/{uuid.uuid4().hex}"
    for round_no in range(1, max_rounds + 1):
        answered = fetch_round(current, round_no).select(
            "lat", "lng", "http_status", "body", "requested_at", F.lit(round_no).alias("round"))
        answered.write.mode("append").parquet(responses_path)
        landed = spark.read.parquet(responses_path).where(F.col("round") == round_no)
        ok = usable_responses(landed).select("lat", "lng")
        current = current.join(ok, ["lat", "lng"], "left_anti").checkpoint(eager=True)
        if current.isEmpty():
            break
    landed = spark.read.parquet(responses_path)
    marked = landed.withColumn("_ok", (F.col("http_status") == 200) & F.coalesce(
        F.json_object_keys("body").isNotNull(), F.lit(False)))
    summary = marked.groupBy("lat", "lng").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.when(F.col("_ok"), F.col("round"))).alias("resolved_round"),
        F.max_by(F.struct("http_status", "requested_at"), F.col("round")).alias("_last"))
    out = start.join(summary, ["lat", "lng"], "left")
    return out.select("lat", "lng", F.coalesce("attempts", F.lit(0)).alias("attempts"), "resolved_round",
                      F.col("_last.http_status").alias("http_status"),
                      F.col("_last.requested_at").alias("requested_at"),
                      F.col("resolved_round").isNotNull().alias("usable"))

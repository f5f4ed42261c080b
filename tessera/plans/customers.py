"""Customer dimension from the customer API's JSON payloads.

Each landed payload is one page of users as a JSON array. Pages are
fetched repeatedly over time, so a user id appears in several payloads;
the dimension keeps the latest version of each id and the history job
keeps every change with its validity period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.payloads import explode_json_array, is_json_array

ELEMENT_FIELDS = ("struct<name string, username string, email string, phone string, website string, "
                  "address string, company string>")
ADDRESS_FIELDS = "struct<street string, suite string, city string, zipcode string, geo string>"
GEO_FIELDS = "struct<lat string, lng string>"
COMPANY_FIELDS = "struct<name string>"

PROFILE_COLUMNS = ["name", "username", "email", "city", "lat", "lng"]
DIMENSION_COLUMNS = ["id", *PROFILE_COLUMNS]


def usable_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads answered with status 200 whose body is a complete JSON array."""
    return payloads.where((F.col("http_status") == 200) & is_json_array("body"))


def user_elements(payloads: DataFrame) -> DataFrame:
    """One flat row per user element of every usable payload, repeats included.

    Each element is parsed on its own, and nested objects level by level with
    every leaf read as text, so a field of an unexpected type only empties
    itself. ``id`` is the element's JSON number (NULL if absent, null or not
    a whole number). Strings are the JSON values, unchanged.
    """
    elements = explode_json_array(usable_payloads(payloads), "body", ["payload_id", "fetched_at"])
    el = F.col("element")
    parsed = elements.select(
        "payload_id", "fetched_at", F.col("element_no").cast("int").alias("element_no"),
        F.from_json(el, "struct<id bigint>")["id"].alias("id"),
        F.from_json(el, ELEMENT_FIELDS).alias("u"),
    )
    address = F.from_json(F.col("u.address"), ADDRESS_FIELDS)
    with_address = parsed.withColumn("a", address)
    geo = F.from_json(F.col("a.geo"), GEO_FIELDS)
    company = F.from_json(F.col("u.company"), COMPANY_FIELDS)
    return with_address.select(
        "payload_id", "fetched_at", "element_no", "id",
        F.col("u.name").alias("name"), F.col("u.username").alias("username"),
        F.col("u.email").alias("email"),
        F.col("a.street").alias("street"), F.col("a.suite").alias("suite"),
        F.col("a.city").alias("city"), F.col("a.zipcode").alias("zipcode"),
        geo["lat"].alias("lat"), geo["lng"].alias("lng"),
        F.col("u.phone").alias("phone"), F.col("u.website").alias("website"),
        company["name"].alias("company_name"),
    )


def user_versions(payloads: DataFrame) -> DataFrame:
    """User elements that carry a numeric id, with the order key of their version."""
    return (user_elements(payloads).where(F.col("id").isNotNull())
            .select("id", *PROFILE_COLUMNS, "fetched_at", "payload_id", "element_no"))


def customer_dimension(payloads: DataFrame) -> DataFrame:
    """The latest version of every user id: seven flat columns.

    Latest means the payload fetched last, ties to the higher payload id,
    then the later element within the payload. One aggregation (the maximum
    of a struct led by that order) keeps only one row per id and combines
    partially before the shuffle, so an id repeated in many payloads costs no
    extra shuffle data.
    """
    versions = user_versions(payloads)
    newest = F.max(F.struct("fetched_at", "payload_id", "element_no", *PROFILE_COLUMNS))
    latest = versions.groupBy("id").agg(newest.alias("v"))
    return latest.select("id", *[F.col(f"v.{c}").alias(c) for c in PROFILE_COLUMNS])


def email_conflicts(customers: DataFrame) -> DataFrame:
    """Normalised emails (trimmed, lower-cased) held by two or more distinct ids."""
    # Lower-casing letter by letter: these two letters otherwise depend on their place or become two.
    norm = F.lower(F.translate(F.trim(F.col("email")), "Σİ", "σi"))
    pairs = (customers.where(F.col("email").isNotNull())
             .select(norm.alias("email_normalised"), "id").distinct())
    grouped = pairs.groupBy("email_normalised").agg(
        F.count(F.lit(1)).alias("customers"), F.sort_array(F.collect_list("id")).alias("ids"))
    return grouped.where(F.col("customers") >= 2)


def profile_history(versions: DataFrame) -> DataFrame:
    """Change history of each id's profile: one row per run of equal consecutive versions.

    Versions of one id are ordered by fetched_at, payload_id and position;
    a row starts wherever the profile differs from the previous version
    (NULLs equal), so a profile that comes back after a change opens a new
    row. ``valid_to`` is the next row's ``valid_from``. The window is per id,
    and an id has one version per fetch of its page, so no task holds more
    than one user's versions.
    """
    order = ["fetched_at", "payload_id", "element_no"]
    w = Window.partitionBy("id").orderBy(*order)
    prev = F.lag(F.struct(*PROFILE_COLUMNS)).over(w)
    starts = (versions.withColumn("_prev", prev)
              .where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.struct(*PROFILE_COLUMNS)))
              .drop("_prev"))
    w2 = Window.partitionBy("id").orderBy(*order)
    nxt = F.lead("fetched_at").over(w2)
    return starts.select(
        "id", *PROFILE_COLUMNS,
        F.col("fetched_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        "payload_id", "element_no",
    )


HISTORY_COLUMNS = ["id", *PROFILE_COLUMNS, "valid_from", "valid_to", "is_current"]


HISTORY_BUCKETS = 256


def _id_bucket(col: str = "id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(HISTORY_BUCKETS)).cast("int")


def merge_payload_history(spark, payloads: DataFrame, path: str) -> DataFrame:
    """Merges payloads not seen before into the stored versions and republishes the history.

    Every user version is kept (``<path>/versions``, one batch per payload),
    so a payload arriving late or out of order still lands in the right
    place of its ids' histories. The published history (``<path>/history``)
    is divided by a hash bucket of the id; a merge recomputes and replaces
    only the buckets of the ids it touched, so the cost follows the batch,
    not the whole customer base, and histories read before stay readable.
    Payloads are logged as merged only after that, so a stopped merge is
    repeated in full.
    """
    from tessera.operators.merge import KeyedStore
    from tessera.operators.parts import ReplaceableParts

    store = KeyedStore(spark, f"{path}/versions", key=("id", "fetched_at", "payload_id", "element_no"),
                       order=(), batch_col="payload_id", insert_only=True)
    log = store.committed_batches()
    fresh = payloads
    if log is not None:
        fresh = payloads.join(log.select(F.col("batch_id").alias("_b")),
                              F.col("payload_id").cast("string") == F.col("_b"), "left_anti")
    versions = user_versions(fresh)
    # At most HISTORY_BUCKETS small integers, taken before the merge logs the batches.
    touched = [r[0] for r in versions.select(_id_bucket().alias("b")).distinct().collect()]
    store.merge_rows(versions)
    history = ReplaceableParts(spark, f"{path}/history", "id_bucket")
    if touched:
        stored = store.versions().select(versions.columns).withColumn("id_bucket", _id_bucket())
        if history.read() is not None:
            stored = stored.where(F.col("id_bucket").isin(touched))
        rebuilt = profile_history(stored.drop("id_bucket")).select(*HISTORY_COLUMNS)
        history.replace(rebuilt.withColumn("id_bucket", _id_bucket()))
    if not fresh.isEmpty():
        store.log_batches(fresh.select(F.col("payload_id").cast("string").alias("batch_id")).distinct())
    published = history.read()
    if published is None:
        return spark.createDataFrame([], "id bigint, name string, username string, email string, city string, "
                                         "lat string, lng string, valid_from timestamp, valid_to timestamp, "
                                         "is_current boolean")
    return published.select(*HISTORY_COLUMNS)

"""Producer side: map targets, captured responses, record extraction and visit status.

A page visit captures responses in arrival order (`seq`). Traffic responses
have a url containing the endpoint pattern; the last one of a visit is chosen
before its body is checked, with no fallback (a broken last response yields
nothing). Bodies are parsed once into a VARIANT; record arrays keep only their
object elements, so a null or scalar element skips itself, not the response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.feeds import ALERTS, JAMS, SLOW_SPEED_KMH, TRAFFIC_URL_PATTERN, Feed
from roadpulse.functions.jsonvalues import parse_fields, whole_variant
from roadpulse.functions.text import unicode_trim
from roadpulse.functions.timefmt import truncate_millis
from roadpulse.session import accept_repeated_keys

RECORD_ORDER = ["captured_at", "visit_id", "position"]
CAPTURE_COLUMNS = ["visit_id", "seq", "captured_at", "url", "body"]


# ---- targets -------------------------------------------------------------------------------


def clean_targets(targets: DataFrame) -> DataFrame:
    """Targets with a non-empty url and city (tested before trimming), then trimmed.

    A city made only of spaces passes the test and becomes ''. Repeats are kept.
    """
    url, city = F.col("url"), F.col("city")
    keep = url.isNotNull() & (url != "") & city.isNotNull() & (city != "")
    return targets.where(keep).select(unicode_trim(url).alias("url"), unicode_trim(city).alias("city"))


def target_coverage(targets: DataFrame, visits: DataFrame) -> DataFrame:
    """Per distinct target (url, city): visits to its url and the last visit time.

    Visits are aggregated per url before the join, so the join sees one row per
    visited url whatever the number of visits.
    """
    per_url = visits.groupBy(F.col("target_url").alias("url")).agg(
        F.count(F.lit(1)).alias("visits"), F.max("started_at").alias("last_visit")
    )
    return (
        targets.select("url", "city")
        .distinct()
        .join(per_url, on="url", how="left")
        .select("url", "city", F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"), "last_visit")
    )


# ---- responses ----------------------------------------------------------------------------


def matching(captures: DataFrame, pattern: str = TRAFFIC_URL_PATTERN) -> DataFrame:
    """Responses whose url contains the pattern, case-sensitively; a null url never matches."""
    return captures.where(F.col("url").contains(pattern))


def last_response(matching_rows: DataFrame) -> DataFrame:
    """Per visit, the matching response with the greatest seq, whatever its body or time."""
    return (
        matching_rows.groupBy("visit_id")
        .agg(F.max_by(F.struct(*CAPTURE_COLUMNS), "seq").alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in CAPTURE_COLUMNS])
    )


def _bodies(responses: DataFrame) -> Column:
    """An array of the parsed body, empty if it isn't one JSON value.

    Of a repeated key the last value counts. Variants reject such objects by default, so a session that wasn't
    made by `build_session` gets the setting that accepts them.
    """
    accept_repeated_keys(responses.sparkSession)
    return whole_variant(F.col("body"))


def with_payload(responses: DataFrame) -> DataFrame:
    """Adds `payload`, the body parsed as strict JSON into a VARIANT (null when invalid)."""
    return responses.withColumn("payload", F.get(_bodies(responses), F.lit(0)))


def object_payloads(responses: DataFrame) -> DataFrame:
    """Responses whose body is a JSON object, with the object as `payload`.

    Other bodies explode to no row. A filter would be pushed below the parse and repeat it.
    """
    return responses.withColumn("payload", F.explode(F.filter(_bodies(responses), payload_is_object)))


def payload_is_object(payload: Column) -> Column:
    return F.coalesce(F.try_variant_get(payload, "$", "map<string,variant>").isNotNull(), F.lit(False))


def member_array(payload: Column, member: str) -> Column:
    """The member as an array of variants, or null when missing or not an array."""
    return F.try_variant_get(payload, f"$.{member}", "array<variant>")


def _objects(payload: Column, member: str) -> Column:
    arr = member_array(payload, member)
    return F.filter(arr, lambda e: F.try_variant_get(e, "$", "map<string,variant>").isNotNull())


def object_elements(payload: Column, member: str) -> Column:
    """JSON text of the object elements of an array member (other elements skipped)."""
    return F.transform(_objects(payload, member), lambda e: F.to_json(e))


def is_number(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return ~kind.isin("STRING", "BOOLEAN", "VOID") & ~kind.startswith("OBJECT") & ~kind.startswith("ARRAY")


def payload_falsy(payload: Column, body: Column) -> Column:
    """True when the body is not valid JSON or is a falsy JSON value: null, false, 0 or ""."""
    kind = F.schema_of_variant(payload)
    return (
        body.isNull()
        | payload.isNull()
        | F.coalesce(F.is_variant_null(payload), F.lit(False))
        | ((kind == "BOOLEAN") & ~F.try_variant_get(payload, "$", "boolean"))
        | ((kind == "STRING") & (F.try_variant_get(payload, "$", "string") == ""))
        | (is_number(payload) & (F.try_variant_get(payload, "$", "double") == 0))
    )


def valid_payload(last: DataFrame) -> DataFrame:
    """Last responses whose body is a JSON object, with which record arrays it holds."""
    p = F.col("payload")
    return (
        object_payloads(last)
        .select(
            "visit_id",
            "seq",
            "captured_at",
            member_array(p, "jams").isNotNull().alias("has_jams"),
            member_array(p, "alerts").isNotNull().alias("has_alerts"),
        )
    )


def _element_schema(feed: Feed) -> T.StructType:
    return T.StructType([T.StructField(f.payload, f.dtype) for f in feed.fields if f.payload])


def extract(last: DataFrame, feed: Feed) -> DataFrame:
    """Flat records of the feed from each last response, stamped with the capture time (ms).

    Columns are the feed's stored columns plus `captured_at`, `visit_id` and `position`, which order the records.
    An element's fields are exploded, as a filter on them would be pushed below their parse and repeat it.
    """
    p = F.col("payload")
    elements = (
        object_payloads(last)
        .select(
            "visit_id",
            "captured_at",
            F.posexplode(object_elements(p, feed.payload_array)).alias("position", "element"),
        )
        .select(*RECORD_ORDER, F.explode(F.array(parse_fields(F.col("element"), _element_schema(feed)))).alias("e"))
    )
    cols = [
        (truncate_millis("captured_at") if f.stored == "timestamp" else F.col(f"e.{f.payload}")).alias(f.stored)
        for f in feed.fields
    ]
    return elements.select(*cols, *RECORD_ORDER)


def yielded_ids(last: DataFrame) -> DataFrame:
    """Ids of the jams and alerts in each last response, from one parse of its body: visit_id, kind, id."""
    p = F.col("payload")
    kinds = F.array(*[
        F.struct(F.lit(feed.kind).alias("kind"), object_elements(p, feed.payload_array).alias("elements"))
        for feed in (JAMS, ALERTS)
    ])
    element_id = parse_fields(F.col("element"), T.StructType([T.StructField("id", T.StringType())]))["id"]
    return (
        object_payloads(last)
        .select("visit_id", F.explode(kinds).alias("k"))
        .select("visit_id", "k.kind", F.explode("k.elements").alias("element"))
        .select("visit_id", "kind", element_id.alias("id"))
        .where(F.col("id").isNotNull())
    )


def unique_yield(visits: DataFrame, ids: DataFrame) -> DataFrame:
    """Per target url: its visits, the distinct jams and alerts they yielded, and those no other target yielded.

    An id seen by many targets shrinks to one row per target before it is counted.
    """
    seen = ids.join(visits.select("visit_id", "target_url"), "visit_id").select("kind", "id", "target_url").distinct()
    only = seen.groupBy("kind", "id").agg(F.count("*").alias("n"), F.min("target_url").alias("target_url")).where("n = 1")

    def tally(rows: DataFrame, what: str) -> DataFrame:
        return rows.select("target_url", F.lit(what).alias("what") if what == "visits" else F.concat(F.lit(what), "kind").alias("what"))

    tallies = tally(visits, "visits").unionByName(tally(seen, "")).unionByName(tally(only, "only_"))
    columns = {"visits": "visits", "jams": "jam", "only_jams": "only_jam", "alerts": "alert", "only_alerts": "only_alert"}
    return tallies.groupBy("target_url").agg(*[
        F.count(F.when(F.col("what") == what, 1)).alias(name) for name, what in columns.items()])


def visit_status(visits: DataFrame, last: DataFrame) -> DataFrame:
    """Per page visit: what its capture yielded, and how many jams and alerts it gave.

    no_response: no traffic response; invalid_json: null, invalid or falsy body;
    ok: an object whose 'alerts' member is an array; no_alerts: anything else.
    The record counts are the object elements of the last response's arrays
    (what `extract` yields), taken in the same pass as the status, so the
    responses are scanned and shuffled once.
    """
    p = F.col("payload")

    def records(member: str) -> Column:
        return F.when(payload_is_object(p), F.coalesce(F.size(_objects(p, member)), F.lit(0))).otherwise(0)

    per_visit = with_payload(last).select(
        "visit_id",
        F.when(payload_falsy(p, F.col("body")), F.lit("invalid_json"))
        .when(payload_is_object(p) & member_array(p, "alerts").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("no_alerts"))
        .alias("status"),
        records(JAMS.payload_array).alias("jams"),
        records(ALERTS.payload_array).alias("alerts"),
    )
    return (
        visits.select("visit_id")
        .join(per_visit, "visit_id", "left")
        .select(
            "visit_id",
            F.coalesce("status", F.lit("no_response")).alias("status"),
            F.coalesce("jams", F.lit(0)).cast("bigint").alias("jams"),
            F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"),
        )
    )


def yield_by_city(visits: DataFrame, status: DataFrame) -> DataFrame:
    """Per page-visit city (exact text): visits by status and records yielded."""
    s = F.col("status")

    def n(label: str) -> Column:
        return F.count(F.when(s == label, F.lit(1))).alias(label)

    return (
        visits.select("visit_id", "city")
        .join(status, "visit_id")
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            n("ok"),
            n("no_alerts"),
            n("invalid_json"),
            n("no_response"),
            F.sum("jams").alias("jams"),
            F.sum("alerts").alias("alerts"),
        )
    )


def field_census(matching_rows: DataFrame) -> DataFrame:
    """Per record kind and element key: elements carrying it and responses with such an element."""
    p = F.col("payload")
    kinds = F.array(
        *[
            F.struct(F.lit(feed.kind).alias("kind"), object_elements(p, feed.payload_array).alias("elements"))
            for feed in (JAMS, ALERTS)
        ]
    )
    per_element = (
        object_payloads(matching_rows)
        .select("visit_id", "seq", F.explode(kinds).alias("k"))
        .select("visit_id", "seq", "k.kind", F.explode("k.elements").alias("element"))
        .select("visit_id", "seq", "kind", F.explode(F.json_object_keys("element")).alias("field"))
    )
    per_response = per_element.groupBy("kind", "field", "visit_id", "seq").agg(F.count(F.lit(1)).alias("n"))
    return per_response.groupBy("kind", "field").agg(
        F.sum("n").alias("elements"), F.count(F.lit(1)).alias("responses")
    )


def _cell(point: Column, axis: str, per_degree: int) -> Column:
    """The grid cell of a coordinate, from the decimal number as written; null if it isn't a number."""
    value = F.try_variant_get(point, f"$.{axis}", "variant")
    return F.when(is_number(value), F.floor(F.try_variant_get(value, "$", "decimal(30,18)") * F.lit(per_degree))).cast("bigint")


def heatmap(last: DataFrame, per_degree: int = 100) -> DataFrame:
    """Distinct jams, slow jams and alerts per grid cell of 1 / `per_degree` degrees.

    A jam lies in each cell that holds a point of its line, an alert in that of its location. An id that many captures
    repeat in a cell shrinks to one row before it is counted.
    """
    p, e = F.col("payload"), F.col("element")
    kinds = F.array(*[
        F.struct(F.lit(feed.kind).alias("kind"), _objects(p, feed.payload_array).alias("elements")) for feed in (JAMS, ALERTS)])
    fields = parse_fields(F.to_json(e), T.StructType([T.StructField("id", T.StringType()), T.StructField("speedKMH", T.DoubleType())]))
    points = F.when(F.col("kind") == JAMS.kind, member_array(e, "line")).otherwise(F.array(F.try_variant_get(e, "$.location", "variant")))
    cells = F.transform(points, lambda q: F.struct(
        _cell(q, "x", per_degree).alias("cell_x"), _cell(q, "y", per_degree).alias("cell_y")))
    placed = (
        object_payloads(last).select(F.explode(kinds).alias("k")).select("k.kind", F.explode("k.elements").alias("element"))
        .select("kind", fields.alias("f"), F.explode(cells).alias("c"))
        .where(F.col("f.id").isNotNull() & F.col("c.cell_x").isNotNull() & F.col("c.cell_y").isNotNull())
    )
    slow = F.coalesce(F.col("f.speedKMH") < SLOW_SPEED_KMH, F.lit(False))
    each = placed.groupBy("c.cell_x", "c.cell_y", "kind", F.col("f.id").alias("id")).agg(F.max(slow).alias("slow"))
    jam = F.col("kind") == JAMS.kind
    return each.groupBy("cell_x", "cell_y").agg(
        F.count_if(jam).alias("jams"), F.count_if(jam & F.col("slow")).alias("slow_jams"), F.count_if(~jam).alias("alerts"))

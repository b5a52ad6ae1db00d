"""Build and assemble captures: the request, response and metadata of one fetch, stored as separate WARC records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.frames import content_hash, salted_left_join
from docktide.storage import materialize_lookup_table, materialize

RESPONSE_TYPES = ["response", "revisit", "resource"]
COMPANION_TYPES = ["request", "metadata"]
# The standard WARC profile for a revisit that refers to an earlier record with the same payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"
RESPONSE_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
HOST_AND_TARGET_PATTERN = r"^\w+://(?:[^/?#\s]*@)?([^/?#\s]*)/?([^#\s]*)"


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 1000, date: str = UNKNOWN_DATE
) -> DataFrame:
    """Build three WARC records per ``(page_id, url, html)`` row: a request, a response or revisit, and metadata.

    The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the largest ``page_id`` (and any ties) becomes the response, and the rest become revisit
    records with no payload. Null ids sort lowest. The metadata record stores the page id. Record ids are derived from
    the row's values, so task retries and duplicate rows produce identical records.
    """
    html = F.coalesce("html", F.lit(""))
    normalized = pages.select(
        "page_id",
        F.coalesce("url", F.lit(UNKNOWN_URL)).alias("url"),
        html.alias("html"),
    )
    hashed = normalized.withColumn("content", content_hash("html"))
    keyed_pages = hashed.withColumn(
        "capture", F.sha2(F.to_json(F.struct("page_id", "url", "content")), 256)
    )

    large_pages = materialize(
        keyed_pages.filter(F.octet_length("html") >= min_revisit_bytes).drop("html")
    )
    originals = large_pages.groupBy("content").agg(
        F.max(F.struct("page_id", "url", "capture")).alias("original")
    )
    with_originals = salted_left_join(
        large_pages, originals, "content", spread_by="capture"
    )
    revisits = with_originals.filter(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    ).select("capture", "original")
    captures = keyed_pages.join(
        materialize_lookup_table(revisits.distinct()), "capture", "left"
    )
    return captures.select(
        F.inline(F.array(_build_request(date), _build_response(date), _metadata(date)))
    )


def extract_page_id(metadata: Column) -> Column:
    """Extract the page id that ``build_page_records`` wrote to a capture's metadata records."""
    fields = F.array_join(
        F.transform(metadata, lambda record: record.payload.cast("string")), ""
    )
    return F.regexp_extract(fields, r"(?m)^page-id: (\S+)", 1).try_cast("long")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture, with its ``response`` and its ``requests`` and ``metadata`` sorted by record id.

    Each record is a struct of all input columns, so drop the payloads first if they are not needed. The input must
    include ``record_type``, ``record_id`` and ``concurrent_to``. A companion (request or metadata) record belongs to a
    response, revisit or resource if either references the other in ``concurrent_to``, or if the companion references
    a record that is directly linked in that way. Linked records may be in different files.

    Every response produces a row, including duplicates. Companions are deduplicated, and an orphaned companion
    produces a row with a null response. Other record types are dropped.
    """
    record_struct = F.struct("*")
    keyed_records = records.filter(
        F.col("record_type").isin(*RESPONSE_TYPES, *COMPANION_TYPES)
    ).select(
        record_struct.alias("record"),
        F.col("record_type").isin(RESPONSE_TYPES).alias("is_response"),
        content_hash(F.coalesce("record_id", F.to_json(record_struct))).alias("key"),
        F.transform(
            F.array_compact("concurrent_to"), lambda record_id: content_hash(record_id)
        ).alias("named"),
        F.monotonically_increasing_id().alias("row"),
    )
    materialized = materialize(keyed_records)
    responses = (
        materialized.filter("is_response")
        .select("key", "row", "record")
        .toDF("capture", "row", "response")
    )
    companions = (
        materialized.filter("not is_response")
        .select("key", "record")
        .dropDuplicates(["key"])
    )

    def collect_sorted(warc_type: str) -> Column:
        collected = F.collect_list(
            F.when(F.col("record.record_type") == warc_type, F.col("record"))
        )
        return F.array_sort(
            collected,
            lambda left, right: F.when(left.record_id < right.record_id, -1).otherwise(
                1
            ),
        )

    memberships = _capture_candidates(materialized).join(
        responses.select("capture").distinct(), "capture"
    )
    assigned = companions.join(memberships, "key", "left").withColumn(
        "is_orphan", F.col("capture").isNull()
    )
    grouped = assigned.groupBy(
        F.coalesce("capture", "key").alias("capture"), "is_orphan"
    )
    companion_lists = materialize(
        grouped.agg(
            collect_sorted("request").alias("requests"),
            collect_sorted("metadata").alias("metadata"),
        )
    )
    with_companions = salted_left_join(
        responses, companion_lists.filter("not is_orphan"), "capture", spread_by="row"
    )
    captures = with_companions.unionByName(
        companion_lists.filter("is_orphan"), allowMissingColumns=True
    )
    return captures.select(
        "response",
        *(F.coalesce(name, F.array()).alias(name) for name in ("requests", "metadata"))
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``: the response and metadata of the capture that a revisit refers to, or null if there is none."""
    materialized = materialize(
        captures.withColumn("row", F.monotonically_increasing_id())
    )
    target_id = F.when(
        F.col("response.record_type") == "revisit", F.col("response.refers_to")
    )
    originals = materialized.select(
        "response.record_id", F.struct("response", "metadata")
    ).toDF("target", "original")
    revisits = materialized.filter(target_id.isNotNull()).withColumn(
        "target", target_id
    )
    resolved = salted_left_join(
        revisits, originals.dropDuplicates(["target"]), "target", spread_by="row"
    )
    all_captures = materialized.filter(target_id.isNull()).unionByName(
        resolved, allowMissingColumns=True
    )
    return all_captures.select(*captures.columns, "original")


def _capture_candidates(keyed_records: DataFrame) -> DataFrame:
    """Return candidate ``(key, capture)`` pairs that are one or two ``concurrent_to`` hops apart."""
    references = keyed_records.select(
        "is_response", "key", F.explode("named").alias("named")
    )
    companion_refs = (
        references.filter("not is_response").select("key", "named").distinct()
    )
    direct = companion_refs.union(
        references.filter("is_response").select("named", "key")
    ).toDF("key", "capture")
    indirect = companion_refs.join(direct.toDF("named", "capture"), "named").select(
        "key", "capture"
    )
    return direct.union(indirect).distinct()


def _record_id(capture: Column | str, warc_type: str) -> Column:
    """Derive a name-based UUID from the capture key and record type."""
    digest = F.md5(F.concat(capture, F.lit(warc_type)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_record(
    warc_type: str,
    date: str,
    content_type: str,
    headers: dict[str, Column] | None = None,
    **overrides: Column
) -> Column:
    headers = {
        "WARC-Date": F.lit(date),
        "Content-Type": F.lit(content_type),
        **(headers or {}),
    }
    fields = {
        "record_type": F.lit(warc_type),
        "record_id": _record_id("capture", warc_type),
        "refers_to": F.lit(None).cast("string"),
        "target_uri": F.col("url"),
        "concurrent_to": F.array(_record_id("capture", "response")),
        "headers": F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())),
        "http_head": F.lit(None),
        "payload": F.lit(""),
    } | overrides
    binary_fields = {
        name: fields[name].cast("binary") for name in ("http_head", "payload")
    }
    return F.struct(
        *(value.alias(name) for name, value in (fields | binary_fields).items())
    )


def _build_request(date: str) -> Column:
    host, target = (
        F.regexp_extract("url", HOST_AND_TARGET_PATTERN, group) for group in (1, 2)
    )
    http_head = F.format_string("GET /%s HTTP/1.1\r\nHost: %s\r\n\r\n", target, host)
    return _build_record(
        "request", date, "application/http;msgtype=request", http_head=http_head
    )


def _build_response(date: str) -> Column:
    is_revisit = F.col("original").isNotNull()
    headers = {
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("html")),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
    }
    return _build_record(
        "response",
        date,
        "application/http;msgtype=response",
        headers,
        record_type=F.when(is_revisit, "revisit").otherwise("response"),
        refers_to=_record_id("original.capture", "response"),
        concurrent_to=F.array().cast("array<string>"),
        http_head=F.format_string(RESPONSE_HEAD, F.octet_length("html")),
        payload=F.when(is_revisit, "").otherwise(F.col("html")),
    )


def _metadata(date: str) -> Column:
    fields = F.concat_ws("", F.lit("page-id: "), "page_id", F.lit("\r\n"))
    return _build_record("metadata", date, "application/warc-fields", payload=fields)

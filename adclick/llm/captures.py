"""Convert web pages to WARC records, and group WARC records into one nested row per capture."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    format_string,
    get,
    inline,
    isnull,
    length,
    lit,
    md5,
    min_by,
    pmod,
    regexp_extract,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from adclick.llm.components import connected_components
from adclick.llm.warc import RECORD_SCHEMA
from adclick.sources.scratch import materialize

# WARC profile URI for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def build_record(**fields: Column | str) -> Column:
    """Build a `RECORD_SCHEMA` struct. Omitted fields are null, and strings are literals."""
    return struct(
        *(
            lit(fields.get(field.name)).cast(field.dataType).alias(field.name)
            for field in RECORD_SCHEMA
        )
    )


def record_id(*key_cols: Column | str) -> Column:
    """Build a record id as a name-based UUID, so that task retries write the same ids."""
    digest = md5(to_json(struct(*key_cols)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 100
) -> DataFrame:
    """Build two records per (page_id, url, html) row: a response, and metadata with the page_id.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest page_id keeps the
    payload and the others become revisits of it. Null ids sort last, and ties are broken by url.
    Null html is treated as empty and a null url as `about:blank`. Duplicate rows produce duplicate
    records with the same ids. Other columns are ignored, and empty input gives empty output.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    df = pages.select("page_id", url.alias("url"), payload.alias("payload"))
    df = df.withColumn("digest", sha2("payload", 256))
    df = df.withColumn("id", record_id("page_id", "url", "digest"))

    # Compare payloads by digest. Only the revisits are joined back, with the record id as the join
    # key, so a heavily duplicated payload does not skew a single task.
    digests = df.filter(length("payload") >= min_revisit_bytes).drop("payload")
    digests = materialize(digests, "payload-digests")
    original_id = min_by("id", struct(isnull("page_id"), "page_id", "url")).alias(
        "original"
    )
    duplicates = (
        digests.groupBy("digest")
        .agg(original_id, count("*").alias("n"))
        .filter("n > 1")
    )
    revisits = digests.join(materialize(duplicates, "originals"), "digest").filter(
        "id != original"
    )
    revisits = materialize(revisits.select("id", "original").distinct(), "revisits")

    is_original = isnull("original")
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    common_fields = {"date": date, "target_uri": col("url")}
    response = build_record(
        record_type=when(is_original, "response").otherwise("revisit"),
        record_id=col("id"),
        refers_to=col("original"),
        profile=when(~is_original, _IDENTICAL_PAYLOAD_PROFILE),
        payload_digest=concat(lit("sha256:"), "digest"),
        content_type="application/http;msgtype=response",
        http_head=format_string(_HTTP_HEAD, length("payload")),
        payload=when(is_original, col("payload")),
        **common_fields,
    )
    metadata = build_record(
        record_type="metadata",
        record_id=record_id("id"),
        concurrent_to=array("id"),
        content_type="application/warc-fields",
        payload=concat(lit("page-id: "), col("page_id").cast("string"), lit("\r\n")),
        **common_fields,
    )
    return df.join(revisits, "id", "left").select(inline(array(response, metadata)))


def extract_page_id(metadata: Column) -> Column:
    """Return the page_id from an array of `build_page_records` metadata records, or null."""
    warc_fields = array_join(metadata["payload"].cast("array<string>"), "\n")
    return regexp_extract(warc_fields, r"(?m)^page-id: (-?\d+)", 1).try_cast("long")


def assemble_captures(records: DataFrame, max_records: int = 1_000) -> DataFrame:
    """Return one row per capture: capture_id, part, request, response, metadata and others.

    A capture is a connected component of records linked by WARC-Concurrent-To, in either direction
    and across files, and is identified by its smallest id. Each record is a struct of all the
    columns of `records`, so drop unneeded columns first. `response` is a response, revisit or
    resource record. `request` and `response` are null if missing; if there are several, the one
    with the smallest id is used and the rest go in `others`. Records are deduplicated, and those
    without an id are keyed by a content hash. A capture of over `max_records` records is split by
    hash into rows of about that size, numbered by `part`. Empty input gives empty output.
    """
    packed_df = records.select(struct("*").alias("record"))
    fallback_id = concat(lit("~"), md5(to_json("record")))
    nodes = packed_df.withColumn("node", coalesce("record.record_id", fallback_id))
    nodes = materialize(nodes, "records")
    edges = nodes.select(
        "node", explode("record.concurrent_to").alias("other")
    ).dropna()
    roots = connected_components(edges)

    sizes = roots.groupBy("root").agg(
        ceil((count("*") + 1) / max_records).alias("n_parts")
    )
    oversized = materialize(sizes.filter("n_parts > 1"), "crowded-captures")
    members = nodes.join(roots.join(oversized, "root", "left"), "node", "left")
    captures = members.groupBy(
        coalesce("root", "node").alias("capture_id"),
        pmod(xxhash64("node"), coalesce("n_parts", lit(1))).alias("part"),
    ).agg(sort_array(collect_set(struct("node", "record")))["record"].alias("records"))

    def filter_by_type(*types: str) -> Column:
        return F.filter("records", lambda record: record["record_type"].isin(*types))

    request = get(filter_by_type("request"), 0)
    response = get(filter_by_type("response", "revisit", "resource"), 0)
    selected_records = concat(array(request, response), filter_by_type("metadata"))
    return captures.select(
        "capture_id",
        "part",
        request.alias("request"),
        response.alias("response"),
        filter_by_type("metadata").alias("metadata"),
        array_except("records", selected_records).alias("others"),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add `original`: the response and metadata of the capture that stores the row's payload.

    Non-revisits resolve to themselves. A revisit of a missing record resolves to null.
    """
    df = materialize(captures, "captures")
    content = struct("response", "metadata")
    is_revisit = col("response.record_type").eqNullSafe("revisit")
    originals = df.select("response.record_id", content).toDF("wanted", "original")
    revisits = df.filter(is_revisit).withColumn("wanted", col("response.refers_to"))
    resolved_df = revisits.join(originals, "wanted", "left").drop("wanted")
    return (
        df.filter(~is_revisit).withColumn("original", content).unionByName(resolved_df)
    )

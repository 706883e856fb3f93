"""Write pages to WARC files with payload deduplication, and read the archives back."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.llm.joins import salted_join
from haulstream.llm.storage import qualify_path, stage
from haulstream.llm.warc_source import SCHEMA, WarcSource

# Standard WARC profile URI for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` with the session and enable predicate pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    # Spark resolves Python data sources through the thread's active session, not the DataFrame's own session.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    schema: str = SCHEMA,
    **options: object,
) -> DataFrame:
    """Read records matching ``where`` from a WARC file or folder, pushing the predicate down to the reader.

    See :mod:`haulstream.llm.warc_source` for columns and options. Spark 4.1 caches the predicates last pushed
    into a loaded Python data source and reapplies them to later scans. The returned DataFrame therefore blocks
    further pushdown, so it can safely be reused with different filters.
    """
    register(spark)
    reader = spark.read.format("warc").option(
        "minPartitions", spark.sparkContext.defaultParallelism
    )
    records = (
        reader.options(**options)
        .schema(schema)
        .load(qualify_path(spark, path))
        .where(where)
    )
    return records.select(F.inline(F.array(F.struct("*"))))


def archive_pages(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, **options: object
) -> None:
    """Append one WARC record per input row (``page_id``, ``url``, ``html``) to the folder at ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    and the others as revisits. Rows tied for that id are all responses, and null ids sort lowest. Null HTML becomes an
    empty payload, and a null id or URL omits the corresponding header. Empty input creates an empty folder.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    payload_groups = df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = stage(
        payload_groups.agg(
            F.count("*").alias("load"), F.max("page_id").alias("original")
        ).where("load > 1")
    )
    df = salted_join(df, duplicates, ["content"], ["page_id"], "left")

    is_original = F.col("page_id").eqNullSafe(F.col("original"))
    is_revisit = F.col("original").isNotNull() & ~is_original
    original_id = _record_id(F.col("original"), F.col("content"))
    records = df.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("warc_type"),
        F.when(is_original & F.col("original").isNotNull(), original_id).alias(
            "warc_record_id"
        ),
        F.when(is_revisit, original_id).alias("warc_refers_to"),
        F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("warc_profile"),
        F.col("url").alias("warc_target_uri"),
        F.col("page_id").alias("warc_page_id"),
        F.concat(F.lit("sha1:"), payload_digest(F.col("payload"))).alias(
            "warc_payload_digest"
        ),
        F.lit(200).alias("http_status"),
        F.create_map(F.lit("Content-Type"), F.lit("text/html; charset=utf-8")).alias(
            "http_headers"
        ),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    register(pages.sparkSession)
    records.write.format("warc").options(**options).mode("append").save(
        qualify_path(pages.sparkSession, path)
    )


def read_archived_pages(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Return one row per record written by :func:`archive_pages`, resolving each revisit to its response's payload.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (the response's page id), ``payload``,
    ``payload_bytes`` and ``payload_digest``. The last two are computed from the stored bytes. Set
    ``with_payloads=False`` to drop the payloads and avoid shuffling them.
    """

    def read_records(record_type: str, extra_fields: str) -> DataFrame:
        schema = f"warc_page_id long, warc_target_uri string, warc_type string, {extra_fields}"
        column_mapping = {
            "warc_page_id": "page_id",
            "warc_target_uri": "url",
            "warc_type": "record_type",
        }
        return read_warc(
            spark, path, F.col("warc_type") == record_type, schema
        ).withColumnsRenamed(column_mapping)

    payload_metadata = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": payload_digest(F.col("payload")),
    }
    responses = read_records(
        "response", "warc_record_id string, payload binary"
    ).withColumns(payload_metadata)
    responses = responses if with_payloads else responses.drop("payload")
    revisits = stage(
        read_records("revisit", "warc_refers_to string").withColumnRenamed(
            "warc_refers_to", "warc_record_id"
        )
    )
    revisit_counts = revisits.groupBy("warc_record_id").agg(F.count("*").alias("load"))
    originals = responses.drop("url", "record_type").withColumnRenamed(
        "page_id", "refers_to"
    )
    originals = stage(
        originals.join(stage(revisit_counts), "warc_record_id").dropDuplicates(
            ["warc_record_id"]
        )
    )
    resolved_revisits = salted_join(
        revisits, originals, ["warc_record_id"], ["page_id"], "left"
    )
    return resolved_revisits.unionByName(responses, allowMissingColumns=True).drop(
        "warc_record_id"
    )


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 digest in uppercase Base32. Every ten hex digits map to eight Base32 characters."""
    hex_digest = F.sha1(payload)
    groups = [
        F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    letters = string.ascii_uppercase
    return F.translate(
        F.concat(*groups), string.digits + letters[:22], letters + "234567"
    )


def _record_id(page_id: Column, content_hash: Column) -> Column:
    """Build a deterministic, name-based UUID so that a revisit can reference its response without a lookup."""
    hex_digest = F.md5(F.concat(page_id.cast("string").cast("binary"), content_hash))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )

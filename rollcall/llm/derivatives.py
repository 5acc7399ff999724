"""Derive linked metadata (WAT) and plain-text (WET) records from WARC response records."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rollcall.llm.responses import parse_response
from rollcall.llm.warc import (
    field,
    parse_header_fields,
    make_header,
    make_record_id,
    sha1_digest,
)

METADATA_SERIES = "warc.wat"
TEXT_SERIES = "warc.wet"

_RESPONSE_TYPE = pa.struct(
    {
        "http_head": pa.string(),
        "body_start": pa.int32(),
        "title": pa.string(),
        "links": pa.list_(pa.string()),
        "text": pa.string(),
        "problem": pa.string(),
        "digest": pa.string(),
        "payload_digest": pa.string(),
    }
)


def build_derivatives(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build a ``metadata`` record per response and a ``conversion`` record per text response.

    Both reference the response by ID and copy its target URI, date, digests and the header fields
    listed in ``carry``. Missing digests are computed. The metadata record also references the
    conversion record. Its block is JSON containing all WARC and HTTP headers in order, the title
    and links, and whether the SHA-1 block digest is valid. The conversion block is UTF-8 text.

    Other record types and rows without a header are skipped. An empty page produces an empty
    conversion record. A null or unparseable block produces only metadata, with the error in
    ``problem``. IDs are derived from the response, so reruns and duplicate rows produce identical
    records. No shuffle is needed, and the result can be passed to
    :func:`~rollcall.llm.warc.write_warc`.
    """
    responses = (
        records.where(field("WARC-Type") == "response")
        .select("head", F.coalesce("block", F.lit(b"")).alias("block"))
        .withColumn(
            "response",
            F.arrow_udf(_parse_responses, from_arrow_type(_RESPONSE_TYPE))("block"),
        )
        .select("head", "block", "response.*")
    )
    inherited = {
        "WARC-Refers-To": field("WARC-Record-ID"),
        "WARC-Source-Block-Digest": F.coalesce(field("WARC-Block-Digest"), "digest"),
        "WARC-Source-Payload-Digest": F.coalesce(
            field("WARC-Payload-Digest"), "payload_digest"
        ),
        **{name: field(name) for name in ["WARC-Target-URI", "WARC-Date", *carry]},
    }
    text_id = F.when(F.col("text").isNotNull(), _derived_id("conversion"))
    record_structs = F.array(
        _build_derived_record(
            METADATA_SERIES,
            "metadata",
            "application/json",
            _build_metadata_json(),
            text_id,
        ),
        _build_derived_record(
            TEXT_SERIES,
            "conversion",
            "text/plain; charset=utf-8",
            F.col("text"),
            F.lit(None),
        ),
    )
    # Use inline_outer: with inline, Spark adds a non-empty array check that parses each page twice.
    derived = (
        responses.select(
            F.array(*inherited.values()).alias("inherited"),
            record_structs.alias("kinds"),
        )
        .select("inherited", F.inline_outer("kinds"))
        .where(F.col("block").isNotNull())
    )
    header_fields = {
        "WARC-Type": F.col("type"),
        "WARC-Record-ID": F.col("id"),
        "WARC-Concurrent-To": F.col("sibling"),
        **{name: F.col("inherited")[index] for index, name in enumerate(inherited)},
        "Content-Type": F.col("content_type"),
    }
    return derived.select("series", make_header(header_fields), "block")


def _parse_responses(blocks: pa.Array) -> pa.Array:
    def parse_block(block: bytes) -> tuple:
        response = parse_response(block)
        return *response, sha1_digest(block), sha1_digest(block[response.body_start :])

    return pa.array(
        map(parse_block, blocks.to_numpy(zero_copy_only=False)), _RESPONSE_TYPE
    )


def _derived_id(warc_type: str) -> Column:
    return make_record_id(F.concat(F.lit(warc_type), "head", "digest"))


def _build_derived_record(
    series: str,
    warc_type: str,
    content_type: str,
    content: Column,
    concurrent_id: Column,
) -> Column:
    return F.struct(
        F.lit(series).alias("series"),
        F.lit(warc_type).alias("type"),
        _derived_id(warc_type).alias("id"),
        concurrent_id.cast("string").alias("sibling"),
        F.lit(content_type).alias("content_type"),
        content.cast("binary").alias("block"),
    )


def _build_metadata_json() -> Column:
    expected = F.upper(field("WARC-Block-Digest"))
    metadata = {
        "warc_headers": parse_header_fields("head"),
        "block_digest_valid": F.when(
            expected.rlike("^SHA1:.{32}$"), expected == F.upper("digest")
        ),
        "http_status": F.regexp_extract("http_head", r"^\S+ +([0-9]{3})", 1).try_cast(
            "int"
        ),
        "http_headers": parse_header_fields("http_head"),
        "payload_length": F.octet_length("block") - F.col("body_start"),
        **{name: F.col(name) for name in ("title", "links", "problem")},
    }
    return F.to_json(F.struct(*(value.alias(name) for name, value in metadata.items())))

"""Test WARC files and their WET/WAT derivatives using synthetic crawl data."""

import base64
import gzip
import hashlib
import json
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rollcall.llm.derivatives import build_derivatives
from rollcall.llm.responses import parse_response
from rollcall.llm.warc import field, make_header, read_warc, write_warc
from tests.llm.support import fail_first_task_attempt, generate_text
from tests.support.compare import collect_sorted_rows

SAMPLE_HTML = """<!DOCTYPE html><title>Caf&eacute; &amp; bar</title><style>p {}</style>
<script>var t = "</p>";</script><!-- <a href="hidden"> --><h1 title="a > b">Menu</h1>
<p>Tea,  <b>cof</b>fee
and 1 < 2<br><A class=x HREF='/a?b=1&amp;c'>more</A> <a data-href=no href=plain>é</a>"""
EXPECTED_TEXT = "Café & bar\nMenu\nTea, coffee and 1 < 2\nmore é"


def digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def http(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def build_warc_record(record_id, block, record_type="response", *extra_headers):
    header_lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <urn:test:{record_id}>",
        "WARC-Date: 2020-02-03T04:05:06Z",
        f"WARC-Target-URI: http://example.com/{record_id}",
        *extra_headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def parse_warc_records(folder, pattern):
    """Yield each record's header fields and content block without using the reader under test."""
    for file in Path(folder).glob(pattern):
        content = gzip.decompress(file.read_bytes())
        while content:
            header, _, content = content.partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            assert version == "WARC/1.1"
            assert content[length : length + 4] == b"\r\n\r\n"
            assert fields["WARC-Block-Digest"] == digest(content[:length])
            yield fields, content[:length]
            content = content[length + 4 :]


def test_derivatives_are_linked_to_their_responses_and_each_other(
    spark, tmp_path, output
):
    html_response = http(SAMPLE_HTML.encode(), "Set-Cookie: a", "Set-Cookie: b")
    long_text = generate_text(1, 800_000)
    extra_headers = [
        f"WARC-Block-Digest: {digest(html_response)}",
        "WARC-Payload-Digest: md5:kept",
        "Crawl: a\r\n b",
    ]
    records = [
        build_warc_record(0, b"software: test", "warcinfo"),
        build_warc_record(1, html_response, "response", *extra_headers),
        build_warc_record(
            2, http(b"\x89PNG\r\n\r\nWARC/1.0", "Content-Type: image/png")
        ),
        build_warc_record(
            3, http(b""), "response", f"WARC-Block-Digest: {digest(b'other')}"
        ),
        build_warc_record(4, b"no HTTP here"),
    ]
    crawl_dir = tmp_path / "crawl 100% é"
    crawl_dir.mkdir()
    (crawl_dir / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (crawl_dir / "b.warc").write_bytes(
        build_warc_record(5, http(long_text.encode(), "Content-Type: text/plain"))
    )

    write_warc(
        build_derivatives(read_warc(spark, str(crawl_dir)), carry=["Crawl"]), output
    )

    wet_records, wat_records = (
        {
            int(fields["WARC-Refers-To"][10:-1]): (fields, block)
            for fields, block in parse_warc_records(output, pattern)
        }
        for pattern in ("*.warc.wet.gz", "*.warc.wat.gz")
    )
    assert {n: block.decode() for n, (_, block) in wet_records.items()} == {
        1: EXPECTED_TEXT,
        3: "",
        5: long_text,
    }
    assert {
        n: fields.get("WARC-Concurrent-To") for n, (fields, _) in wat_records.items()
    } == {
        **dict.fromkeys([2, 4]),
        **{n: fields["WARC-Record-ID"] for n, (fields, _) in wet_records.items()},
    }
    assert (
        len(
            {
                fields["WARC-Record-ID"]
                for fields, _ in [*wet_records.values(), *wat_records.values()]
            }
        )
        == 8
    )
    for record_type, (fields, _) in {
        "conversion": wet_records[1],
        "metadata": wat_records[1],
    }.items():
        expected_fields = {
            "WARC-Type": record_type,
            "WARC-Date": "2020-02-03T04:05:06Z",
            "WARC-Target-URI": "http://example.com/1",
            "WARC-Source-Block-Digest": digest(html_response),
            "WARC-Source-Payload-Digest": "md5:kept",
            "Crawl": "a b",
        }
        assert fields.items() >= expected_fields.items()
    assert wet_records[5][0]["WARC-Source-Payload-Digest"] == digest(long_text.encode())
    metadata = {n: json.loads(block) for n, (_, block) in wat_records.items()}
    assert metadata[1].pop("warc_headers")[0] == {
        "name": "warc-type",
        "value": "response",
    }
    assert metadata[1] == {
        "block_digest_valid": True,
        "http_status": 200,
        "http_headers": [{"name": "Set-Cookie", "value": value} for value in "ab"],
        "payload_length": len(SAMPLE_HTML.encode()),
        "title": "Café & bar",
        "links": ["/a?b=1&c", "plain"],
    }
    assert metadata[3]["block_digest_valid"] is False
    assert metadata[4]["problem"] == "not an HTTP response"


def test_derivatives_handle_nulls_duplicates_column_collisions_and_empty_input(
    spark, output
):
    header = "WARC/1.1\r\nWARC-Type: response"
    rows = [(None, b"x"), (header, None), (header, http(b"a")), (header, http(b"a"))]
    colliding_columns = {
        name: F.lit(1) for name in ("text", "digest", "response", "series")
    }
    records_df = spark.createDataFrame(rows, "head string, block binary").withColumns(
        colliding_columns
    )
    counts_df = build_derivatives(records_df).groupBy("series", "head", "block").count()
    assert collect_sorted_rows(counts_df, "series", "count") == [
        ("warc.wat", 1),
        ("warc.wat", 2),
        ("warc.wet", 2),
    ]

    assert write_warc(build_derivatives(records_df.limit(0)), output).isEmpty()
    assert read_warc(spark, output).isEmpty()


def test_derivatives_parse_each_response_once_without_shuffle(spark, capsys):
    records_df = spark.createDataFrame([("WARC/1.1", b"")], "head string, block binary")
    build_derivatives(records_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_retried_tasks_write_each_record_once(spark, output):
    blocks_df = spark.range(0, 40, 1, 2).withColumn(
        "block", F.col("id").cast("string").cast("binary")
    )
    header = make_header(
        {"WARC-Type": F.lit("resource"), "Note": F.lit("a\r\nb"), "None": F.lit(None)}
    )
    records_df = blocks_df.select(F.lit("warc").alias("series"), header, "block")

    files_df = write_warc(fail_first_task_attempt(records_df), output)

    assert collect_sorted_rows(files_df, "records") == [(20,), (20,)]
    reloaded_df = read_warc(spark, output)
    assert collect_sorted_rows(reloaded_df, "block") == collect_sorted_rows(
        records_df, "block"
    )
    assert {
        fields["WARC-Type"] for fields, _ in parse_warc_records(output, "*.gz")
    } == {"resource"}
    write_warc(reloaded_df.withColumn("series", F.lit("warc")), f"{output} again")
    assert collect_sorted_rows(
        read_warc(spark, f"{output} again"), "head"
    ) == collect_sorted_rows(reloaded_df, "head")
    assert set(
        collect_sorted_rows(
            reloaded_df.select(field("note"), field("None")).toDF("a", "b")
        )
    ) == {("a  b", None)}
    with pytest.raises(FileExistsError):
        write_warc(records_df, output)


def test_corrupt_files_yield_records_before_the_corruption(spark, tmp_path):
    valid_record = build_warc_record(1, b"block")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-6])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:40]
    )
    (tmp_path / "junk.warc").write_bytes(valid_record + b"junk\r\n\r\n")
    result_df = read_warc(spark, str(tmp_path)).selectExpr(
        "number", "block", "problem IS NULL AS sound"
    )
    assert (
        collect_sorted_rows(result_df)
        == [(0, b"block", True)] * 3 + [(1, None, False)] * 3
    )


GZIPPED_PAYLOAD = gzip.compress("é".encode())


@pytest.mark.parametrize(
    ("block", "text"),
    [
        (http(b"\xe9", "Content-Type: text/html; charset=ISO-8859-1"), "é"),
        (http(b"<meta charset='windows-1251'>\xe9"), "й"),
        (http(b"\xff", "Content-Type: text/html; charset=unheard-of"), "\ufffd"),
        (http(b"\xef\xbb\xbf<b>", "Content-Type: text/plain"), "<b>"),
        (http(GZIPPED_PAYLOAD, "Content-Encoding: gzip"), "é"),
        (
            http(b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
            "abc",
        ),
        (http(b"<p>joined", "Transfer-Encoding: chunked"), "joined"),
        (http(b"shown<script>never closed"), "shown"),
        (http(b"not zipped", "Content-Encoding: gzip"), None),
        (http(GZIPPED_PAYLOAD, "Content-Encoding: br"), None),
    ],
)
def test_parse_response_decodes_payload_or_reports_error(block, text):
    response = parse_response(block)
    assert response.text == text
    assert (response.problem is None) == (text is not None)


@pytest.mark.parametrize(
    "unit", [b"<", b"<a ", b'<a "', b"<!--", b"<title ", b"&", b" ", b"'", b'"x']
)
def test_malformed_html_parses_within_time_limit(unit):
    start_time = time.process_time()
    parse_response(http(b"<a " + unit * 200_000))
    assert time.process_time() - start_time < 5

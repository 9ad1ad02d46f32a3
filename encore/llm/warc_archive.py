"""A web archive that stores every payload once, addressed by its content.

The archive is two tables. ``payloads`` holds each distinct payload under its SHA-256 digest;
``headers`` holds the exact header of every record, WARC and HTTP part, with that digest. The
original records come back by joining the two. The digest is verified on both ways: payloads
stored under one digest must agree in length and SHA-1, and a stored payload must still have the
digest that it is read by.

A payload that many pages share is reduced to one row by each task before any shuffle, and the
page rows that meet it carry no payload.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import written

CRLF = "\r\n"


def base32(hex_digits: Column, n_bytes: int) -> Column:
    """Upper-case base32 text of ``n_bytes`` bytes (a multiple of 5), given in hexadecimal."""
    # Five hexadecimal digits are 20 bits, which four base32 digits write.
    parts = [
        F.lpad(F.conv(F.substring(hex_digits, i + 1, 5), 16, 32), 4, "0") for i in range(0, 2 * n_bytes, 5)
    ]
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    return F.translate(F.concat(*parts), digits, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _checked(value: Column, valid: Column, message: str) -> Column:
    return F.when(valid, value).otherwise(F.raise_error(F.lit(message)).cast("string"))


@dataclass
class Archive:
    """``payloads``: digest, payload. ``headers``: id, digest, header."""

    payloads: DataFrame
    headers: DataFrame


def _record_uri(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:x-page:"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">"))


def _header(captured_at: Column) -> Column:
    """The WARC header and the HTTP header of a record, with the empty lines that end them."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(CRLF * 2),
    )
    body = F.length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_uri(F.col("id")),
        "WARC-Date": F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        # A line break in an address would end its header field.
        "WARC-Target-URI": F.regexp_replace(F.col("url"), r"[\r\n]+", ""),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32(F.col("sha1"), 20)),
        "WARC-Refers-To": F.when(revisit, _record_uri(F.col("refers_to"))),
        "WARC-Profile": F.when(
            revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        ),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": body.cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]  # null: left out
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines), F.lit(CRLF * 2), http)


def archive_pages(
    pages: DataFrame,
    captured_at: Column,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
) -> Archive:
    """Write one record for every page and return the archive.

    A record's payload is the text in UTF-8; a null text is an empty payload. Of pages with equal
    payloads of at least ``min_revisit_bytes`` bytes, the one with the smallest id is a response
    record and the others revisit it; rows that repeat that id are responses too. Shorter
    payloads always have response records. Rows with a null id revisit like others, but are
    revisited only if no page with the payload has an id. A null url gives no address field.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    given = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    digests = {"digest": F.sha2("payload", 256), "sha1": F.upper(F.sha1("payload")), "payload_bytes": F.length("payload").cast("long")}
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "payload"))
    proof = F.struct("sha1", "payload_bytes")
    stored = given.withColumns(digests).groupBy("digest").agg(first.alias("first"), F.min(proof).alias("a"), F.max(proof).alias("b"))
    payloads = written(
        stored.select(
            _checked(F.col("digest"), F.col("a") == F.col("b"), "different payloads have one SHA-256 digest").alias("digest"),
            F.col("first.id").alias("first_id"),
            F.col("first.payload").alias("payload"),
        ),
        "payloads",
    )
    records = given.withColumns(digests).drop("payload").join(payloads.select("digest", "first_id"), "digest")
    again = (F.col("payload_bytes") >= min_revisit_bytes) & ~F.col("id").eqNullSafe(F.col("first_id"))
    records = records.withColumn("refers_to", F.when(again, F.col("first_id")))
    headers = written(records.select("id", "digest", _header(captured_at).alias("header")), "record-headers")
    return Archive(payloads.select("digest", "payload"), headers)


def _verified(payloads: DataFrame) -> DataFrame:
    intact = F.sha2("payload", 256) == F.col("digest")
    return payloads.withColumn("digest", _checked(F.col("digest"), intact, "a stored payload is damaged"))


def header_field(name: str) -> Column:
    """The value of a field in the ``header`` column, null where the record has none."""
    found = F.regexp_extract("header", rf"(?:^|\n){name}: ([^\r]*)\r", 1)
    return F.when(found != "", found)


def record_summaries(archive: Archive) -> DataFrame:
    """(id, payload_bytes, payload_digest, record_type, refers_to) of every record, as read back.

    ``payload_bytes`` is measured on the stored payload; the rest is what the header says, the
    digest being compared with the stored payload's.
    """
    facts = _verified(archive.payloads).select(
        "digest", F.length("payload").cast("long").alias("payload_bytes"), base32(F.upper(F.sha1("payload")), 20).alias("sha1")
    )
    said = F.substring_index(header_field("WARC-Payload-Digest"), ":", -1)
    refers = F.regexp_extract(header_field("WARC-Refers-To"), r"<urn:x-page:(.*)>", 1)
    return archive.headers.join(facts, "digest").select(
        "id",
        "payload_bytes",
        _checked(said, said == F.col("sha1"), "a record's digest is not its payload's").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        F.when(refers != "", refers).cast(archive.headers.schema["id"].dataType).alias("refers_to"),
    )


def original_records(archive: Archive) -> DataFrame:
    """(id, header, payload): every record with its full payload, revisits included."""
    return archive.headers.join(_verified(archive.payloads), "digest").select("id", "header", "payload")


def write_warc_files(archive: Archive, path: str, compression: str = "gzip") -> None:
    """Write the records as WARC files, in which revisits have no payload."""
    body = F.when(header_field("WARC-Type") == "revisit", "").otherwise(F.decode("payload", "utf-8"))
    records = original_records(archive).select(F.concat("header", body).alias("value"))
    records.write.option("lineSep", CRLF * 2).option("compression", compression).text(path)

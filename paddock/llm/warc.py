"""WARC derivatives: a metadata and a plain-text conversion record for each captured response.

Both new records name the response that they come from (WARC-Refers-To with its target and
date) and carry its digests and chosen HTTP headers on, so a text can always be traced to
the capture. Ids are derived from the response's id, so building twice gives the same
records. ``read_warc`` and ``write_warc`` exchange records with WARC files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ID_SPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard namespace for URLs
KEPT_HEADERS = ("content-type", "content-language", "last-modified", "server", "etag")
# Where parts without text begin and end, and the tags that end a line.
UNSEEN = re.compile(r"<(?:(!--)|(script|style|noscript|template)\b[^>]*>)", re.IGNORECASE)
UNSEEN_ENDS = {"!--": re.compile("-->")} | {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in ("script", "style", "noscript", "template")}
LINE_END = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|article|section|header|footer|nav|title|blockquote|pre)\b[^>]*>", re.IGNORECASE)
TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
BLANKS = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n[ \n]*")
TITLE = re.compile(r"<title\b[^>]*>", re.IGNORECASE)
TITLE_END = re.compile("</title", re.IGNORECASE)
ANCHOR = re.compile(r"<a\b([^>]*)", re.IGNORECASE)
HREF = re.compile(r"""\bhref\s*=\s*["']?([^"'\s>]+)""", re.IGNORECASE)
CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.IGNORECASE)
RECORD_END = "\r\n\r\n"
VERSION = "WARC/"
NAMED = {"record_id": "warc-record-id", "type": "warc-type", "refers_to": "warc-refers-to", "target_uri": "warc-target-uri", "date": "warc-date"}
RECORD = "page_id long, record_id string, type string, refers_to string, target_uri string, headers map<string,string>, block binary"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def last_tag_end(markup: str) -> int:
    """Where the last tag ends at the latest. Looking for tags up to here only, none is followed to the end in vain."""
    return markup.rfind(">") + 1


def without_unseen(markup: str) -> str:
    """The page without comments, scripts and the like, each replaced by a blank; what is never closed stays.

    This is one pass: once a kind has no end ahead, none is looked for again.
    """
    end, seen, kept, at, unclosed = last_tag_end(markup), [], 0, 0, set()
    while opening := UNSEEN.search(markup, at, end):
        kind, at = (opening[1] or opening[2]).lower(), opening.end()
        closing = None if kind in unclosed else UNSEEN_ENDS[kind].search(markup, at, end)
        if closing:
            seen += markup[kept : opening.start()], " "
            kept = at = closing.end()
        else:
            unclosed.add(kind)
    return "".join([*seen, markup[kept:]])


def title_of(markup: str) -> str:
    opening = TITLE.search(markup, 0, last_tag_end(markup))
    closing = TITLE_END.search(markup, opening.end()) if opening else None
    return plain_text(markup[opening.end() : closing.start()]).replace("\n", " ") if closing else ""


def links_of(markup: str) -> list[str]:
    """The targets of a page's links in order."""
    return [html.unescape(target[1]) for anchor in ANCHOR.finditer(markup) if (target := HREF.search(anchor[1]))]


def plain_text(markup: str) -> str:
    """The visible text of an HTML page, a line for each block."""
    text = without_unseen(markup)
    end = last_tag_end(text)
    text = TAG.sub("", LINE_END.sub("\n", text[:end])) + text[end:]
    return LINES.sub("\n", BLANKS.sub(" ", html.unescape(text))).strip()


def split_response(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers by lower-case name, and payload of an HTTP response; without a blank line, all is payload."""
    head, blank, payload = block.partition(b"\r\n\r\n")
    if not blank:
        return "", {}, block
    status, *lines = head.decode("latin-1").split("\r\n")
    fields = (line.partition(":") for line in lines)
    return status, {name.strip().lower(): value.strip() for name, _, value in fields}, payload


def decoded(payload: bytes, headers: dict[str, str]) -> str:
    """The payload as text, by its content encoding and charset; bytes that don't fit become U+FFFD."""
    if headers.get("content-encoding", "").lower() == "gzip":
        try:
            payload = gzip.decompress(payload)
        except (OSError, EOFError):
            return ""
    charset = CHARSET.search(headers.get("content-type", ""))
    try:
        return payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derive(page_id: int | None, record_id: str, target: str, date: str, block: bytes) -> Iterator[dict]:
    """The metadata record of a response and, if it is text, its conversion record."""
    status, headers, payload = split_response(block)
    kept = {f"source-{name}": headers[name] for name in KEPT_HEADERS if name in headers}
    kind = headers.get("content-type", "text/html").partition(";")[0].strip().lower()
    link = {
        "WARC-Refers-To": record_id, "WARC-Refers-To-Target-URI": target, "WARC-Refers-To-Date": date,
        "WARC-Target-URI": target, "WARC-Date": date, "WARC-Source-Payload-Digest": digest(payload), "WARC-Source-Block-Digest": digest(block),
    }
    markup = decoded(payload, headers) if kind.startswith("text/") or "html" in kind else None
    fields = {"source-status": status, **kept, "title": title_of(markup or "")}
    lines = [f"{k}: {v}" for k, v in fields.items()] + [f"outlink: {target}" for target in links_of(markup or "")]
    blocks = {"metadata": ("application/warc-fields", "\r\n".join(lines).encode())}
    if markup is not None:
        blocks["conversion"] = "text/plain; charset=utf-8", (plain_text(markup) if "html" in kind else markup.strip()).encode()
    for record, (content_type, content) in blocks.items():
        own = f"<urn:uuid:{uuid.uuid5(ID_SPACE, f'{record_id} {record}')}>"
        named = {"WARC-Type": record, "WARC-Record-ID": own, **link, "Content-Type": content_type, "WARC-Block-Digest": digest(content), "Content-Length": str(len(content))}
        yield {"page_id": page_id, "record_id": own, "type": record, "refers_to": record_id, "target_uri": target, "headers": list(named.items()), "block": content}


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of HTTP responses.

    ``responses`` has page_id, record_id, target_uri, date and block (the HTTP response as
    bytes); other columns are left out. The result has for each response one metadata
    record and, unless its content is of another kind than text, one conversion record:
    page_id, record_id, type, refers_to, target_uri, headers, block. A null block counts as
    empty and gives an empty text; other null fields count as empty too. Repeated responses
    give repeated records. Time grows in step with a page's length, also where its markup is
    broken.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [("page_id", pa.int64()), *((n, pa.string()) for n in ("record_id", "type", "refers_to", "target_uri"))]
        schema = pa.schema([*fields, ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])
        for whole in batches:
            for start in range(0, len(whole), 200):
                rows = whole.slice(start, 200).to_pylist()
                found = [x for r in rows for x in derive(r["page_id"], r["record_id"] or "", r["target_uri"] or "", r["date"] or "", r["block"] or b"")]
                yield pa.RecordBatch.from_pylist(found, schema)

    return responses.select("page_id", "record_id", "target_uri", "date", "block").mapInArrow(build, RECORD)


def write_warc(records: DataFrame, folder: str, compression: str = "gzip") -> None:
    """Write records to WARC files in a new folder, one for each partition.

    ``records`` has headers and block; other columns are left out. Line breaks within a header
    become blanks, and a null counts as empty. Repeated records are written each time.
    """
    values = F.transform(F.map_entries("headers"), lambda h: F.concat(h["key"], F.lit(": "), F.regexp_replace(F.coalesce(h["value"], F.lit("")), r"\s+", " "), F.lit("\r\n")))
    head = F.concat(F.lit(f"{VERSION}1.1\r\n"), F.coalesce(F.array_join(values, ""), F.lit("")), F.lit("\r\n"))
    record = F.concat(head.cast("binary"), F.coalesce("block", F.lit(b""))).cast("string")
    # The text writer ends each row as WARC ends a record.
    records.select(record).write.option("lineSep", RECORD_END).option("compression", compression).text(folder)


def records_in(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, from pieces of files cut wherever a record seems to begin.

    Content-Length tells where a record really ends, so a block may hold records itself.
    """
    cut, data, current = (RECORD_END + VERSION).encode(), bytearray(), None
    for path, piece in pieces:
        if data and path != current:
            break
        current = path
        data += cut + piece if data else piece if piece.startswith(VERSION.encode()) else VERSION.encode() + piece
        while (blank := data.find(b"\r\n\r\n")) >= 0:
            headers: dict[str, str] = {}
            for line in data[:blank].decode("utf-8", "replace").split("\r\n")[1:]:
                name, _, value = line.partition(":")
                headers[name.strip()] = f"{headers[name.strip()]}, {value.strip()}" if name.strip() in headers else value.strip()
            length = next((value for name, value in headers.items() if name.lower() == "content-length"), "")
            if not length.isdecimal():
                raise ValueError(f"{path}: a record without Content-Length")
            end = blank + 4 + int(length)
            if len(data) < end:
                break
            yield headers, bytes(data[blank + 4 : end])
            data = data[end:].lstrip(b"\r\n")
    if data:
        raise ValueError(f"{current}: the last record is cut off")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files: record_id, type, refers_to, target_uri, date, headers and block.

    Files may be compressed with gzip, whole or record by record; one task then reads each. Others are
    split, and a record that holds records and crosses a split fails the job, as does a file
    that is cut off. Fields that a record lacks are null; repeated ones are joined by commas.
    Files without records give no rows. Responses, with a page_id added, suit ``derive_records``.
    """
    schema = pa.schema([*((name, pa.string()) for name in NAMED), ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((path.as_py(), piece.as_py()) for batch in batches for path, piece in zip(*batch.columns) if piece.as_py().strip())
        for headers, block in records_in(pieces):
            lower = {name.lower(): value for name, value in headers.items()}
            row = {column: lower.get(field) for column, field in NAMED.items()}
            yield pa.RecordBatch.from_pylist([row | {"headers": list(headers.items()), "block": block}], schema)

    pieces = spark.read.option("lineSep", RECORD_END + VERSION).text(path).select("_metadata.file_path", F.col("value").cast("binary"))
    columns = ", ".join(f"{name} string" for name in NAMED)
    return pieces.mapInArrow(parse, f"{columns}, headers map<string,string>, block binary")

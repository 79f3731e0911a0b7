"""The ``.warc.zst`` file format: a dictionary in a skippable frame, then one frame per record."""

import base64
import hashlib
import io
import math
import struct
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO
from urllib.parse import quote

import zstandard

_DICTIONARY_FRAME = struct.pack("<I", 0x184D2A5D)
_DICTIONARY_BYTES = 112_640
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_RECORD_END = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(
    page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str
) -> bytes:
    """Serialize a page as a response, or as a revisit with no payload if ``refers_to`` is set."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _header("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(refers_to, date)
        fields["Refers-To-Page-ID"] = refers_to
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    return _header("WARC/1.1", fields) + block + _RECORD_END


def parse_page(fields: Mapping[str, str], block: bytes) -> dict:
    """Parse a record created by ``page_record``, validating any payload against its digest."""
    message = io.BytesIO(block)
    message.readline()
    size = int(_read_fields(message)["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    is_response = fields["warc-type"] == "response"
    payload = message.read() if is_response else None
    if is_response and (len(payload), payload_digest(payload)) != (size, digest):
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    return {
        "page_id": int(fields["page-id"]),
        "url": fields["warc-target-uri"],
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": None if is_response else int(fields["refers-to-page-id"]),
    }


def start_archive(
    samples: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on sample records and return its frame and a compressor that uses it."""
    dict_size = min(_DICTIONARY_BYTES, max(1024, sum(map(len, samples)) // 20))
    # Repeat the samples, since the trainer needs several even for a single-record archive.
    training_set = list(samples) * math.ceil(16 / len(samples))
    dictionary = zstandard.train_dictionary(
        dict_size, training_set, k=512, d=8, f=18, level=level
    )
    compressed = zstandard.compress(dictionary.as_bytes(), level)
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    return (
        _DICTIONARY_FRAME + struct.pack("<I", len(compressed)) + compressed,
        compressor,
    )


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    if file.read(4) != _DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    (size,) = struct.unpack("<I", file.read(4))
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(file.read(size)))
    for frame in _decompress_frames(file, zstandard.ZstdDecompressor(dictionary)):
        record = io.BytesIO(frame)
        version = record.readline()
        fields = _read_fields(record)
        block = record.read(int(fields["content-length"]))
        if not version.startswith(b"WARC/") or record.read() != _RECORD_END:
            raise ValueError("a frame does not hold exactly one record")
        yield fields, block


def _decompress_frames(
    file: BinaryIO, decompressor: zstandard.ZstdDecompressor
) -> Iterator[bytes]:
    buffer = b""
    while buffer := buffer or file.read(2**16):
        decoder = decompressor.decompressobj()
        parts = [decoder.decompress(buffer)]
        while not decoder.eof:
            if not (chunk := file.read(2**16)):
                raise ValueError("the archive ends inside a record")
            parts.append(decoder.decompress(chunk))
        buffer = decoder.unused_data
        yield b"".join(parts)


def _record_id(page_id: int, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{date}').urn}>"


def _header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields

"""Block gzip (BGZF, section 4.1 of the SAM specification), as written by sequencers and ``bgzip``.

BGZF is readable by any gzip tool, but is also splittable: its members are small and store their own size, so a task
can locate a block in the middle of the file and decompress from there.
"""

import re
import struct
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa

# The block header up to the size field. The pattern used for reading accepts any mtime, extra flags and OS.
BGZF_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x06\x00BC\x02\x00"
BGZF_HEADER_PATTERN = re.compile(
    rb"\x1f\x8b\x08\x04.{6}\x06\x00BC\x02\x00(..)", re.DOTALL
)
BLOCK_OVERHEAD_BYTES = 26
MAX_BLOCK_BYTES = 65_536
# A payload of this size fits in one block even if it is incompressible.
MAX_UNCOMPRESSED_BYTES = 65_280
COMPRESSION_LEVEL = 4


def _compress_block(data: bytes) -> bytes:
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=-zlib.MAX_WBITS)
    body = compressor.compress(data) + compressor.flush()
    size = struct.pack("<H", BLOCK_OVERHEAD_BYTES + len(body) - 1)
    trailer = struct.pack("<II", zlib.crc32(data), len(data))
    return BGZF_HEADER + size + body + trailer


def pack(
    chunks: Iterable[bytes | pa.Buffer], payload_bytes: int = MAX_UNCOMPRESSED_BYTES
) -> Iterator[bytes]:
    """Compress the concatenated chunks into BGZF blocks, followed by the empty EOF block."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while len(buffer) >= payload_bytes:
            yield _compress_block(buffer[:payload_bytes])
            del buffer[:payload_bytes]
    if buffer:
        yield _compress_block(buffer)
    yield _compress_block(b"")


def count_line_feeds(
    file: pa.NativeFile, start: int, end: int
) -> tuple[int, int, int] | None:
    """Return the start offset, end offset and line feed count of the blocks that begin in a byte range.

    The first block is found by searching for its header, which can produce a false match. The result is therefore
    reliable only if the previous range ended at that offset. Returns None if the file or range is not valid BGZF.
    """
    if not BGZF_HEADER_PATTERN.match(file.read_at(BLOCK_OVERHEAD_BYTES, 0)):
        return None
    data = file.read_at(end - start + MAX_BLOCK_BYTES + BLOCK_OVERHEAD_BYTES, start)
    first_header = BGZF_HEADER_PATTERN.search(data)
    first_offset = offset = first_header.start() if first_header else len(data)
    line_feeds = 0
    while start + offset < end:
        header = BGZF_HEADER_PATTERN.match(data, offset)
        if not header:
            return None
        offset += int.from_bytes(header[1], "little") + 1
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        try:
            line_feeds += decompressor.decompress(data[header.start() : offset]).count(
                b"\n"
            )
        except zlib.error:
            return None
        if not decompressor.eof or decompressor.unused_data or offset > len(data):
            return None
    return start + first_offset, start + offset, line_feeds

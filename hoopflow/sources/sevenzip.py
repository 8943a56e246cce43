"""Read the member files of one 7z archive held in memory.

Covers what archive tools write for plain files: the copy, LZMA, LZMA2,
Deflate and BZip2 coders, coders chained within a folder, many files per
folder (solid archives) or one folder per file, empty files, directory
entries and headers that are themselves compressed.  Encrypted archives,
multi-volume sets and the executable filters (BCJ, BCJ2, Delta) are refused
with an error naming what is missing.  Only the standard library's codecs
are used, so the reader runs inside Spark tasks with nothing to install.

Layout (numbers are 7z variable-length integers): a 32-byte start header
pointing at the header at the file's end; the header describes the packed
streams, the folders (coder chains) that decode them, how each folder's
output splits into files, and the files' names and kinds.
"""

from __future__ import annotations

import bz2
import lzma
import struct
import zlib
from collections.abc import Iterator

SIGNATURE = b"7z\xbc\xaf\x27\x1c"

# Property ids of the header, as the format defines them.
END = 0x00
HEADER = 0x01
ARCHIVE_PROPERTIES = 0x02
ADDITIONAL_STREAMS_INFO = 0x03
MAIN_STREAMS_INFO = 0x04
FILES_INFO = 0x05
PACK_INFO = 0x06
UNPACK_INFO = 0x07
SUBSTREAMS_INFO = 0x08
SIZE = 0x09
CRC = 0x0A
FOLDER = 0x0B
CODERS_UNPACK_SIZE = 0x0C
NUM_UNPACK_STREAM = 0x0D
EMPTY_STREAM = 0x0E
EMPTY_FILE = 0x0F
ANTI = 0x10
NAME = 0x11
ATTRIBUTES = 0x15
ENCODED_HEADER = 0x17

# Coder method ids.
COPY = b"\x00"
LZMA = b"\x03\x01\x01"
LZMA2 = b"\x21"
DEFLATE = b"\x04\x01\x08"
BZIP2 = b"\x04\x02\x02"
AES = b"\x06\xf1\x07\x01"

DIRECTORY_ATTRIBUTE = 0x10


class _Cursor:
    def __init__(self, data: bytes) -> None:
        self.data = data
        self.pos = 0

    def byte(self) -> int:
        if self.pos >= len(self.data):
            raise ValueError("7z header ends early")
        self.pos += 1
        return self.data[self.pos - 1]

    def take(self, n: int) -> bytes:
        if self.pos + n > len(self.data):
            raise ValueError("7z header ends early")
        self.pos += n
        return self.data[self.pos - n : self.pos]

    def number(self) -> int:
        # The leading one bits of the first byte count the little-endian
        # bytes that follow; the rest of the first byte is the high part.
        first = self.byte()
        mask = 0x80
        value = 0
        for i in range(8):
            if not first & mask:
                return value | ((first & (mask - 1)) << (8 * i))
            value |= self.byte() << (8 * i)
            mask >>= 1
        return value

    def bits(self, n: int) -> list[bool]:
        # Bit vectors are packed most significant bit first.
        out = []
        current = 0
        mask = 0
        for _ in range(n):
            if not mask:
                current = self.byte()
                mask = 0x80
            out.append(bool(current & mask))
            mask >>= 1
        return out

    def defined(self, n: int) -> list[bool]:
        return [True] * n if self.byte() else self.bits(n)


def _skip_digests(cur: _Cursor, n: int) -> list[bool]:
    defined = cur.defined(n)
    cur.take(4 * sum(defined))
    return defined


def _pack_info(cur: _Cursor) -> tuple[int, list[int]]:
    position = cur.number()
    count = cur.number()
    sizes = [0] * count
    while (kind := cur.byte()) != END:
        if kind == SIZE:
            sizes = [cur.number() for _ in range(count)]
        elif kind == CRC:
            _skip_digests(cur, count)
        else:
            raise ValueError(f"unexpected property {kind:#x} in pack info")
    return position, sizes


def _folder(cur: _Cursor) -> dict:
    coders = []
    for _ in range(cur.number()):
        flag = cur.byte()
        if flag & 0x80:
            raise ValueError("7z alternative coder methods are not supported")
        method = cur.take(flag & 0x0F)
        ins, outs = (cur.number(), cur.number()) if flag & 0x10 else (1, 1)
        props = cur.take(cur.number()) if flag & 0x20 else b""
        coders.append((method, ins, outs, props))
    total_in = sum(c[1] for c in coders)
    total_out = sum(c[2] for c in coders)
    binds = [(cur.number(), cur.number()) for _ in range(total_out - 1)]
    packed_count = total_in - len(binds)
    if packed_count == 1:
        bound = {i for i, _ in binds}
        packed = [next(i for i in range(total_in) if i not in bound)]
    else:
        packed = [cur.number() for _ in range(packed_count)]
    return {"coders": coders, "binds": binds, "packed": packed, "sizes": [], "crc": False}


def _unpack_size(folder: dict) -> int:
    bound = {o for _, o in folder["binds"]}
    main = next(o for o in range(len(folder["sizes"])) if o not in bound)
    return folder["sizes"][main]


def _unpack_info(cur: _Cursor) -> list[dict]:
    if cur.byte() != FOLDER:
        raise ValueError("7z unpack info lacks its folders")
    count = cur.number()
    if cur.byte():
        raise ValueError("7z folders stored outside the header are not supported")
    folders = [_folder(cur) for _ in range(count)]
    if cur.byte() != CODERS_UNPACK_SIZE:
        raise ValueError("7z unpack info lacks its sizes")
    for folder in folders:
        folder["sizes"] = [cur.number() for _ in range(sum(c[2] for c in folder["coders"]))]
    while (kind := cur.byte()) != END:
        if kind == CRC:
            for folder, known in zip(folders, _skip_digests(cur, count)):
                folder["crc"] = known
        else:
            raise ValueError(f"unexpected property {kind:#x} in unpack info")
    return folders


def _substreams(cur: _Cursor, folders: list[dict]) -> tuple[list[int], list[int]]:
    counts = [1] * len(folders)
    kind = cur.byte()
    if kind == NUM_UNPACK_STREAM:
        counts = [cur.number() for _ in folders]
        kind = cur.byte()
    sizes: list[int] = []
    for folder, count in zip(folders, counts):
        if not count:
            continue
        parts = [cur.number() for _ in range(count - 1)] if kind == SIZE else []
        if len(parts) != count - 1:
            raise ValueError("7z folder with several files lacks their sizes")
        sizes += parts + [_unpack_size(folder) - sum(parts)]
    if kind == SIZE:
        kind = cur.byte()
    while kind != END:
        if kind == CRC:
            unknown = sum(c for f, c in zip(folders, counts) if not (c == 1 and f["crc"]))
            _skip_digests(cur, unknown)
        else:
            raise ValueError(f"unexpected property {kind:#x} in substreams info")
        kind = cur.byte()
    return counts, sizes


def _streams_info(cur: _Cursor) -> dict:
    info = {"position": 0, "packed": [], "folders": [], "counts": None, "sizes": None}
    while (kind := cur.byte()) != END:
        if kind == PACK_INFO:
            info["position"], info["packed"] = _pack_info(cur)
        elif kind == UNPACK_INFO:
            info["folders"] = _unpack_info(cur)
        elif kind == SUBSTREAMS_INFO:
            info["counts"], info["sizes"] = _substreams(cur, info["folders"])
        else:
            raise ValueError(f"unexpected property {kind:#x} in streams info")
    if info["counts"] is None:
        info["counts"] = [1] * len(info["folders"])
        info["sizes"] = [_unpack_size(f) for f in info["folders"]]
    return info


def _decode(method: bytes, props: bytes, data: bytes, size: int) -> bytes:
    if method == COPY:
        out = data[:size]
    elif method == LZMA2:
        p = props[0]
        dictionary = 0xFFFFFFFF if p >= 40 else (2 | (p & 1)) << (p // 2 + 11)
        filters = [{"id": lzma.FILTER_LZMA2, "dict_size": max(dictionary, 4096)}]
        out = lzma.LZMADecompressor(lzma.FORMAT_RAW, filters=filters).decompress(data, size)
    elif method == LZMA:
        d = props[0]
        lc, lp, pb = d % 9, (d // 9) % 5, d // 45
        dictionary = struct.unpack("<I", props[1:5])[0]
        filters = [{"id": lzma.FILTER_LZMA1, "lc": lc, "lp": lp, "pb": pb, "dict_size": max(dictionary, 4096)}]
        out = lzma.LZMADecompressor(lzma.FORMAT_RAW, filters=filters).decompress(data, size)
    elif method == DEFLATE:
        out = zlib.decompressobj(-15).decompress(data, size)
    elif method == BZIP2:
        out = bz2.BZ2Decompressor().decompress(data, size)
    elif method == AES:
        raise ValueError("encrypted 7z archives are not supported")
    else:
        raise ValueError(f"7z coder {method.hex()} is not supported")
    if len(out) != size:
        raise ValueError(f"7z stream decoded to {len(out)} bytes, expected {size}")
    return out


def _decode_folder(folder: dict, packed: list[bytes]) -> bytes:
    coders = folder["coders"]
    if any(c[1] != 1 or c[2] != 1 for c in coders):
        raise ValueError("7z coders with several streams (BCJ2) are not supported")
    # With one in and one out stream per coder, coder k owns in and out stream k.
    feeds = dict(folder["binds"])  # in stream -> the out stream feeding it

    def output(k: int) -> bytes:
        source = output(feeds[k]) if k in feeds else packed[folder["packed"].index(k)]
        method, _, _, props = coders[k]
        return _decode(method, props, source, folder["sizes"][k])

    bound = {o for _, o in folder["binds"]}
    return output(next(o for o in range(len(coders)) if o not in bound))


def _folder_outputs(data: bytes, info: dict) -> Iterator[bytes]:
    """Each folder's decoded bytes, in order, one folder at a time."""
    offset = 32 + info["position"]
    streams = iter(info["packed"])
    for folder in info["folders"]:
        packed = []
        for _ in folder["packed"]:
            size = next(streams)
            packed.append(data[offset : offset + size])
            offset += size
        yield _decode_folder(folder, packed)


def _files_info(cur: _Cursor) -> list[dict]:
    count = cur.number()
    files = [{"name": "", "stream": True, "directory": False, "anti": False} for _ in range(count)]
    empty: list[int] = []
    while (kind := cur.byte()) != END:
        body = _Cursor(cur.take(cur.number()))
        if kind == EMPTY_STREAM:
            for f, no_stream in zip(files, body.bits(count)):
                f["stream"] = not no_stream
                f["directory"] = no_stream
            empty = [i for i, f in enumerate(files) if not f["stream"]]
        elif kind == EMPTY_FILE:
            for i, is_file in zip(empty, body.bits(len(empty))):
                files[i]["directory"] = not is_file
        elif kind == ANTI:
            for i, anti in zip(empty, body.bits(len(empty))):
                files[i]["anti"] = anti
        elif kind == NAME:
            if body.byte():
                raise ValueError("7z names stored outside the header are not supported")
            names = body.data[1:].decode("utf-16-le").split("\x00")
            for f, name in zip(files, names):
                f["name"] = name
        elif kind == ATTRIBUTES:
            defined = body.defined(count)
            if body.byte():
                raise ValueError("7z attributes stored outside the header are not supported")
            for f, known in zip(files, defined):
                if known and struct.unpack("<I", body.take(4))[0] & DIRECTORY_ATTRIBUTE:
                    f["directory"] = True
    return files


def _header(data: bytes) -> _Cursor:
    if data[:6] != SIGNATURE:
        raise ValueError("not a 7z archive")
    if len(data) < 32:
        raise ValueError("7z archive shorter than its start header")
    offset, size, crc = struct.unpack_from("<QQI", data, 12)
    header = data[32 + offset : 32 + offset + size]
    if len(header) != size:
        raise ValueError("7z archive is truncated")
    if zlib.crc32(header) != crc:
        raise ValueError("7z header does not match its checksum")
    cur = _Cursor(header)
    while cur.data and cur.data[0] == ENCODED_HEADER:
        cur.byte()
        cur = _Cursor(next(_folder_outputs(data, _streams_info(cur))))
    return cur


def read_members(data: bytes) -> Iterator[tuple[str, bytes]]:
    """The ``(member path, bytes)`` of every file in the archive ``data``, in
    archive order.  Directory entries and deletion markers give nothing;
    empty files give empty bytes.  One folder is decoded at a time."""
    cur = _header(data)
    if cur.byte() != HEADER:
        raise ValueError("7z header has an unknown kind")
    info = None
    files: list[dict] = []
    while (kind := cur.byte()) != END:
        if kind == ARCHIVE_PROPERTIES:
            while cur.byte() != END:
                cur.take(cur.number())
        elif kind == ADDITIONAL_STREAMS_INFO:
            _streams_info(cur)
        elif kind == MAIN_STREAMS_INFO:
            info = _streams_info(cur)
        elif kind == FILES_INFO:
            files = _files_info(cur)
        else:
            raise ValueError(f"unexpected property {kind:#x} in the 7z header")
    chunks = _file_chunks(data, info) if info else iter(())
    for f in files:
        if f["stream"]:
            yield f["name"], next(chunks)
        elif not (f["directory"] or f["anti"]):
            yield f["name"], b""


def _file_chunks(data: bytes, info: dict) -> Iterator[bytes]:
    sizes = iter(info["sizes"])
    for output, count in zip(_folder_outputs(data, info), info["counts"]):
        start = 0
        for _ in range(count):
            size = next(sizes)
            yield output[start : start + size]
            start += size

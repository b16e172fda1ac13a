"""Stream gzip-compressed tar archives without fully decompressing them in memory or extracting to disk."""

import gzip
import io
import tarfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

CHUNK_BYTES = 1 << 22


class ArchiveMember(NamedTuple):
    """A regular file. ``size`` comes from the header; ``chunks`` is only valid until the next member is read."""

    path: str
    size: int
    chunks: Iterator[bytes]


def stream_members(content: bytes | None) -> Iterator[ArchiveMember]:
    """Yield each regular file in archive order.

    Raises ``ValueError`` on reaching corrupt data, so a package is fully validated only once iteration completes.
    """
    if not content:
        raise ValueError("empty package")
    reader = _GzipReader(content)
    with _translate_archive_errors():
        archive = tarfile.open(
            fileobj=reader, mode="r:", encoding="utf-8", errors="replace"
        )
        while member := archive.next():
            archive.members.clear()
            # A negative size would seek back to an earlier header and cause an infinite loop.
            if member.size < 0:
                raise tarfile.ReadError("negative member size")
            if member.isfile():
                yield ArchiveMember(
                    member.name, member.size, _read_chunks(archive, member)
                )
        # tarfile treats a corrupt header as the end of the archive; a valid end marker is all zeros.
        if any(reader.last_read):
            raise tarfile.ReadError("damaged member header")
        while reader.read(CHUNK_BYTES):
            pass


class _GzipReader:
    """A gzip reader that allocates memory only for the bytes available, regardless of the size a header declares."""

    def __init__(self, content: bytes):
        self._stream = gzip.GzipFile(fileobj=io.BytesIO(content))
        self.seek, self.tell, self.seekable = (
            self._stream.seek,
            self._stream.tell,
            self._stream.seekable,
        )
        self.last_read = b""

    def read(self, size: int) -> bytes:
        chunks = []
        while size > 0 and (chunk := self._stream.read(min(size, 1 << 16))):
            chunks.append(chunk)
            size -= len(chunk)
        self.last_read = b"".join(chunks)
        return self.last_read


def _read_chunks(archive: tarfile.TarFile, member: tarfile.TarInfo) -> Iterator[bytes]:
    with _translate_archive_errors():
        file = archive.extractfile(member)
        while chunk := file.read(min(member.size, CHUNK_BYTES)):
            yield chunk


@contextmanager
def _translate_archive_errors() -> Iterator[None]:
    try:
        yield
    except (
        OSError,
        EOFError,
        OverflowError,
        ValueError,
        zlib.error,
        tarfile.TarError,
    ) as error:
        raise ValueError(f"corrupt package: {error}") from error

"""Image header parsing."""

import struct

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# JPEG start-of-frame (SOF) markers, and standalone markers that have no length field.
_JPEG_FRAME_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_JPEG_BARE_MARKERS = frozenset([0x01, *range(0xD0, 0xD9)])


def read_image_header(content: bytes | None) -> tuple[str, int, int]:
    """Return the media type, width and height of a PNG, GIF or JPEG image."""
    content = content or b""
    try:
        if content.startswith(PNG_SIGNATURE) and content[12:16] == b"IHDR":
            media_type, size = "image/png", struct.unpack_from(">ii", content, 16)
        elif content.startswith((b"GIF87a", b"GIF89a")):
            media_type, size = "image/gif", struct.unpack_from("<HH", content, 6)
        elif content.startswith(b"\xff\xd8"):
            media_type, size = "image/jpeg", _read_jpeg_size(content)
        else:
            raise ValueError("not a PNG, GIF or JPEG image")
    except (struct.error, IndexError) as error:
        raise ValueError("image header is cut short") from error
    if min(size) <= 0:
        raise ValueError("image has no area")
    return media_type, *size


def _read_jpeg_size(content: bytes) -> tuple[int, int]:
    offset = 2
    while content[offset] == 0xFF:
        marker = content[offset + 1]
        if marker in _JPEG_FRAME_MARKERS:
            height, width = struct.unpack_from(">HH", content, offset + 5)
            return width, height
        if marker == 0xFF:
            offset += 1
        elif marker in _JPEG_BARE_MARKERS:
            offset += 2
        else:
            offset += 2 + struct.unpack_from(">H", content, offset + 2)[0]
    raise ValueError("JPEG has no frame header")

"""Typed content parts of a chat message, and a visitor that renders them as text with attachment placeholders."""

import math
import re
from dataclasses import dataclass
from typing import NamedTuple, Protocol

# Spark schema of a content part. `kind` determines which of the other fields apply.
PART_TYPE = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"

_CONTROL_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED_OPENING = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """Reversibly escape control tokens, which all start with `<|`, by adding a backslash between `<` and `|`."""
    return _CONTROL_OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED_OPENING.sub(r"<\1|", text)


class PartVisitor(Protocol):
    def visit_text(self, part: "TextPart") -> None: ...

    def visit_image(self, part: "ImagePart") -> None: ...

    def visit_audio(self, part: "AudioPart") -> None: ...

    def visit_document(self, part: "DocumentPart") -> None: ...


class TextPart(NamedTuple):
    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


class ImagePart(NamedTuple):
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


class AudioPart(NamedTuple):
    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


class DocumentPart(NamedTuple):
    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = TextPart | ImagePart | AudioPart | DocumentPart

_KINDS = {None: TextPart, "text": TextPart, "image": ImagePart, "audio": AudioPart}


def parse_part(fields: dict) -> Part:
    """Convert a `PART_TYPE` value to a typed part. A null kind is treated as text, and an unknown kind as a document."""
    part_cls = _KINDS.get(fields["kind"], DocumentPart)
    return part_cls(*map(fields.get, part_cls._fields))


@dataclass(frozen=True)
class TokenCosts:
    """Settings for computing how many tokens a placeholder expands to when the model encodes the attachment."""

    patch_pixels: int = 28
    per_second: float = 25
    per_page: int = 512
    # Fallback token count for attachments with a missing or invalid size.
    unknown_size: int = 256


class Attachment(NamedTuple):
    """Metadata for the attachment whose placeholder starts at code point offset `position`."""

    position: int
    kind: str
    uri: str | None
    n_tokens: int


class PartRenderer:
    """A visitor that renders parts in order, escaping text and replacing attachments with placeholders."""

    def __init__(self, costs: TokenCosts):
        self.costs = costs
        self.attachments: list[Attachment] = []
        self._written: list[str] = []
        self._length = 0
        # Buffer adjacent text parts and escape them together to catch control tokens split across parts.
        self._pending: list[str] = []

    def visit_text(self, part: TextPart) -> None:
        self._pending.append(part.text or "")

    def visit_image(self, part: ImagePart) -> None:
        patch_counts = [
            _ceil_size(pixels and pixels / self.costs.patch_pixels)
            for pixels in (part.width, part.height)
        ]
        self._attach("image", part.uri, math.prod(patch_counts))

    def visit_audio(self, part: AudioPart) -> None:
        self._attach(
            "audio",
            part.uri,
            _ceil_size(part.seconds and part.seconds * self.costs.per_second),
        )

    def visit_document(self, part: DocumentPart) -> None:
        self._attach("document", part.uri, _ceil_size(part.pages) * self.costs.per_page)

    def write(self, markup: str) -> int:
        """Flush buffered text, then append `markup` unescaped and return its start offset in code points."""
        text = escape("".join(self._pending))
        self._pending.clear()
        self._written += [text, markup]
        self._length += len(text) + len(markup)
        return self._length - len(markup)

    def text(self) -> str:
        self.write("")
        return "".join(self._written)

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        self.attachments.append(
            Attachment(
                self.write(f"<|{kind}|>"),
                kind,
                uri,
                n_tokens or self.costs.unknown_size,
            )
        )


def _ceil_size(size: float | None) -> int:
    return math.ceil(size) if size and 0 < size < 2**31 else 0

"""Typed content parts of a chat turn, and visitors that map them to column expressions."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, ceil, coalesce, lit, regexp_count, struct, when

# Schema of a part. Fields that don't apply to the part's type are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "reference": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PART_TYPE = (
    f"struct<{','.join(f'{name}:{dtype}' for name, dtype in PART_FIELDS.items())}>"
)


def text_parts(text: Column) -> Column:
    """Wrap plain text in an array containing a single text part."""
    values = {"type": lit("text"), "text": text}
    fields = (
        values.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    )
    return array(struct(*fields))


class PartVisitor(ABC):
    """Builds a single Spark CASE expression with one branch per part type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. A null part or null type is treated as text."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(coalesce(part["text"], lit(""))))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_other(part))
        )

    @abstractmethod
    def visit_text(self, text: Column) -> Column:
        """Handle a text part; ``text`` is never null."""

    @abstractmethod
    def visit_image(self, part: Column) -> Column:
        """Handle an image part, with its ``width`` and ``height`` in pixels."""

    @abstractmethod
    def visit_audio(self, part: Column) -> Column:
        """Handle an audio part, with its duration in ``seconds``."""

    @abstractmethod
    def visit_document(self, part: Column) -> Column:
        """Handle a document part, with its page count in ``pages``."""

    @abstractmethod
    def visit_other(self, part: Column) -> Column:
        """Handle an attachment of unknown type."""


@dataclass(frozen=True)
class TokenCounter(PartVisitor):
    """Estimates a part's token count after its placeholder is expanded.

    Text tokens are estimated by counting matches of ``text_token``. An attachment counts as at least one
    token, and a size or duration that is null, non-positive or non-finite falls back to its default.
    """

    text_token: str = r"[\p{L}\p{M}\p{N}]+|\S"
    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 256
    default_pixels: int = 448
    default_seconds: float = 30

    def visit_text(self, text: Column) -> Column:
        return regexp_count(text, lit(self.text_token))

    def visit_image(self, part: Column) -> Column:
        width, height = (
            _positive_or_default(part[dim], self.default_pixels)
            for dim in ("width", "height")
        )
        return ceil(width / self.patch_pixels) * ceil(height / self.patch_pixels)

    def visit_audio(self, part: Column) -> Column:
        return ceil(
            _positive_or_default(part["seconds"], self.default_seconds)
            * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        return (
            _positive_or_default(part["pages"], 1).cast("long") * self.tokens_per_page
        )

    def visit_other(self, part: Column) -> Column:
        return lit(1)


def _positive_or_default(value: Column, default: float) -> Column:
    return when((value > 0) & (value < 2**31), value).otherwise(default)

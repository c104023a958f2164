"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) for texts stored as seekable frames.

Each text is split at two offsets and its middle segment is moved to the end, so that a model learns to predict it from
the prefix and suffix. The split offsets and FIM format are computed in Spark SQL from a hash of the seed and doc_id and
from the stored frame offsets. At most two frames are decompressed; the rest are copied to the output still compressed.
No shuffle is needed, and the same stored table can be reused for every epoch with a different seed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    contains,
    conv,
    greatest,
    least,
    lit,
    sha2,
    when,
)

from snapferry.llm.frames import (
    FRAME_CHARS,
    FRAMED_TEXT_TYPE,
    FramedText,
    encode_frames,
    framed_length,
    map_framed,
)
from snapferry.llm.tasks import sanitize_text

PLAIN = "plain"
# Order of the prefix (0), middle (1) and suffix (2) in each FIM format. Each segment is preceded by its marker.
_SEGMENT_ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}


@dataclass(frozen=True)
class InfillingSettings:
    """FIM settings: `percent` of texts are transformed, and `spm_percent` of those use suffix-prefix-middle order.

    `markers` are the sentinel tokens for the prefix, middle and suffix. A marker must not contain or overlap another
    marker, or overlap itself, so that adjacent text can never be mistaken for part of a marker.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    markers: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        has_nested = any(left in right for left, right in permutations(self.markers, 2))
        pairs = product(self.markers, repeat=2)
        if has_nested or any(
            right.startswith(left[offset:])
            for left, right in pairs
            for offset in range(1, len(left))
        ):
            raise ValueError(f"the markers {self.markers} overlap")

    @cached_property
    def _framed_markers(self) -> list[FramedText]:
        return [FramedText.of(marker) for marker in self.markers]

    def rearranged(
        self,
        text: FramedText,
        form: str,
        prefix_chars: int | None,
        middle_chars: int | None,
    ) -> FramedText:
        if form == PLAIN:
            return text
        segments = text.cut([prefix_chars, prefix_chars + middle_chars])
        return FramedText.joined(
            part
            for i in _SEGMENT_ORDERS[form]
            for part in (self._framed_markers[i], segments[i])
        )

    def restored(self, fim_text: FramedText, form: str) -> FramedText:
        """Invert `rearranged`, locating the segments by their markers alone."""
        if form == PLAIN:
            return fim_text
        markers = [self.markers[i] for i in _SEGMENT_ORDERS[form]]
        starts = fim_text.first_places(markers)
        parts = fim_text.cut(
            [
                starts[marker] + offset
                for marker in markers
                for offset in (0, len(marker))
            ]
        )
        segments = dict(zip(_SEGMENT_ORDERS[form], parts[2::2], strict=True))
        return FramedText.joined(segments[i] for i in sorted(segments))


def encode_texts(
    docs_df: DataFrame,
    settings: InfillingSettings = InfillingSettings(),
    frame_chars: int = FRAME_CHARS,
) -> DataFrame:
    """Encode `text` as frames, treating null as empty, and add or overwrite the `has_marker` column."""
    has_marker = greatest(
        *(contains(sanitize_text(), lit(marker)) for marker in settings.markers)
    )
    flagged_df = docs_df.withColumn("has_marker", has_marker)
    return flagged_df.withColumn(
        "text", encode_frames(docs_df.sparkSession, "text", frame_chars)
    )


def fill_in_middle(
    encoded_df: DataFrame, settings: InfillingSettings = InfillingSettings()
) -> DataFrame:
    """Apply FIM to the `text` column produced by `encode_texts`. Decode the result with `frames.decode_frames`.

    Adds or overwrites `n` (the original length in code points), `form`, `prefix_chars` and `middle_chars`. `form` is
    psm, spm or plain. Plain rows keep their text and have null for both counts. Rows that have empty text, contain a
    marker or have a null doc_id are always plain. If the two split offsets are equal, the middle is empty. Duplicate
    rows get identical results, and empty input gives empty output.
    """
    digest = sha2(concat(lit(f"{settings.seed}:"), col("doc_id").cast("string")), 256)
    first_hash, second_hash, sample_hash, form_hash = (
        conv(digest.substr(8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)
    )
    length = framed_length(col("text"))
    split_offsets = first_hash % (length + 1), second_hash % (length + 1)
    should_transform = (
        (length > 0) & ~col("has_marker") & (sample_hash % 100 < settings.percent)
    )
    form = when(form_hash % 100 < settings.spm_percent, "spm").otherwise("psm")
    fim_columns = {
        "form": when(should_transform, form).otherwise(PLAIN),
        "prefix_chars": when(should_transform, least(*split_offsets)),
        "middle_chars": when(
            should_transform, greatest(*split_offsets) - least(*split_offsets)
        ),
    }
    fim_text = map_framed(
        encoded_df.sparkSession,
        settings.rearranged,
        FRAMED_TEXT_TYPE,
        "text",
        *fim_columns,
    )
    return (
        encoded_df.withColumns({"n": length, **fim_columns})
        .withColumn("text", fim_text)
        .drop("has_marker")
    )


def restore_text(
    transformed_df: DataFrame, settings: InfillingSettings = InfillingSettings()
) -> Column:
    """Reconstruct the original framed text from the `text` and `form` columns produced by `fill_in_middle`."""
    return map_framed(
        transformed_df.sparkSession, settings.restored, FRAMED_TEXT_TYPE, "text", "form"
    )

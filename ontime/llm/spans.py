"""Helpers for span columns: arrays of structs with ``kind``, ``start`` and exclusive ``end``, in code points."""

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ontime.session import _add_package_to_worker_path


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and take the kind of the first.

    Texts without spans, including nulls, are returned unchanged and never leave the JVM.
    """
    _add_package_to_worker_path(SparkSession.active())
    return F.coalesce(
        F.arrow_udf(_redact_batch, "string")(F.when(F.size(spans) > 0, text), spans),
        text,
    )


def _redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            None if text is None else _redact_text(text, text_spans)
            for text, text_spans in pairs
        ],
        pa.string(),
    )


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]

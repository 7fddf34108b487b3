"""Apply the PII patterns and CRF model to documents, without a shuffle."""

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.llm.pii import crf
from snapgraph.llm.pii.examples import make_examples
from snapgraph.llm.pii.patterns import PREFILTER_PATTERN, find_patterns
from snapgraph.llm.pii.spans import KINDS, Span, replace_spans
from snapgraph.llm.support import buffers, cluster, documents

_DEFAULT_N_EXAMPLES = 12_000

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


@cache
def default_model() -> crf.SemiMarkovCrf:
    """Train and cache a model on synthetic data from :mod:`examples`. Takes a few seconds."""
    return crf.fit(make_examples(_DEFAULT_N_EXAMPLES))


def train(
    labelled: DataFrame, max_rows: int = 50_000, epochs: int = 3
) -> crf.SemiMarkovCrf:
    """Fit a model to a sample of at most ``max_rows`` labelled lines.

    Each row contains one line of ``text`` and its ``spans``, each with a ``kind`` from ``KINDS``,
    a ``start`` and an ``end``. Null ``spans`` are treated as empty.
    """
    training_df = labelled.select(documents.text(), "spans")
    sample = training_df.orderBy(F.xxhash64("text", "spans")).limit(max_rows).collect()
    examples = [
        (text, [Span(span["kind"], span["start"], span["end"]) for span in spans or ()])
        for text, spans in sample
    ]
    return crf.fit(examples, epochs)


def find_personal_data(
    docs: DataFrame, model: crf.SemiMarkovCrf | None = None
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` per row, sorted in ``KINDS`` order, then by start.

    Each span has ``kind``, ``start`` and ``end`` (code points, end exclusive), and ``by_pattern``.
    All pattern matches are included, plus any model entities they do not fully cover. Null or
    empty text has no spans, rows are processed independently, and other columns are not read.
    Long texts, including single-line ones, are scored in windows of bounded size.
    """
    return docs.select(
        documents.doc_id(), _detect_and_redact(docs, model)["spans"].alias("spans")
    )


def redact(docs: DataFrame, model: crf.SemiMarkovCrf | None = None) -> DataFrame:
    """Replace each span found by :func:`find_personal_data` with a tag such as ``[EMAIL]``.

    All documents are returned. Texts without spans, including null texts, are unchanged.
    """
    detected = documents.wrap(docs).withColumn("found", _detect_and_redact(docs, model))
    return documents.unwrap(detected, F.col("found.redacted"))


def _detect_and_redact(docs: DataFrame, model: crf.SemiMarkovCrf | None) -> Column:
    """Build a struct column of ``spans`` and ``redacted`` text (null if there are no spans)."""
    cluster.ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model or default_model())

    @F.arrow_udf(f"struct<spans: {_SPANS_SCHEMA}, redacted: string>")
    def detect_pii_udf(texts: pa.Array) -> pa.Array:
        batches = buffers.slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_find_spans(batch["text"], broadcast_model.value) for batch in batches]
        )

    return detect_pii_udf(documents.text())


def _find_spans(texts: pa.Array, model: crf.SemiMarkovCrf) -> pa.Array:
    """Detect and redact PII line by line. Matches and entities never cross a line break."""
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    doc_indices = pc.list_parent_indices(lines_by_doc).to_numpy()
    offsets = buffers.sizes_to_offsets(pc.utf8_length(lines).to_numpy() + 1)[:-1]
    offsets -= offsets[lines_by_doc.offsets.to_numpy()[doc_indices]]
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(lines, PREFILTER_PATTERN)
    ).tolist()
    lines = lines.to_pylist()
    doc_indices = doc_indices.tolist()
    offsets = offsets.tolist()

    entities = defaultdict(list)
    for line_index, span in model.find(lines):
        entities[line_index].append(span)
    spans_by_doc = defaultdict(list)
    for line_index in sorted({*candidate_indices, *entities}):
        doc_index = doc_indices[line_index]
        offset = offsets[line_index]
        for (kind, start, end), by_pattern in _merge_spans(
            lines[line_index], entities[line_index]
        ):
            spans_by_doc[doc_index].append(
                (Span(kind, offset + start, offset + end), by_pattern)
            )

    spans = [[] for _ in range(len(texts))]
    redacted = [None] * len(texts)
    for doc_index, doc_spans in spans_by_doc.items():
        doc_spans.sort(
            key=lambda item: (KINDS.index(item[0].kind), item[0].start, item[0].end)
        )
        spans[doc_index] = [(*span, by_pattern) for span, by_pattern in doc_spans]
        redacted[doc_index] = replace_spans(
            texts[doc_index].as_py(), (span for span, _ in doc_spans)
        )
    columns = [
        pa.array(spans, pa.list_(_SPAN_ARROW_TYPE)),
        pa.array(redacted, pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "redacted"])


def _merge_spans(line: str, entities: list[Span]) -> Iterator[tuple[Span, bool]]:
    """Yield (span, by_pattern) for pattern matches and for entities they do not fully cover."""
    covered = bytearray(len(line))
    for span in find_patterns(line):
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
        yield span, True
    for span in entities:
        if 0 in covered[span.start : span.end]:
            yield span, False

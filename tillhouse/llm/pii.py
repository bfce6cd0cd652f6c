"""Detect and redact PII with a semi-Markov conditional random field (semi-CRF).

For each line containing a trigger, the model scores whole candidate spans and jointly predicts their
boundaries and types. Regex patterns take precedence: their matches are always reported unchanged, and model
spans that don't overlap them are kept. The model adds coverage for national phone formats, IPv6 addresses,
obfuscated email addresses, bank accounts, social security numbers, credentials, names and street addresses.
"""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    regexp_instr,
    row_number,
    struct,
    substring,
    xxhash64,
)

from tillhouse.llm import semi_crf
from tillhouse.llm.pii_examples import Example, generate_examples
from tillhouse.llm.pii_features import TRIGGER_PATTERN, Tokens, candidates
from tillhouse.llm.pii_patterns import PATTERNS, Span, find_pattern_spans
from tillhouse.llm.semi_crf import Model
from tillhouse.llm.steps import with_text_columns

PII_TYPES = (*PATTERNS, "ssn", "iban", "secret", "name", "address")
EXCERPT_CHARS = 160
POOL_FACTOR = 25

FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


def train_pii_model(
    docs: DataFrame, sample_rows: int = 400, generated: int = 4000
) -> Model:
    """Train a PII model on an unlabelled corpus.

    Training uses regex-labelled excerpts from up to `sample_rows` texts containing a digit or at sign, plus
    `generated` synthetic examples embedded in excerpts from up to `sample_rows` texts containing neither.
    `docs` may be empty.
    """
    trigger_position = regexp_instr("text", lit("[0-9@]"))
    # Downsample by hash first so the number of rows to rank doesn't grow with the corpus.
    sample_pool = docs.filter(
        pmod(xxhash64("text"), lit(docs.count() // (POOL_FACTOR * sample_rows) + 1))
        == 0
    )
    excerpts = sample_pool.select("text", trigger_position.alias("at")).select(
        (col("at") > 0).alias("triggered"),
        substring(
            "text", greatest(col("at") - EXCERPT_CHARS // 3, lit(1)), EXCERPT_CHARS
        ).alias("excerpt"),
    )
    sample_window = Window.partitionBy("triggered").orderBy(
        xxhash64("excerpt"), "excerpt"
    )
    ranked = excerpts.distinct().withColumn("n", row_number().over(sample_window))
    sample = ranked.filter(col("n") <= sample_rows).collect()
    lines = sorted(
        {" ".join((row.excerpt or "").split()[1:-1]) for row in sample} - {""}
    )
    context_lines = [line for line in lines if not re.search(TRIGGER_PATTERN, line)]
    # A line is only fully labelled if the regex matches cover every trigger in it.
    labelled = [Example(line, find_pattern_spans(line)) for line in lines]
    labelled = [
        example
        for example in labelled
        if example.spans and not re.search(TRIGGER_PATTERN, _mask_spans(*example))
    ]
    return fit([*labelled, *generate_examples(context_lines, generated)])


def fit(examples: Iterable[Example]) -> Model:
    """Train a model on short lines. Examples with a span outside the candidate set can't be learned and are skipped."""
    sequences = []
    for text, spans in examples:
        tokens = Tokens.of(text)
        for batch in candidates(tokens):
            char_offsets = zip(
                tokens.starts[batch.starts].tolist(),
                tokens.ends[batch.ends - 1].tolist(),
                strict=True,
            )
            token_spans = dict(
                zip(
                    char_offsets,
                    zip(batch.starts.tolist(), batch.ends.tolist(), strict=True),
                    strict=True,
                )
            )
            if all((start, end) in token_spans for _, start, end in spans):
                entities = [
                    (*token_spans[start, end], PII_TYPES.index(kind) + 1)
                    for kind, start, end in spans
                ]
                sequences.append((batch, entities))
    return semi_crf.train(sequences, len(PII_TYPES))


def with_pii_spans(docs: DataFrame, model: Model) -> DataFrame:
    """Add a `pii` column listing the `kind`, `start`, `end` and `by_pattern` of every PII span in `text`.

    Spans are sorted by kind and start. Offsets are in code points, with `end` exclusive. Null or empty texts
    have no spans. Rows are processed independently, and any existing `pii` column is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def detect_batch(texts: pa.Array) -> dict:
        return {
            "pii": [
                find_pii_spans(text, Model(*broadcast_model.value)) if text else []
                for text in _prefilter_texts(texts)
            ]
        }

    return with_text_columns(
        docs, detect_batch, pa.schema({"pii": pa.list_(FINDING_TYPE)}), "text"
    )


def redact(docs: DataFrame, model: Model) -> DataFrame:
    """Replace PII in `text` with a type placeholder such as `[EMAIL]`, preserving all rows and other columns.

    Texts without PII, including null and empty texts, are unchanged.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def mask_batch(texts: pa.Array) -> dict:
        local_model = Model(*broadcast_model.value)
        detections = (
            (text, text and find_pii_spans(text, local_model))
            for text in _prefilter_texts(texts)
        )
        return {
            "masked": [
                _mask_spans(text, spans) if spans else None
                for text, spans in detections
            ]
        }

    nested_df = docs.select(struct("*").alias("row"))
    nested_df = with_text_columns(
        nested_df, mask_batch, pa.schema({"masked": pa.string()}), "row.text"
    )
    return nested_df.select(
        col("row").withField("text", coalesce("masked", "row.text")).alias("row")
    ).select("row.*")


def find_pii_spans(text: str, model: Model) -> list[tuple[str, int, int, bool]]:
    pattern_spans = find_pattern_spans(text)
    pattern_mask = bytearray(len(text))
    for _, start, end in pattern_spans:
        pattern_mask[start:end] = b"\1" * (end - start)
    model_spans = [
        span
        for span in predict_spans(text, model)
        if not any(pattern_mask[span.start : span.end])
    ]
    findings = [
        *((*span, True) for span in pattern_spans),
        *((*span, False) for span in model_spans),
    ]
    return sorted(
        findings, key=lambda finding: (PII_TYPES.index(finding[0]), finding[1])
    )


def predict_spans(text: str, model: Model) -> Iterator[Span]:
    """Yield the entity spans from the highest-scoring segmentation of each line."""
    offset = 0
    for line in text.split("\n"):
        if re.search(TRIGGER_PATTERN, line):
            tokens = Tokens.of(line)
            for start, end, label in model.decode(candidates(tokens)):
                yield Span(
                    PII_TYPES[label - 1],
                    offset + int(tokens.starts[start]),
                    offset + int(tokens.ends[end - 1]),
                )
        offset += len(line) + 1


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Replace texts without a trigger with None. This is safe because every regex pattern also requires a trigger."""
    matches = pc.match_substring_regex(texts, TRIGGER_PATTERN).to_pylist()
    return [
        texts[i].as_py() if has_trigger else None
        for i, has_trigger in enumerate(matches)
    ]


def _mask_spans(text: str, spans: Iterable[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

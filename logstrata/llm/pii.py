"""PII detection and redaction with weak supervision, using only Spark SQL expressions.

Regexes generate candidate spans, and three labelers vote on each. The first pass aggregates votes
over all documents to estimate labeler accuracies and fit a span classifier; the second applies
the classifier. Neither pass shuffles text or runs Python on the executors.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrata.llm.corpus import null_to_empty, read_documents, with_text
from logstrata.llm.expressions import let, exclusive_scan
from logstrata.llm.pii_labelers import PII_TYPES, LABELERS, PiiType
from logstrata.llm.weak_labels import WeakClassifier, fit_weak_classifier

# Require a clear majority so that a tied vote never adds a span.
SCORE_THRESHOLD = 0.6
HIGH_CONFIDENCE_PII_TYPES = tuple(
    pii_type.name for pii_type in PII_TYPES if pii_type.certain
)
_CONTEXT_CHARS = 32
_ADJOINING_CHAR = r"[\p{L}\p{N}/]"


def fit_span_classifier(docs: DataFrame) -> WeakClassifier:
    """Fit a PII classifier on the labeler votes for all candidate spans."""
    return fit_weak_classifier(docs.select(F.inline(_candidate_spans(null_to_empty()))))


def detect_pii(docs: DataFrame, classifier: WeakClassifier | None = None) -> DataFrame:
    """Add ``spans``, an array of ``kind``, ``start``, ``end``, ``certain`` and ``score`` structs.

    Spans are ordered by PII type and start, and different types may overlap. Offsets are in code
    points, with an exclusive end. By default, the classifier is fitted on the input documents.

    Null or empty text has no spans, and long text is not truncated. Rows are processed
    independently, regardless of ids or duplicates. Empty input returns no rows.
    """
    return docs.withColumn(
        "spans", _accepted_spans(classifier or fit_span_classifier(docs))
    )


def redact_pii(docs: DataFrame, classifier: WeakClassifier | None = None) -> DataFrame:
    """Replace every span found by :func:`detect_pii` with a tag such as ``[EMAIL]``.

    Overlapping spans get the tag of the first. Null text and text without spans are unchanged.
    """
    text = F.col("text")
    accepted_spans = _accepted_spans(classifier or fit_span_classifier(docs))
    return with_text(
        docs,
        let(
            accepted_spans,
            lambda spans: F.when(
                F.size(spans) > 0, _redact_spans(text, spans)
            ).otherwise(text),
        ),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in every document, with counts and a digest of the high-confidence spans."""
    return summarize_spans(detect_pii(read_documents(spark, data_dir)))


def summarize_spans(docs_with_spans: DataFrame) -> DataFrame:
    """Count and hash (SHA-256) each row's ``certain`` spans; list all as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    def count_spans(type_name: str) -> Column:
        return F.size(
            F.filter(high_confidence, lambda span: span["kind"] == type_name)
        ).cast("long")

    high_confidence = F.filter("spans", lambda span: span["certain"])
    return docs_with_spans.select(
        "doc_id",
        *(count_spans(name).alias(f"n_{name}") for name in HIGH_CONFIDENCE_PII_TYPES),
        F.sha2(format_spans(high_confidence), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _accepted_spans(classifier: WeakClassifier) -> Column:
    def score_candidate(candidate: Column) -> Column:
        is_high_confidence = candidate["kind"].isin(*HIGH_CONFIDENCE_PII_TYPES) & (
            candidate["votes"][0] == 1
        )
        return F.struct(
            *(candidate[name].alias(name) for name in ("kind", "start", "end")),
            is_high_confidence.alias("certain"),
            classifier.probability(candidate["features"]).alias("score"),
        )

    spans = F.transform(_candidate_spans(null_to_empty()), score_candidate)
    return F.filter(
        spans, lambda span: span["certain"] | (span["score"] > SCORE_THRESHOLD)
    )


def _candidate_spans(text: Column) -> Column:
    """Return every candidate span with its ``votes`` and ``features``.

    Spark SQL has no function that returns the offsets of all matches, so they are computed from
    the cumulative lengths of the matches and the gaps between them.
    """

    def find_matches(pii_type: PiiType) -> Column:
        extracted = F.when(
            text.rlike(pii_type.trigger),
            F.regexp_extract_all(text, F.lit(pii_type.pattern), 0),
        )
        return let(
            extracted,
            lambda matches: F.when(
                F.size(matches) > 0,
                F.struct(
                    F.lit(pii_type.name).alias("kind"),
                    matches.alias("matches"),
                    F.split(text, pii_type.pattern).alias("gaps"),
                ),
            ),
        )

    def build_spans(result: Column) -> Column:
        matches, gaps = result["matches"], result["gaps"]
        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            exclusive_scan(lengths, lambda a, b: a + b),
            lambda offset, i: _featurize_span(
                result["kind"], offset, gaps[i], matches[i], gaps[i + 1]
            ),
        )

    return F.flatten(
        F.transform(
            F.array_compact(F.array(*map(find_matches, PII_TYPES))), build_spans
        )
    )


def _featurize_span(
    type_name: Column, offset: Column, before: Column, span: Column, after: Column
) -> Column:
    """Build a candidate whose features combine the votes with span attributes no labeler uses."""
    context = F.right(before, F.lit(_CONTEXT_CHARS))
    attributes = {
        "length": F.least(F.floor(F.log2(F.length(span))), F.lit(6)),
        "assigned": context.rlike("""[:=]\\s*["']?\\z"""),
        "glued": context.rlike(rf"{_ADJOINING_CHAR}\z")
        | F.left(after, F.lit(1)).rlike(_ADJOINING_CHAR),
    }

    def build_candidate(votes: Column) -> Column:
        vote_pattern = F.array_join(votes.cast("array<string>"), "/")
        features = [
            *(
                F.concat_ws(":", F.lit(name), votes[i])
                for i, name in enumerate(LABELERS)
            ),
            *(
                F.concat_ws(":", type_name, F.lit(name), value)
                for name, value in attributes.items()
            ),
            F.concat_ws(":", type_name, vote_pattern),
        ]
        return F.struct(
            type_name.alias("kind"),
            (offset + F.length(before)).alias("start"),
            (offset + F.length(before) + F.length(span)).alias("end"),
            votes.alias("votes"),
            F.array(*features).alias("features"),
        )

    return let(
        _case_by_pii_type(type_name, lambda pii_type: pii_type.votes(span, context)),
        build_candidate,
    )


def _case_by_pii_type(
    type_name: Column, build_expr: Callable[[PiiType], Column]
) -> Column:
    return F.coalesce(
        *(
            F.when(type_name == pii_type.name, build_expr(pii_type))
            for pii_type in PII_TYPES
        )
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags, slicing the text as UTF-32 for constant-time offset lookups."""

    def decode_slice(encoded: Column, start: Column, end: Column) -> Column:
        # Prepend a byte order mark so the decoder doesn't strip one that is part of the text.
        segment = F.substring(encoded, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), segment), "UTF-32")

    def replace_spans(sorted_spans: Column, encoded: Column) -> Column:
        def render_gap_and_tag(span: Column, covered_end: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            gap = decode_slice(encoded, covered_end, span["start"])
            return F.when(span["start"] >= covered_end, F.concat(gap, tag))

        ends = sorted_spans["end"]
        segments = F.zip_with(
            sorted_spans,
            exclusive_scan(ends, lambda a, b: F.greatest(a, b)),
            render_gap_and_tag,
        )
        return F.concat(
            F.array_join(segments, ""),
            decode_slice(encoded, F.array_max(ends), F.length(text)),
        )

    fields = ("start", "end", "kind")
    sortable_spans = F.transform(
        spans, lambda span: F.struct(*(span[n].alias(n) for n in fields))
    )
    return let(
        F.sort_array(sortable_spans),
        lambda sorted_spans: let(
            F.encode(text, "UTF-32"),
            lambda encoded: replace_spans(sorted_spans, encoded),
        ),
    )

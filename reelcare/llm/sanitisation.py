"""Information-theoretic sanitisation (Sánchez and Batet 2016) in pure Spark SQL.

A document's protected entities are its email addresses, IP addresses, card numbers and phone numbers. Masking them
is not enough if they can be inferred from another term. With probabilities estimated from document frequencies,
a term ``t`` discloses the entity ``c`` if ``PMI(c; t) >= IC(c) / alpha``: it carries at least that fraction of the
entity's information content. Such a term is generalised to its prefix, or redacted if the prefix also discloses.

Most entities occur in only one or two documents, where every rare word would appear to disclose them. These low
co-occurrence counts are discounted, with a smaller discount for terms closer to the entity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.llm.expressions import let
from reelcare.llm.identity import flatten_doc_struct
from reelcare.llm.personal_data import (
    extract_digits,
    find_spans,
    find_pii_spans,
    replace_spans,
)
from reelcare.operators.joins import join_derived
from reelcare.operators.tiles import tiled_join
from reelcare.plans.scratch import materialize, release, transient_shuffles

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
STEM_LENGTH = 3
REDACTION_PLACEHOLDER = "[REDACTED]"
# A term adjacent to an entity gets this many extra documents of support, decaying to zero across the proximity window.
MIN_PROXIMITY_DOCUMENTS = 2
PROXIMITY_WINDOW_CHARS = 80
# Tolerance in nats on the disclosure bounds, so that rounding error never prunes a candidate pair.
_ROUNDING_TOLERANCE = 1e-9
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, replacement: string>>"


def sanitise(docs: DataFrame, alpha: float = 1.1, min_support: int = 3) -> DataFrame:
    """Return every row with its columns, the sanitised ``text``, and the ``spans`` replaced in the original text.

    Spans have ``start``, ``end``, ``kind`` and ``replacement``. Entities come first, ordered by kind and start,
    followed by disclosing terms, with kind ``term``. With ``alpha=1``, a term discloses an entity only if it never
    occurs without it; larger values are stricter. Every entity is tested, however rare. Co-occurrence counts of at
    least ``min_support`` documents get full weight at any distance; lower counts are discounted by distance.

    Identical texts count as one document and get the same result, so duplicates add no evidence; ids are ignored.
    Text without a protected entity, including null and empty text, is returned unchanged with no spans.
    """
    if alpha < 1 or min_support < 1:
        raise ValueError("alpha and min_support must be at least 1")
    text = F.make_valid_utf8(F.col("doc.text").cast("string"))
    scanned_docs = docs.select(F.struct("*").alias("doc")).withColumn(
        "found", find_pii_spans(F.col("doc.text"))
    )
    has_pii = F.coalesce(F.array_size("found"), F.lit(0)) > 0
    with transient_shuffles(docs.sparkSession):
        pii_docs = materialize(
            scanned_docs.filter(has_pii).withColumn("row", F.xxhash64("doc.text"))
        )
        deduped_docs = pii_docs.select(
            "row", "found", text.alias("text")
        ).dropDuplicates(["row"])
        mentions = materialize(_extract_mentions(deduped_docs))
        terms = materialize(_extract_terms(deduped_docs, F.col("text")))
        disclosing_cues = _find_disclosing_cues(
            docs, terms, mentions, alpha, min_support
        )
        term_spans = materialize(_term_spans(terms, disclosing_cues))
    release(mentions, terms, disclosing_cues)

    entity_spans = F.transform(
        "found",
        lambda span: _span_struct(
            span, span["kind"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        ),
    )
    spans = F.concat(entity_spans, F.coalesce("terms", F.array())).cast(_SPANS_TYPE)
    sanitised_docs = pii_docs.join(term_spans, "row", "left").select(
        "doc", spans.alias("spans")
    )
    sanitised_text = replace_spans(
        text, F.col("spans"), lambda span, _: span["replacement"]
    )
    sanitised_docs = sanitised_docs.withColumn(
        "doc", F.col("doc").withField("text", sanitised_text)
    )
    unchanged_docs = scanned_docs.filter(~has_pii).select(
        "doc", F.array().cast(_SPANS_TYPE).alias("spans")
    )
    return flatten_doc_struct(
        sanitised_docs.unionByName(unchanged_docs), {"spans": F.col("spans")}
    )


def _extract_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return each mention's ``row``, ``start``, ``end`` and ``entity``, plus the entity's document count and longest document.

    Entities that occur in exactly the same documents have identical statistics and are merged. This avoids
    cross-joining every entry with every term in copies of a long contact directory.
    """
    normalised_value = F.when(
        F.col("kind").isin("card", "phone"), extract_digits(F.col("value"))
    ).otherwise(F.lower("value"))
    mentions = pii_docs.select(
        "row", F.length("text").alias("length"), F.inline("found")
    ).withColumn("value", normalised_value)
    doc_entities = mentions.select("row", "length", "kind", "value").distinct()
    entity_stats = doc_entities.groupBy("kind", "value").agg(
        F.count("*").alias("entity_docs"),
        F.bit_xor(F.xxhash64("row")).alias("entity"),
        F.max(F.struct("length", "row"))["row"].alias("longest"),
    )
    return join_derived(mentions, entity_stats, ["kind", "value"]).drop(
        "kind", "value", "length"
    )


def _extract_terms(pii_docs: DataFrame, text: Column) -> DataFrame:
    """Return ``row``, ``start``, ``end`` and ``term`` for every term occurrence outside the entity spans."""
    masked_text = replace_spans(
        text, F.col("found"), lambda _, length: F.repeat(F.lit(" "), length)
    )
    words = pii_docs.select(
        "row",
        F.inline_outer(
            let(masked_text, lambda masked: find_spans(masked, TERM_PATTERN))
        ),
    )
    return words.select("row", "start", "end", F.lower("value").alias("term"))


def _find_disclosing_cues(
    docs: DataFrame,
    terms: DataFrame,
    mentions: DataFrame,
    alpha: float,
    min_support: int,
) -> DataFrame:
    """Return the materialized ``(row, cue)`` pairs whose cue (a term or stem) discloses one of the row's entities.

    Cues are pruned before pairing if they occur in too few PII documents to disclose even the rarest possible entity.
    """
    texts = docs.select(F.col("text").cast("string").alias("text")).distinct()
    n_docs = docs.select(F.xxhash64("text")).distinct().count()

    def discloses(
        joint_docs: Column, entity_docs: Column, tolerance: float = 0
    ) -> Column:
        information_content = F.log(n_docs / entity_docs)
        pmi = information_content + F.log(joint_docs / F.col("cue_docs")) + tolerance
        return (pmi >= information_content / alpha) & (pmi > 0)

    doc_cues = materialize(
        _explode_cues(terms.select("row", "term").distinct())
        .select("row", "cue")
        .distinct()
    )
    cue_counts = (
        doc_cues.groupBy("cue")
        .agg(F.count("*").alias("holder_docs"))
        .join(_document_frequencies(texts), "cue")
    )
    candidate_cues = cue_counts.filter(
        discloses(F.col("holder_docs"), F.lit(1), _ROUNDING_TOLERANCE)
    )
    candidate_cues = materialize(join_derived(doc_cues, candidate_cues, ["cue"]))
    may_disclose = discloses(
        F.least("holder_docs", "entity_docs"), F.col("entity_docs"), _ROUNDING_TOLERANCE
    )
    cooccurrences = materialize(
        _together(terms, mentions, candidate_cues, may_disclose, min_support)
    )

    pair_stats = cooccurrences.groupBy("entity", "entity_docs", "cue", "cue_docs").agg(
        F.count("*").alias("joint_docs"), F.max("nearness").alias("nearness")
    )
    # Every word trivially co-occurs once with its document's entities, so only extra documents and proximity add support.
    support = F.col("joint_docs") - 1 + MIN_PROXIMITY_DOCUMENTS * F.col("nearness")
    support_weight = F.least(F.lit(1), F.try_divide(support, F.lit(min_support - 1)))
    disclosing_pairs = pair_stats.filter(
        discloses(F.col("joint_docs") * support_weight, F.col("entity_docs"))
    ).select("entity", "cue")
    disclosing_cues = materialize(
        join_derived(cooccurrences, disclosing_pairs, ["entity", "cue"])
        .select("row", "cue")
        .distinct()
    )
    release(doc_cues, candidate_cues, cooccurrences)
    return disclosing_cues


def _together(
    terms: DataFrame,
    mentions: DataFrame,
    candidate_cues: DataFrame,
    may_disclose: Column,
    min_support: int,
) -> DataFrame:
    """Return each ``entity`` and candidate ``cue`` that co-occur in a ``row``, with their maximum ``nearness`` (0 to 1).

    A pair that is never within the proximity window needs two shared documents, so it must also co-occur outside
    the entity's longest one. That document may be an entire contact directory, so it is excluded from the all-pairs
    join and only probed for pairs found elsewhere.
    """
    entity_cols = ["entity", "entity_docs", "longest"]
    pair_cols = ["row", *entity_cols, "cue", "cue_docs", "nearness"]
    nearby_pairs = _explode_cues(_join_nearby_entities(terms, mentions)).join(
        candidate_cues, ["row", "cue"]
    )
    doc_entities = (
        mentions.filter(F.expr("row <> longest") | F.lit(min_support == 1))
        .select("row", *entity_cols)
        .distinct()
    )
    recurring_cues = candidate_cues.filter(
        F.col("holder_docs") >= min(min_support, 2)
    ).join(doc_entities, "row", "left_semi")
    same_doc_pairs = tiled_join(
        doc_entities, recurring_cues, ["row"], may_disclose
    ).withColumn("nearness", F.lit(0.0))
    pairs = nearby_pairs.select(pair_cols).union(same_doc_pairs.select(pair_cols))
    probe_pairs = pairs.withColumns(
        {"row": F.col("longest"), "nearness": F.lit(0.0)}
    ).distinct()
    longest_doc_pairs = probe_pairs.join(candidate_cues, ["row", "cue"], "left_semi")
    return (
        pairs.unionByName(longest_doc_pairs)
        .groupBy(pair_cols[:-1])
        .agg(F.max("nearness").alias("nearness"))
    )


def _join_nearby_entities(terms: DataFrame, mentions: DataFrame) -> DataFrame:
    """Join terms to nearby entities with a binned range join, keeping the cost linear in text length."""

    def explode_bins(padding: int) -> Column:
        first_bin, last_bin = (
            F.floor(offset / PROXIMITY_WINDOW_CHARS)
            for offset in (F.col("start") - padding, F.col("end") + padding)
        )
        return F.explode(F.sequence(first_bin, last_bin)).alias("stretch")

    binned_mentions = mentions.select(
        "*", F.struct("start", "end").alias("at"), explode_bins(PROXIMITY_WINDOW_CHARS)
    ).drop("start", "end")
    distance = F.greatest(
        F.col("at.start") - F.col("end"), F.col("start") - F.col("at.end")
    )
    candidate_pairs = terms.select("*", explode_bins(0)).join(
        binned_mentions.hint("shuffle_hash"), ["row", "stretch"]
    )
    return candidate_pairs.filter(distance < PROXIMITY_WINDOW_CHARS).withColumn(
        "nearness", 1 - distance / PROXIMITY_WINDOW_CHARS
    )


def _explode_cues(terms: DataFrame) -> DataFrame:
    return terms.withColumn(
        "cue", F.explode(F.array("term", _stem(F.col("term"))))
    ).filter("cue IS NOT NULL")


def _document_frequencies(docs: DataFrame) -> DataFrame:
    """Return the document frequency of every term and stem in the corpus."""
    terms = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(TERM_PATTERN), 0)
    )
    cues = let(
        terms,
        lambda doc_terms: F.concat(
            doc_terms, F.array_distinct(F.transform(doc_terms, _stem))
        ),
    )
    return (
        docs.select(F.explode_outer(cues).alias("cue"))
        .groupBy("cue")
        .agg(F.count("*").alias("cue_docs"))
    )


def _term_spans(terms: DataFrame, disclosing_cues: DataFrame) -> DataFrame:
    """Return the sorted spans of disclosing terms for each row that has any."""
    stems = disclosing_cues.toDF("row", "stem").withColumn(
        "stem_discloses", F.lit(True)
    )
    disclosing_terms = terms.join(
        disclosing_cues.toDF("row", "term").hint("shuffle_hash"), ["row", "term"]
    )
    disclosing_terms = disclosing_terms.withColumn("stem", _stem(F.col("term"))).join(
        stems, ["row", "stem"], "left"
    )
    replacement = F.coalesce(
        F.when(F.col("stem_discloses").isNull(), F.col("stem")),
        F.lit(REDACTION_PLACEHOLDER),
    )
    spans = F.collect_list(
        _span_struct(F.struct("start", "end"), F.lit("term"), replacement)
    )
    return disclosing_terms.groupBy("row").agg(F.sort_array(spans).alias("terms"))


def _stem(term: Column) -> Column:
    return F.when(
        F.length(term) > STEM_LENGTH,
        F.concat(F.substring(term, 1, STEM_LENGTH), F.lit("*")),
    )


def _span_struct(span: Column, kind: Column, replacement: Column) -> Column:
    start = span["start"].alias("start")
    end = span["end"].alias("end")
    return F.struct(start, end, kind.alias("kind"), replacement.alias("replacement"))

"""Redact personal data (PII) and the terms that could be used to infer it from the corpus.

This follows C-sanitization (Sánchez and Batet, 2016). A protected entity c has information content
-log p(c). The disclosure of a term t is their pointwise mutual information, log p(c | t) / p(c), as a
fraction of that content. Probabilities are fractions of all documents. Implemented entirely in Spark SQL.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeline.functions.joins import find_hot_keys, lookup_join
from closeline.llm.detectors import STANDARD_DETECTORS, Detector, find_mentions
from closeline.llm.rows import Materializer, scratch_tables, unique_column_name
from closeline.llm.spans import bind_once, find_matches, replace_spans
from closeline.workspace import materialize

TERM_KIND = "term"
PREFIX_LENGTHS = (6, 3)

_WORD = r"[\p{L}\p{M}\p{N}]++"

# Replaces each character of an entity in the `context` column.
_ENTITY_PLACEHOLDER = "\N{OBJECT REPLACEMENT CHARACTER}"


def prefixes(term: Column) -> Column:
    """Generalize a term to progressively shorter prefixes, such as 'zurbri*' and 'zur*'. Needs no dictionary."""
    prefix_cols = [
        F.when(F.length(term) >= n, F.concat(F.substring(term, 1, n), F.lit("*")))
        for n in PREFIX_LENGTHS
    ]
    return F.array(*prefix_cols)


@dataclass(frozen=True)
class RedactionPolicy:
    """Defines which entities are protected and how much a term may disclose about them.

    A term is risky for an entity if its disclosure is at least `max_disclosure`; a disclosure of 1 means the
    term never occurs without the entity. If they co-occur in just one distinct text, they are linked only
    when the term is within `nearby_words` words of an entity in it, like a name in a signature. Otherwise every
    rare word in a long text would be redacted. Co-occurrence in two distinct texts links them at any distance.

    `broader` maps a term to an array of increasingly general terms; nulls are skipped. A document counts
    toward a generalization's frequency if it contains any term that the generalization covers.
    """

    detectors: Sequence[Detector] = STANDARD_DETECTORS
    max_disclosure: float = 0.9
    nearby_words: int = 5
    broader: Callable[[Column], Column] = prefixes

    def __post_init__(self) -> None:
        if (
            not self.detectors
            or not 0 < self.max_disclosure <= 1
            or self.nearby_words < 0
        ):
            raise ValueError(
                "a policy needs a detector, a max_disclosure in (0, 1], and nearby_words of 0 or more"
            )


def sanitize(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Add the `spans` to redact and the `sanitized_text` with their replacements applied.

    A span has a `start` and an exclusive `end` in code points, a `kind`, a `replacement` and a
    `disclosure`. Detector spans come first, in detector order, have disclosure 1 and are replaced by a tag
    such as '[email]'; spans of different kinds may overlap. Spans of kind 'term' follow: words, compared
    in lowercase, that are risky for an entity in the same document. Each is replaced by its most specific
    generalization that is safe for all those entities, or by '[term]' if there is none. Documents without
    entities are unchanged but count toward the corpus statistics, which are computed eagerly.

    Null or empty texts have no spans, and null stays null. Texts are never truncated. The disclosure
    threshold is inclusive. Duplicate rows get the same result, and ids are not used. Other columns
    pass through unless they share a name with an output column. Empty input returns no rows.
    """
    detected = documents.select(
        F.struct("*").alias("row"),
        find_mentions(F.col("text"), policy.detectors).alias("mentions"),
    )
    clean_docs = detected.filter("size(mentions) = 0").select("row")
    # Only rows containing PII are materialized or shuffled.
    pii_docs = materialize(
        detected.filter("size(mentions) > 0").withColumn(
            "digest", F.unhex(F.sha2("row.text", 256))
        )
    )
    with scratch_tables(documents.sparkSession) as materializer:
        texts = materializer(_deduplicate_texts(pii_docs))
        entity_groups = materializer(_group_entities(texts, materializer))
        pii_texts = materializer(
            texts.join(
                entity_groups.groupBy("digest").agg(
                    F.collect_list("secret").alias("secrets")
                ),
                "digest",
            )
        )
        corpus = clean_docs.selectExpr("row.text AS context", "1L AS copies").union(
            texts.select("context", "copies")
        )
        risky_terms = materializer(
            _find_risky_terms(
                pii_texts, corpus, documents.count(), policy, materializer
            )
        )
        unsafe_terms = materializer(
            _find_unsafe_terms(pii_texts, risky_terms, entity_groups, policy)
        )
        term_spans = materialize(_find_term_spans(pii_texts, unsafe_terms, policy))

    entity_spans = F.transform(
        "mentions",
        lambda mention: _make_span(mention, mention["kind"], F.lit(None), F.lit(1.0)),
    )
    annotated = lookup_join(pii_docs, term_spans, "digest", "left").select(
        "row",
        F.concat(entity_spans, F.coalesce("term_spans", F.array())).alias("spans"),
    )
    spans_col = unique_column_name(documents, "result")
    all_docs = annotated.union(clean_docs.withColumn("spans", F.array())).select(
        "row.*", F.col("spans").alias(spans_col)
    )
    sanitized = replace_spans(
        F.col("text"), F.col(spans_col), lambda span, _: span["replacement"]
    )
    return all_docs.withColumns(
        {"spans": F.col(spans_col), "sanitized_text": sanitized}
    ).drop(spans_col)


def _deduplicate_texts(pii_docs: DataFrame) -> DataFrame:
    """Return each distinct text with its count (`copies`), its `entities` and its entity-masked `context`."""
    text = F.replace("row.text", F.lit(_ENTITY_PLACEHOLDER), F.lit(" "))
    context = replace_spans(
        text,
        F.col("mentions"),
        lambda _, length: F.repeat(F.lit(_ENTITY_PLACEHOLDER), length),
    )
    return (
        pii_docs.select(
            "digest",
            context.alias("context"),
            F.array_distinct("mentions.entity").alias("entities"),
        )
        .groupBy("digest", "context", "entities")
        .agg(F.count("*").alias("copies"))
    )


def _group_entities(texts: DataFrame, materializer: Materializer) -> DataFrame:
    """Return the entity groups (`secret`) per text `digest`, with their counts of `documents` and distinct `texts`.

    Entities that occur in exactly the same texts have the same statistics and form one group, so the
    words of an address directory are processed once rather than once per address.
    """
    occurrences = texts.select(
        "digest", "copies", F.explode("entities").alias("entity")
    )
    checksums = [
        F.bit_xor(F.xxhash64(F.lit(seed), "digest")).alias(f"checksum_{seed}")
        for seed in range(2)
    ]
    entity_group = F.struct(
        *checksums, F.sum("copies").alias("documents"), F.count("*").alias("texts")
    )
    entities = materializer(
        occurrences.groupBy("entity").agg(entity_group.alias("secret"))
    )
    return (
        lookup_join(occurrences, entities, "entity")
        .select("digest", "secret")
        .distinct()
    )


def _find_risky_terms(
    pii_texts: DataFrame,
    corpus: DataFrame,
    n_documents: int,
    policy: RedactionPolicy,
    materializer: Materializer,
) -> DataFrame:
    """Return the linked (`secret`, `term`) pairs whose `disclosure` is at or above the policy threshold."""
    cooccurrences = materializer(
        _find_cooccurrences(pii_texts, policy)
        .groupBy("secret", "term")
        .agg(
            F.expr("count(*) > 1 OR bool_or(is_nearby) AS is_linked"),
            F.sum("copies").alias("together"),
        )
        .filter("is_linked")
    )
    frequencies = (
        corpus.select(
            "copies",
            F.explode(_expand_terms(_extract_words(F.col("context")), policy)).alias(
                "term"
            ),
        )
        .groupBy("term")
        .agg(F.sum("copies").alias("frequency"))
        .join(cooccurrences.select("term").distinct(), "term", "left_semi")
    )
    information_content = F.log(F.lit(n_documents) / F.col("secret.documents"))
    disclosure = 1 + F.try_divide(
        F.log(F.col("together") / F.col("frequency")), information_content
    )
    return (
        lookup_join(cooccurrences, materializer(frequencies), "term")
        .select("secret", "term", disclosure.alias("disclosure"))
        .filter(F.col("disclosure") >= policy.max_disclosure)
    )


def _find_unsafe_terms(
    pii_texts: DataFrame,
    risky_terms: DataFrame,
    entity_groups: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return each risky `term` per text `digest`, including generalizations, with its maximum `disclosure`."""
    matched = lookup_join(
        _find_cooccurrences(pii_texts, policy),
        risky_terms,
        ["secret", "term"],
        hot=find_hot_keys(entity_groups, ["secret"]),
    )
    return matched.groupBy("digest", "term").agg(
        F.max("disclosure").alias("disclosure")
    )


def _find_term_spans(
    pii_texts: DataFrame, unsafe_terms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return `term_spans` per text `digest`, covering every occurrence of its unsafe words."""
    candidates = unsafe_terms.select(
        "*", F.posexplode_outer(policy.broader(F.col("term"))).alias("level", "option")
    )
    unsafe_candidates = unsafe_terms.selectExpr(
        "digest", "term AS option", "true AS is_unsafe"
    )
    replacements = (
        candidates.join(unsafe_candidates, ["digest", "option"], "left")
        .groupBy("digest", "term", "disclosure")
        .agg(
            F.expr(
                "min_by(option, level) FILTER (WHERE option IS NOT NULL AND is_unsafe IS NULL) AS general"
            )
        )
    )
    words = pii_texts.select(
        "digest", F.explode(find_matches(F.col("context"), _WORD)).alias("word")
    )
    span = _make_span(
        F.col("word"), F.lit(TERM_KIND), F.col("general"), F.col("disclosure")
    )
    return (
        words.withColumn("term", F.lower("word.value"))
        .join(replacements, ["digest", "term"])
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(span)).alias("term_spans"))
    )


def _find_cooccurrences(pii_texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Pair each text's terms with its entity groups. Distant terms pair only with groups found in multiple texts."""
    nearby_terms = _expand_terms(
        _extract_context_words(F.col("context"), policy.nearby_words), policy
    )
    distant_terms = F.array_except(
        _expand_terms(_extract_words(F.col("context")), policy), nearby_terms
    )
    recurring = pii_texts.withColumn(
        "secrets", F.filter("secrets", lambda group: group["texts"] > 1)
    )

    def explode_pairs(texts: DataFrame, terms: Column, is_nearby: bool) -> DataFrame:
        exploded = texts.withColumn("term", F.explode(terms)).withColumn(
            "secret", F.explode("secrets")
        )
        return exploded.select(
            "digest", "copies", "secret", "term", F.lit(is_nearby).alias("is_nearby")
        ).dropna()

    return explode_pairs(pii_texts, nearby_terms, True).union(
        explode_pairs(recurring.filter("size(secrets) > 0"), distant_terms, False)
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _extract_context_words(context: Column, n_words: int) -> Column:
    """Return up to `n_words` words before and after each entity."""

    def take_adjacent_words(segments: Column) -> Column:
        n_entities = F.size(segments) - 1
        before = F.transform(
            F.slice(segments, 1, n_entities),
            lambda words: F.slice(F.reverse(words), 1, n_words),
        )
        after = F.transform(
            F.slice(segments, 2, n_entities), lambda words: F.slice(words, 1, n_words)
        )
        return F.flatten(F.concat(before, after))

    return bind_once(
        F.transform(F.split(context, f"{_ENTITY_PLACEHOLDER}++"), _extract_words),
        take_adjacent_words,
    )


def _expand_terms(words: Column, policy: RedactionPolicy) -> Column:
    """Return the distinct lowercased words and all their generalizations. The result may contain a null."""

    def add_generalizations(terms: Column) -> Column:
        generalizations = F.transform(
            terms, lambda term: F.coalesce(policy.broader(term), F.array())
        )
        return F.array_union(terms, F.flatten(generalizations))

    return bind_once(
        F.transform(F.array_distinct(words), lambda word: F.lower(word)),
        add_generalizations,
    )


def _make_span(
    location: Column, kind: Column, generalization: Column, disclosure: Column
) -> Column:
    return F.struct(
        location["start"].alias("start"),
        location["end"].alias("end"),
        kind.alias("kind"),
        F.coalesce(generalization, F.concat(F.lit("["), kind, F.lit("]"))).alias(
            "replacement"
        ),
        disclosure.alias("disclosure"),
    )

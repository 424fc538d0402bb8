"""Hiding personal data, and the words that would give it away (Sanchez and Batet, "C-sanitized", 2016).

Patterns find the protected entities: e-mail addresses, IP addresses, card numbers and phone numbers.
Blanking an address is of little use while a surname that only ever stands beside it remains. So the corpus
is asked how much each term of a text tells about each entity in it:

    disclosure(entity, term) = PMI(entity; term) / IC(entity) = 1 - log P(entity | term) / log P(entity)

It is 0 for a term that says nothing and 1 for a term that leaves no doubt. Everything here is built from
SQL functions, and only the texts that hold an entity are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    first,
    forall,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    repeat,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tidewatch.llm.spans import (
    to_hash_set,
    hash_set_contains,
    let,
    find_match_spans,
    replace_spans,
)
from tidewatch.llm.tasks import clean_text_col
from tidewatch.operators.joins import join_lookup
from tidewatch.session import materialize

WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
TERM_PATTERN = f"{WORD_CHAR_PATTERN}++"

# The kind of the spans that the corpus statistics add.
SENSITIVE_TERM_KIND = "term"


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0)


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn(digit: Column, from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + from_right % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = aggregate(
        transform(reverse(_extract_digits(value)), luhn),
        lit(0),
        lambda total, x: total + x,
    )
    return size(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return size(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class EntityType:
    """A kind of entity: the matches of a Java ``pattern`` that pass a check. A match that fails is not retried."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull


# The look-behinds and possessive quantifiers change no match. They keep long runs of letters or digits from
# taking quadratic time or overflowing the stack.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    EntityType("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    EntityType("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    EntityType("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)

# No entity is without one of these, and most texts are.
PII_PREFILTER_PATTERN = "[0-9@]"


@dataclass(frozen=True)
class RedactionPolicy:
    """Which terms are hidden, and how.

    A term occurs with an entity if they are in the same text, however far apart.

    ``min_texts``: the different texts in which they must occur together. One is enough by default, since a
    search of the original corpus for a term that occurs nowhere else leads straight to the entity.
    ``generalise_at``: from this disclosure on, a term gives way to its entry in ``broader`` (keys in lower
    case), or else to ``[NUMBER]``, ``[NAME]`` or ``[WORD]``.
    ``remove_at``: from this disclosure on, it gives way to ``[REMOVED]``.
    """

    min_texts: int = 1
    generalise_at: float = 0.9
    remove_at: float = 1.0
    broader: Mapping[str, str] = field(default_factory=dict)


def redact_pii(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Add ``spans`` and ``sanitised``, the ``text`` with those spans replaced, to every row.

    Spans have ``start``, ``end``, ``kind`` and ``stand_in``, and are sorted by start and then by kind in the
    order of ``KINDS``. Entities of different kinds may overlap. A term that reveals an entity is hidden
    throughout every text that holds the entity. A text without an entity is never changed.

    A null text has no spans and stays null. Results depend on the text alone, so ids may be null or
    repeated, and equal texts get equal results. No rows give no rows.
    """
    rows = docs.select(struct("*").alias("doc"), clean_text_col().alias("text"))
    text, entities = col("text"), col("entities")
    found = when(text.rlike(PII_PREFILTER_PATTERN), find_entity_spans(text))
    marked = rows.withColumns({"entities": found, "text_hash": xxhash64(text)})
    personal = materialize(
        marked.where(size(entities) > 0).drop("text"), "personal-texts"
    )
    personal = personal.withColumn(
        "text", make_valid_utf8(col("doc.text").cast("string"))
    )

    hidden = materialize(
        _find_sensitive_terms(rows, personal, policy), "revealing-terms"
    )
    with_terms = sort_array(concat(entities, _find_term_spans(col("terms"), policy)))
    changed = (
        join_lookup(personal, hidden, ["text_hash"], "left")
        .withColumn("spans", when(isnull("terms"), entities).otherwise(with_terms))
        .select(
            "doc",
            "spans",
            replace_spans(text, col("spans"), lambda span, _: span["stand_in"]).alias(
                "sanitised"
            ),
        )
    )
    clean = marked.where(zeroifnull(size(entities)) <= 0).select(
        "doc", array(), "doc.text"
    )
    spans = transform("spans", lambda span: span.dropFields("rank", "value"))
    result = (
        col("doc").withField("spans", spans).withField("sanitised", col("sanitised"))
    )
    return changed.union(clean).select(result.alias("doc")).select("doc.*")


def find_entity_spans(text: Column) -> Column:
    """The entities in a text, by start and then by kind."""

    def of_kind(rank: int, kind: EntityType) -> Column:
        valid = F.filter(
            find_match_spans(text, kind.pattern),
            lambda match: kind.is_valid(match["value"]),
        )
        return transform(
            valid,
            lambda match: _build_span(
                match, rank, kind.name, lit(f"[{kind.name.upper()}]")
            ),
        )

    return sort_array(
        concat(*(of_kind(rank, kind) for rank, kind in enumerate(ENTITY_TYPES)))
    )


def _build_span(match: Column, rank: int, kind: str, stand_in: Column) -> Column:
    return struct(
        match["start"].alias("start"),
        lit(rank).alias("rank"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        stand_in.alias("stand_in"),
        match["value"].alias("value"),
    )


def _mask_entities() -> Column:
    """The ``text`` with spaces in place of its ``entities``, so that all positions stay the same."""
    return replace_spans(
        col("text"), col("entities"), lambda _, length: repeat(lit(" "), length)
    )


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(TERM_PATTERN), 0))


def _find_sensitive_terms(
    rows: DataFrame, personal: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """For each ``text_hash``, the ``terms`` that disclose too much of an entity in it, with their ``disclosure``."""
    texts = materialize(_deduplicate_texts(personal), "personal-terms")
    copies, text = col("copies"), col("text")
    with_term = (
        rows.select(explode(_extract_terms(text)).alias("term"), lit(1).alias("copies"))
        .union(texts.select(explode("attached"), copies))
        .groupBy("term")
        .agg(F.sum(copies).alias("with_term"))
    )
    terms = texts.select(
        "text_hash", copies, explode(concat("terms", "attached")).alias("term")
    )

    # One more document than there are keeps the information of an entity in all of them above zero.
    documents = rows.count() + 1
    threshold = min(policy.generalise_at, policy.remove_at)

    def disclosure(with_both: Column, with_entity: Column) -> Column:
        return 1 - log(col("with_term") / with_both) / log(documents / with_entity)

    # A pair occurs no more often than the rarer of the two, so one that falls short even then need not be counted.
    # A term does best with an entity as frequent as itself, or else with the most frequent one.
    mentions = _get_entity_mentions(texts)
    with_entity = col("with_entity")
    at_most = least("with_term", lit(mentions.agg(F.max(with_entity)).first()[0] or 1))
    rare = with_term.where(disclosure(at_most, at_most) >= threshold)
    pairs = (
        join_lookup(terms, rare, ["term"])
        .join(mentions, "text_hash")
        .where(disclosure(least("with_term", with_entity), with_entity) >= threshold)
    )
    # Few pairs are left of each task's terms, so they are regrouped rather than written as many tiny files.
    pairs = materialize(pairs.hint("rebalance"), "term-pairs")
    revealing = (
        pairs.groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum(copies).alias("with_both"), count("*").alias("texts"))
        .where(col("texts") >= policy.min_texts)
        .select(
            "entity",
            "term",
            disclosure(col("with_both"), with_entity).alias("disclosure"),
        )
        .where(col("disclosure") >= threshold)
    )
    return (
        join_lookup(pairs, revealing, ["entity", "term"])
        .groupBy("text_hash", "term")
        .agg(F.max("disclosure").alias("disclosure"))
        .groupBy("text_hash")
        .agg(collect_list(struct("term", "disclosure")).alias("terms"))
    )


def _deduplicate_texts(personal: DataFrame) -> DataFrame:
    """Each distinct text's ``copies``, ``entities`` and ``terms``, and the terms only ``attached`` to an entity."""

    def entity(span: Column) -> Column:
        is_number = span["kind"].isin("card", "phone")
        return when(
            is_number, array_join(_extract_digits(span["value"]), "")
        ).otherwise(lower(span["value"]))

    return (
        personal.groupBy("text_hash")
        .agg(
            count("*").alias("copies"),
            first("text").alias("text"),
            first("entities").alias("entities"),
        )
        .withColumn("terms", _extract_terms(col("text")))
        .withColumn("attached", array_except(_extract_terms(_mask_entities()), "terms"))
        .withColumn("entities", array_distinct(transform("entities", entity)))
        .drop("text")
    )


def _get_entity_mentions(texts: DataFrame) -> DataFrame:
    """One row per ``text_hash`` and ``entity`` in it, with the number of documents ``with_entity``.

    Entities that occur in just the same texts have the same scores, so one stands for them all. A log with
    thousands of addresses of its own thus pairs each of its terms with one.
    """
    mentions = texts.select("text_hash", "copies", explode("entities").alias("entity"))
    same_texts = struct(
        *(bit_xor(xxhash64(lit(salt), "text_hash")) for salt in range(2))
    )
    chosen = (
        mentions.groupBy("entity")
        .agg(F.sum("copies").alias("with_entity"), same_texts.alias("texts"))
        .groupBy("texts", "with_entity")
        .agg(F.min("entity").alias("entity"))
    )
    return materialize(
        join_lookup(mentions, chosen, ["entity"]).select(
            "text_hash", "entity", "with_entity"
        ),
        "mentions",
    )


def _find_term_spans(terms: Column, policy: RedactionPolicy) -> Column:
    """Every occurrence of the ``terms`` outside the text's entities."""
    broader = create_map(*map(lit, chain.from_iterable(policy.broader.items()))).cast(
        "map<string, string>"
    )

    def general(word: Column) -> Column:
        kind = (
            when(word.rlike(r"^\p{N}"), "[NUMBER]")
            .when(word.rlike(r"^\p{Lu}"), "[NAME]")
            .otherwise("[WORD]")
        )
        return coalesce(try_element_at(broader, lower(word)), kind)

    def hide(known: Column) -> Column:
        def as_span(word: Column) -> Column:
            is_removed = hash_set_contains(lower(word["value"]), known["removed"])
            return _build_span(
                word,
                len(ENTITY_TYPES),
                SENSITIVE_TERM_KIND,
                when(is_removed, "[REMOVED]").otherwise(general(word["value"])),
            )

        words = F.filter(
            find_match_spans(known["text"], TERM_PATTERN),
            lambda word: hash_set_contains(lower(word["value"]), known["all"]),
        )
        return transform(words, as_span)

    removed = F.filter(terms, lambda term: term["disclosure"] >= policy.remove_at)[
        "term"
    ]
    sets = to_hash_set(terms["term"]).alias("all"), to_hash_set(removed).alias(
        "removed"
    )
    return let(struct(_mask_entities().alias("text"), *sets), hide)

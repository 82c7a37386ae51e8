"""Extract candidate PII spans and their classification features using only built-in Spark SQL functions.

The regexes use possessive quantifiers and only match from the start of a run of their characters, so they run in linear
time without stack growth on any input.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    flatten,
    forall,
    get,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    struct,
    transform,
    when,
)

from fitledger.llm.frames import constant, let, running

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birthdate")
CONTEXT_CHARS = 32
# Context keywords that precede PII or common false positives, in English, German, French and Spanish.
CONTEXT_PATTERNS = (
    "mail|write|contact|kontakt|correo|courriel",
    "ip|client|host|logged|address",
    "card|visa|amex|account|iban|karte|konto|carte|compte|tarjeta|cuenta",
    "call|phone|tel|tél|mobil|fax|cell|ruf|handy|appel|llam|móvil",
    "ssn|social|tax",
    "born|birth|dob|geb|née? le|naissance|nacid|nacimiento",
    "order|invoice|tracking|serial|isbn|sku|part|ref|version|build|total|price|bestell|rechnung|factur|commande|pedido",
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def compute_luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return weighted % 10 + (weighted > 9).cast("int")

    def passes_luhn_check(digits: Column) -> Column:
        checksum = aggregate(
            transform(F.split(reverse(digits), ""), compute_luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), passes_luhn_check)


def _is_ip_address(value: Column) -> Column:
    return forall(
        F.split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost, non-overlapping matches of ``pattern`` in texts that match ``trigger``.

    If a ``proof`` validator is set, only matches that pass it are kept, and they are marked ``certain``. Other
    generators favor recall and leave classification to the model.
    """

    kind: str
    pattern: str
    trigger: str = "[0-9]"
    proof: Callable[[Column], Column] | None = None


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        proof=lambda value: value.isNotNull(),
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", proof=_is_ip_address
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", proof=_is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        proof=lambda value: length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]{1,64}+(?: ?[\[(]at[\])] ?| at )[\w-]{1,63}+"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[a-z]{2,63}+){1,4}+",
        trigger=r"(?i)[\[( ](?:at[\])]|dot[\]) ])",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])",
        trigger=":",
    ),
    CandidateGenerator(
        "card", r"[0-9](?<!\w.)[0-9]{3}(?:[0-9]{9,15}+|(?:[ -][0-9]{4,6}+){2,3})(?!\w)"
    ),
    CandidateGenerator("phone", r"[(0-9](?<![\w+].)[0-9 ()./-]{5,18}[0-9](?!\w)"),
    CandidateGenerator(
        "ssn", r"[0-9](?<![\w-].)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "birthdate", r"[0-9](?<![\w.].)[0-9]{0,3}[./-][0-9]{1,2}[./-][0-9]{2,4}(?!\w)"
    ),
)


def find_candidates(text: Column) -> Column:
    """Return an array of possibly overlapping candidates from all generators.

    Each has ``generator``, ``kind``, ``certain``, ``start`` and exclusive ``end`` offsets in code points, the matched
    ``value``, and ``before`` and ``after`` context, which stops at the same generator's adjacent match.
    """
    triggers = list(dict.fromkeys(generator.trigger for generator in GENERATORS))

    def run_generators(triggered: Column) -> Column:
        splits = [
            when(
                triggered[triggers.index(generator.trigger)],
                _split_at_matches(text, generator_id, generator),
            )
            for generator_id, generator in enumerate(GENERATORS)
        ]
        return array_compact(array(*splits))

    candidates = flatten(
        transform(
            let(array(*(text.rlike(trigger) for trigger in triggers)), run_generators),
            _compute_match_offsets,
        )
    )
    return F.filter(candidates, _is_valid_candidate)


def _split_at_matches(
    text: Column, generator_id: int, generator: CandidateGenerator
) -> Column:
    def with_gaps(values: Column) -> Column:
        metadata = {
            "generator": generator_id,
            "kind": generator.kind,
            "certain": generator.proof is not None,
        }
        match_fields = values.alias("values"), F.split(text, generator.pattern).alias(
            "gaps"
        )
        split = struct(
            *(lit(value).alias(name) for name, value in metadata.items()), *match_fields
        )
        return when(size(values) > 0, split)

    return let(regexp_extract_all(text, lit(generator.pattern), 0), with_gaps)


def _compute_match_offsets(split: Column) -> Column:
    """Build candidates with offsets. Gaps and matches alternate, so each end offset is a running sum of their lengths."""
    values, gaps = split["values"], split["gaps"]
    ends = running(
        transform(values, lambda value, i: length(get(gaps, i)) + length(value)),
        operator.add,
    )

    def build_candidate(end: Column, i: Column) -> Column:
        return struct(
            *(split[name].alias(name) for name in ("generator", "kind", "certain")),
            (end - length(get(values, i))).alias("start"),
            end.alias("end"),
            get(values, i).alias("value"),
            right(get(gaps, i), lit(CONTEXT_CHARS)).alias("before"),
            left(get(gaps, i + 1), lit(CONTEXT_CHARS)).alias("after"),
        )

    return transform(ends, build_candidate)


def _is_valid_candidate(candidate: Column) -> Column:
    is_valid = when(~candidate["certain"], True)
    for generator_id, generator in enumerate(GENERATORS):
        if generator.proof:
            is_valid = is_valid.when(
                candidate["generator"] == generator_id,
                generator.proof(candidate["value"]),
            )
    return is_valid


def features(candidate: Column) -> Column:
    """Return a feature vector of small integers describing a candidate's format and context."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    count_patterns = (
        "[0-9]",
        "[0-9]+",
        "[A-Za-z]",
        " ",
        r"\.",
        "-",
        ":",
        "/",
        r"[\[(]",
    )
    length_patterns = ("^[0-9]*", "[0-9]*$")
    flags = (
        _is_card_number(value),
        value.startswith("0"),
        value.contains("::"),
        value.rlike(r"(?<![0-9])(19|20)[0-9]{2}(?![0-9])"),
        value.rlike(r"(?i)\b(com|org|net|edu|gov|de|fr|es|uk|io)$"),
        before.rlike(r"[0-9][ .,:/-]?$"),
        before.rlike(r"[$€£#=] ?$"),
        after.rlike(r"^[ .,:/-]?[0-9]"),
        after.rlike(r"(?i)^ ?(%|€|\$|(usd|eur|km|kg|ms|bytes|people|views)\b)"),
        *(
            before.rlike(
                rf"(?iu)(?<!\p{{L}})({cue})\p{{L}}*+(\P{{L}}++\p{{L}}++)?\P{{L}}*+$"
            )
            for cue in CONTEXT_PATTERNS
        ),
    )
    return array(
        *((candidate["kind"] == kind).cast("int") for kind in KINDS),
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in count_patterns),
        *(length(regexp_extract(value, pattern, 0)) for pattern in length_patterns),
        *(flag.cast("int") for flag in flags),
    )


def kind_order(kind: Column) -> Column:
    return array_position(constant(KINDS, "array<string>"), kind)

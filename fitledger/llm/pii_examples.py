"""Synthetic annotated sentences for training the default PII model when users have no labeled spans of their own.

All values are generated from format templates, and none come from real personal data.
"""

from itertools import product
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from fitledger.llm.frames import constant

# Characters that each format placeholder can be replaced with.
PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "%": digits[1:],
    "?": ascii_lowercase,
    "^": ascii_uppercase,
    "*": digits + "abcdef",
}
CARD_FORMATS = (
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "3### ###### #####",
)
PHONE_FORMATS = (
    "(###) ###-####",
    "%##-###-####",
    "0## ########",
    "0### / ######",
    "0# ## ## ## ##",
)
PLAIN_PHONE_FORMATS = (
    "%#########",
    "0##########",
    "%##.###.####",
    "%##-####",
    "%## ### ###",
)
DATE_FORMATS = ("19##-0%-1#", "2#.0%.19##", "0%/1#/20##", "%/%/##")
PREFIX_FORMATS = ("", "^???? ?? ", "??? ??????, ", "???????. ", "?? ???\n")
SUFFIX_FORMATS = ("", ". ^???", " ???? ???", ", ?????", "\n^?", "!! ^^^")

# Each entry is (PII kind or None for a hard negative, preceding context keywords, value formats).
EXAMPLE_TEMPLATES = (
    (
        "email",
        ("", "write to ", "Contact: ", "correo "),
        (
            "?????? [at] ????? [dot] com",
            "????.?????(at)??????.org",
            "?????## at ????? dot net",
            "???(at)????(dot)??",
        ),
    ),
    (
        "ip",
        ("", "client ", "IP ", "logged in from "),
        (
            "2***:****:****:****:****:****:****:****",
            "fe80::****:****:****:****",
            "2001:db8::***",
            "2***:***:*::*",
        ),
    ),
    (
        "card",
        ("", "", "", "card ", "Visa ", "account no. ", "Karte ", "tarjeta "),
        CARD_FORMATS,
    ),
    ("phone", ("", "", "call ", "Tel. ", "phone: ", "appelez le "), PHONE_FORMATS),
    (
        "phone",
        ("call ", "Tel. ", "phone number: ", "mobile ", "Handy ", "llame al "),
        PLAIN_PHONE_FORMATS,
    ),
    ("ssn", ("", "SSN ", "social security: "), ("###-##-####",)),
    ("ssn", ("SSN: ", "tax id ", "social security "), ("#########", "### ## ####")),
    (
        "iban",
        ("", "IBAN ", "Konto: ", "compte "),
        (
            "DE## #### #### #### #### ##",
            "FR" + "#" * 25,
            "GB## ^^^^ #### #### #### ##",
            "NL##^^^^##########",
        ),
    ),
    (
        "birthdate",
        (
            "born ",
            "born on ",
            "date of birth: ",
            "DOB ",
            "geboren am ",
            "née le ",
            "nacido el ",
        ),
        DATE_FORMATS,
    ),
    (
        None,
        (
            "order ",
            "invoice no. ",
            "tracking number ",
            "serial ",
            "Bestellung ",
            "ref: ",
            "SKU ",
            "factura ",
        ),
        (
            *CARD_FORMATS[:3],
            *PLAIN_PHONE_FORMATS,
            "%##-###-####",
            "###-##-####",
            "^^##########",
        ),
    ),
    (
        None,
        ("", "on ", "updated ", "published on ", "am ", "le "),
        (*DATE_FORMATS, "20##-0%-1# 1#:##:##"),
    ),
    (None, ("", "ISBN "), ("978##########", "978-#-###-#####-#")),
    (
        None,
        ("", "version ", "build "),
        ("%.##.####", "%#.#.####.###", "%##.%##.%##.%##", "%#.%##.%#.%", "%.#.##"),
    ),
    (
        None,
        ("", "total ", "$", "price "),
        (*("%" + "#" * n for n in (6, 8, 9, 12)), "%## ### ###", "%####.##"),
    ),
    (None, ("", "in "), ("19##-20##", "(19##) %#-%##", "19## 19## 20## 20##")),
    (None, ("", "in "), ("%# %# %# %# %#", "% % % %", "0.########")),
    (
        None,
        ("", "at "),
        (
            "1#:##:##",
            "**:**:**:**:**:**",
            "::add",
            "%.###.###.### people",
            "%##-%###",
            "^^##^^^^####",
        ),
    ),
    (
        None,
        ("", "we "),
        (
            "look at the dot product",
            "meet at noon.then",
            "found at ??????.com",
            "stare at a dot ????",
        ),
    ),
)


def generate_annotated_examples(
    spark: SparkSession, n_examples: int = 8000
) -> DataFrame:
    """Generate deterministic rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``)."""
    templates = [
        {"kind": kind, "cue": cue, "format": value_format}
        for kind, cues, formats in EXAMPLE_TEMPLATES
        for cue, value_format in product(cues, formats)
    ]
    template = _choose_by_hash(
        constant(templates, "array<struct<kind: string, cue: string, format: string>>"),
        lit("case"),
    )
    prefix, suffix = (
        _choose_by_hash(constant(formats, "array<string>"), lit(len(formats)))
        for formats in (PREFIX_FORMATS, SUFFIX_FORMATS)
    )
    segments_df = spark.range(n_examples).select(
        template["kind"].alias("kind"),
        concat(_fill_placeholders(prefix, "opening"), template["cue"]).alias("before"),
        _fill_placeholders(template["format"], "value").alias("value"),
        _fill_placeholders(suffix, "closing").alias("after"),
    )
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    spans = array_compact(array(when(col("kind").isNotNull(), span)))
    return segments_df.select(
        concat("before", "value", "after").alias("text"), spans.alias("spans")
    )


def _choose_by_hash(choices: Column, *salt: Column) -> Column:
    return get(choices, pmod(xxhash64("id", *salt), size(choices)).cast("int"))


def _fill_placeholders(value_format: Column, salt: str) -> Column:
    alphabets = constant(
        {
            placeholder: list(chars)
            for placeholder, chars in PLACEHOLDER_ALPHABETS.items()
        },
        "map<string, array<string>>",
    )

    def substitute_char(char: Column, position: Column) -> Column:
        return _choose_by_hash(
            coalesce(try_element_at(alphabets, char), array(char)), lit(salt), position
        )

    return array_join(transform(split(value_format, ""), substitute_char), "")

"""English lexeme extraction matching PostgreSQL's `english` full-text search configuration.

Each text is only split on whitespace. The expensive steps, tokenization and stemming, run once per distinct
chunk in the corpus, and the results are joined back. Stemming follows M. F. Porter's published
description of the English (Porter2) stemmer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    flatten,
    left,
    length,
    lit,
    lower,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    right,
    sort_array,
    split,
    transform,
    translate,
    when,
)

from listenlake.operators.joins import join_lookups, optional
from listenlake.session import materialize

# The standard English stop words.
STOP_WORDS = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers
    herself it its itself they them their theirs themselves what which who whom this that these those am is
    are was were be been being have has had having do does did doing a an the and but if or because as until
    while of at by for with about against between into through during before after above below to from up
    down in out on off over under again further then once here there when where why how all any both each few
    more most other some such no nor not only own same so than too very s t can will just don should now
""".split()

# Longer tokens produce no lexeme and are reported separately.
_MAX_TOKEN_BYTES = 2046

# Token patterns; `_TOKEN` sets their match order. Tags, entities and URL schemes are skipped.
_TAG = r"</?[A-Za-z][^<>]*+>"
_SKIPPED = r"&#?[A-Za-z0-9]++;|[A-Za-z]++://"
_DOTTED = r"[A-Za-z0-9]++(?:[._-][A-Za-z0-9]++)*+"
_HOST = _DOTTED + r"(?<=\.[A-Za-z]{2,24})(?::[0-9]++)?"
_EMAIL = f"{_DOTTED}@{_HOST}"
_URL = _HOST + r"""(?:/[!-~&&[^"<>\\^`{|}]]++)?"""
_PATH = r"(?:[A-Za-z0-9]++)?(?:/\w[\w-]*+(?:\.\w[\w-]*+)*+)++|[A-Za-z][A-Za-z0-9]*+(?:\.\w[\w-]*+)++"
_DECIMAL = r"[-+]?[0-9]++(?:(?:\.[0-9]++)?[eE][-+]?[0-9]++|(?:\.[0-9]++)++)"
_WORD = r"[0-9]*+\p{L}[\p{L}\p{M}0-9]*+"
_COMPOUND = f"{_WORD}(?:-{_WORD})++"
_INTEGER = r"[-+]?[0-9]++"
_TOKEN = f"{_SKIPPED}|({'|'.join([_EMAIL, _URL, _PATH, _DECIMAL, _COMPOUND, _WORD, _INTEGER])})"

# Porter2 exceptions: irregular stems, invariant words, and words that are invariant after plural removal.
IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
INVARIANT_WORDS = ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")
INVARIANT_SINGULARS = (
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
)

# Derivational suffixes and their replacements for Porter2 steps 2 to 4, applied in that order.
STEP2_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
STEP3_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
STEP4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)

# Suffixes that are only replaced after specific letters, and suffixes that must be in the R2 region.
_REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}
_R2_ONLY_SUFFIXES = ("ative", *STEP4_SUFFIXES)

# A y that acts as a consonant is marked as Y during stemming.
_SYLLABLE = "[^aeiouy]*+[aeiouy]++[^aeiouy]"
_SHORT_SYLLABLE_ENDING = "(^[aeiouy][^aeiouy]|[^aeiouy][aeiouy][^aeiouywxY])$"


def extract_english_lexemes(
    df: DataFrame, *, keys: Sequence[str], text: str, name: str
) -> DataFrame:
    """Return (keys, name, overlong_tokens): each row's distinct lexemes and any tokens over the length limit.

    Both arrays are sorted by code point, and are null if the text is null.
    """
    chunks = array_distinct(split(regexp_replace(text, rf"{_TAG}|[\t\n\r]", " "), " "))
    chunks_df = df.select(*keys, explode_outer(chunks).alias("chunk"))
    tokens_df = (
        chunks_df.select("chunk")
        .distinct()
        .withColumn("token", explode(tokenize_english(col("chunk"))))
    )
    overlong_tokens = collect_list(when(col("lexeme").isNull(), col("token"))).alias(
        "overlong"
    )
    by_chunk = with_lexeme(tokens_df).groupBy("chunk")
    vocabulary_df = materialize(
        by_chunk.agg(collect_list("lexeme").alias("lexemes"), overlong_tokens)
    )

    def collect_sorted_distinct(column: str) -> Column:
        return when(
            count("chunk") > 0,
            sort_array(array_distinct(flatten(collect_list(column)))),
        )

    return (
        join_lookups(chunks_df, optional(vocabulary_df, "chunk"), row_id=keys)
        .groupBy(*keys)
        .agg(
            collect_sorted_distinct("lexemes").alias(name),
            collect_sorted_distinct("overlong").alias("overlong_tokens"),
        )
    )


def tokenize_english(text: Column) -> Column:
    """Return distinct lowercase tokens, excluding stop words. Compounds and URLs also yield their parts."""
    tokens = array_distinct(regexp_extract_all(text, lit(_TOKEN)))

    def split_token(token: Column) -> Column:
        return (
            when(token.rlike(f"^{_COMPOUND}$"), split(token, "-"))
            .when(token.rlike(f"^{_HOST}/"), split(token, "(?=/)", 2))
            .otherwise(array())
        )

    splittable_tokens = F.filter(
        tokens, lambda token: token.contains("-") | token.contains("/")
    )
    joined_tokens = array_join(
        concat(tokens, flatten(transform(splittable_tokens, split_token))), " "
    )
    return array_except(split(lower(joined_tokens), " "), lit(["", *STOP_WORDS]))


def with_lexeme(tokens_df: DataFrame) -> DataFrame:
    """Add a `lexeme` for each `token`. Words are stemmed; numbers, addresses and similar tokens are unchanged."""
    token = col("token")
    stem = col("stem")
    singular = col("singular")
    r1_prefix = f"^(?>gener|commun|arsen|{_SYLLABLE})"
    stems_df = (
        tokens_df.withColumn("stem", regexp_replace(token, "(^|[aeiouy])y", "$1Y"))
        .withColumns(
            {
                "region1": _find_region_start(r1_prefix),
                "region2": _find_region_start(r1_prefix + _SYLLABLE),
            }
        )
        .withColumn("singular", _strip_plural_suffix(stem))
        .withColumn("stem", _strip_verb_suffix(singular))
        .withColumn("stem", regexp_replace(stem, "(.[^aeiouy])[yY]$", "$1i"))
    )
    for suffixes in (STEP2_SUFFIXES, STEP3_SUFFIXES, STEP4_SUFFIXES):
        stems_df = stems_df.withColumn("stem", _replace_longest_suffix(stem, suffixes))
    should_stem = token.rlike(r"^[\p{L}\p{M}-]{3,}$") & ~token.isin(*INVARIANT_WORDS)
    lexeme = coalesce(
        when(~should_stem, token),
        _map_literal(IRREGULAR_STEMS)[token],
        when(singular.isin(*INVARIANT_SINGULARS), singular),
        translate(_strip_final_e_or_l(stem), "Y", "y"),
    )
    return stems_df.select(
        *tokens_df.columns,
        when(octet_length(token) <= _MAX_TOKEN_BYTES, lexeme).alias("lexeme"),
    )


def _find_region_start(prefix_pattern: str) -> Column:
    return coalesce(length(regexp_substr("stem", lit(prefix_pattern))), length("stem"))


def _strip_plural_suffix(word: Column) -> Column:
    return (
        when(word.rlike("(sses|..ie[sd])$"), _drop_last_chars(word, 2))
        .when(word.rlike("(ie[sd]|[aeiouy].*[^us]s)$"), _drop_last_chars(word, 1))
        .otherwise(word)
    )


def _strip_verb_suffix(word: Column) -> Column:
    before_eed = regexp_replace(word, "eed(ly)?$", "")
    base = regexp_replace(word, "(ed|ing)(ly)?$", "")
    is_short = (length(base) == col("region1")) & base.rlike(_SHORT_SYLLABLE_ENDING)
    return (
        when(
            (before_eed != word) & (length(before_eed) >= col("region1")),
            concat(before_eed, lit("ee")),
        )
        .when((before_eed != word) | (base == word) | ~base.rlike("[aeiouy]"), word)
        .when(base.rlike(r"([bdfgmnprt])\1$"), _drop_last_chars(base, 1))
        .when(base.rlike("(at|bl|iz)$") | is_short, concat(base, lit("e")))
        .otherwise(base)
    )


def _replace_longest_suffix(word: Column, replacements: Mapping[str, str]) -> Column:
    """Replace the longest matching suffix. If its conditions fail, no shorter suffix is tried."""
    suffix = regexp_substr(word, lit(f"({'|'.join(replacements)})$"))
    base = _drop_last_chars(word, length(suffix))
    region_start = when(suffix.isin(*_R2_ONLY_SUFFIXES), col("region2")).otherwise(
        col("region1")
    )
    has_valid_ending = coalesce(
        _map_literal(_REQUIRED_PRECEDING_LETTERS)[suffix].contains(right(base, lit(1))),
        lit(True),
    )
    replaced = concat(base, _map_literal(replacements)[suffix])
    return when((length(base) >= region_start) & has_valid_ending, replaced).otherwise(
        word
    )


def _strip_final_e_or_l(word: Column) -> Column:
    base = _drop_last_chars(word, 1)
    in_r1 = length(base) >= col("region1")
    in_r2 = length(base) >= col("region2")
    should_strip_e = word.endswith("e") & (
        in_r2 | (in_r1 & ~base.rlike(_SHORT_SYLLABLE_ENDING))
    )
    return when(should_strip_e | (word.endswith("ll") & in_r2), base).otherwise(word)


def _drop_last_chars(word: Column, num_chars: Column | int) -> Column:
    return left(word, length(word) - num_chars)


def _map_literal(entries: Mapping[str, str]) -> Column:
    return map_from_arrays(lit(list(entries)), lit(list(entries.values())))

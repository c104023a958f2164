"""Document quality filters based on repetition counts and divergence from known language profiles.

Each text is summarized by two histograms: one over character classes and one over a language's most common words.
Both are compared with the language profiles using the Jensen-Shannon distance. All metrics are Spark SQL
expressions, and evaluating a document needs no shuffle.
"""

from __future__ import annotations

import json
import math
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_remove,
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    desc,
    element_at,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    log1p,
    map_contains_key,
    map_values,
    octet_length,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from snapferry.operators.survivors import top_n_per_key
from snapferry.runtime import ScratchDir, create_lookup_table

CHARACTER_CLASSES = ("space", "letter", "capital", "digit", "punctuation", "other")

# In Java regexes, whitespace is only U+0020 and U+0009 to U+000D.
_WORD = r"\S++"
# These two patterns scan the full text. They list each character because Java matches such lists faster than ranges.
_NON_SPACE_WHITESPACE = r"[\t\n\x0B\f\r]"
_ASCII_LOWERCASE_OR_SPACE = f"[{string.ascii_lowercase} ]+"
_NON_CAPITAL_LETTERS = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_PUNCTUATION = r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}]+"""
_NOT_SYMBOLS = r"[^#*$%&|<>]+"
_COMMON_WORD_DOC_FREQUENCY = 0.4
# Longer words are first counted by hash bucket. Both values affect only performance, not results.
_SHORT_WORD_CHARS, _BUCKETS = 5, 1 << 13
# Total weight of the words in one text. Integer weights keep sums independent of aggregation order.
_TEXT_WEIGHT = 10**8
_POSITION_BITS = 31


@dataclass(frozen=True)
class LanguageProfile:
    """A language's typical relative frequencies for each of `CHARACTER_CLASSES` and each common word."""

    lang: str
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document. Distances range from 0 to 1.

    Distances are noisy for short texts, so each check applies only from a minimum length. A text whose `lang` is null
    or has no profile is compared with the nearest profile. This also rejects good prose in languages too rare to have
    a profile, unless `spare_unknown_languages` exempts those texts from the word distance check.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    class_min_chars: int = 200
    max_word_distance: float = 0.3
    word_min_words: int = 150
    spare_unknown_languages: bool = False


def fit_language_profiles(
    docs_df: DataFrame, max_common_words: int = 24, min_docs: int = 10
) -> list[LanguageProfile]:
    """Fit a profile for each `lang` that has at least `min_docs` texts.

    All texts and words are used, with each text weighted equally regardless of length. Class frequencies are medians,
    and a common word must appear in at least `_COMMON_WORD_DOC_FREQUENCY` of the texts, so neither one huge junk
    document nor a large group of duplicates can skew the profile. Ties in document frequency are broken
    alphabetically. Empty input gives no profiles.
    """
    texts_df = docs_df.select(col("lang").cast("string"), "text").filter("text != ''")
    char_counts_df = texts_df.filter("lang IS NOT NULL").select(
        "lang", _evaluate_once(_count_characters(col("text"))).alias("chars")
    )
    # Rounding keeps the cardinality low, so the exact median needs little memory.
    medians = array(
        *(
            F.median(F.round(_character_fraction(col("chars"), name), 3))
            for name in CHARACTER_CLASSES
        )
    )
    lang_stats = char_counts_df.groupBy("lang").agg(
        count("*").alias("docs"), medians.alias("medians")
    )
    lang_stats = lang_stats.filter(col("docs") >= min_docs).collect()

    eligible_df = texts_df.filter(
        col("lang").isin([stats.lang for stats in lang_stats])
    )
    words_df = eligible_df.select(
        "lang", _evaluate_once(_split_words(col("text"))).alias("words")
    ).filter("size(words) > 0")
    stack_expr = f"stack(2, words, {_TEXT_WEIGHT} div size(words), 0, array_distinct(words), 0L, 1) AS (list, uses, texts)"
    occurrences_df = words_df.selectExpr("lang", stack_expr).selectExpr(
        "lang", "explode(list) AS word", "uses", "texts"
    )
    doc_counts_df = create_lookup_table(
        docs_df.sparkSession,
        [stats.asDict() for stats in lang_stats],
        "lang string, docs long",
    )
    top_words_by_lang = defaultdict(list)
    for row in sorted(
        _top_common_words(occurrences_df, doc_counts_df, max_common_words)
    ):
        top_words_by_lang[row.lang].append(row)

    profiles = []
    for lang, doc_count, medians in sorted(lang_stats):
        top_words = top_words_by_lang[lang]
        class_shares = [median / (sum(medians) or 1) for median in medians]
        word_shares = [row.uses / _TEXT_WEIGHT / doc_count for row in top_words]
        profiles.append(
            LanguageProfile(
                lang, class_shares, [row.word for row in top_words], word_shares
            )
        )
    return profiles


def _top_common_words(
    occurrences_df: DataFrame, doc_counts_df: DataFrame, n: int
) -> list[Row]:
    """Return each language's top `n` common words by document frequency, as rows of (lang, word, uses, texts).

    Long words have high cardinality and are rarely common, so they are first aggregated by hash bucket. A word can
    only reach the threshold if its bucket does, so the second pass counts individual words only in those buckets.
    """

    def aggregate_frequent(df: DataFrame, *keys: Column) -> DataFrame:
        counts_df = df.groupBy("lang", *keys).agg(
            F.sum("uses").alias("uses"), F.sum("texts").alias("texts")
        )
        return (
            counts_df.join(doc_counts_df, "lang")
            .filter(col("texts") >= _COMMON_WORD_DOC_FREQUENCY * col("docs"))
            .drop("docs")
        )

    word = col("word")
    is_long = length(word) > _SHORT_WORD_CHARS
    bucket = when(is_long, F.hash(word).bitwiseAND(_BUCKETS - 1)).alias("bucket")
    scratch = ScratchDir(occurrences_df.sparkSession, "words")
    first_pass_df = scratch.save(
        aggregate_frequent(occurrences_df, when(~is_long, word).alias("word"), bucket)
    )
    common_df = first_pass_df.filter(word.isNotNull()).drop("bucket")
    buckets_df = first_pass_df.filter(word.isNull()).select("lang", "bucket")
    if not buckets_df.isEmpty():
        candidates_df = occurrences_df.select("*", bucket).join(
            buckets_df, ["lang", "bucket"], "left_semi"
        )
        common_df = common_df.unionByName(aggregate_frequent(candidates_df, word))
    lowercase_df = common_df.filter(word.rlike(rf"^{_NON_CAPITAL_LETTERS}\z"))
    return top_n_per_key(lowercase_df, ["lang"], [desc("texts"), "word"], n).collect()


def evaluate_quality(
    docs_df: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags to every row, replacing any columns of the same name.

    - n_words, word_chars (code points in words), n_symbols (characters among `#*$%&|<>`)
    - n_dup_lines: non-blank lines that duplicate an earlier line
    - n_repeat_words: words in a trigram that occurs more than once
    - base_failed: too few words, or too many repeated words
    - class_distance, word_distance: the distance to the profile for the text's `lang` if it is within the rules'
      limit, otherwise to the nearest profile, so a mislabelled `lang` is not penalized
    - kept: not base_failed, and within each distance limit that applies at the text's length

    Null text is treated as empty and therefore fails. With no profiles, both distances are null. Rows are evaluated
    independently, duplicate rows get identical results, and empty input gives empty output.
    """
    evaluated_df = _with_verdict(docs_df, profiles, rules)
    row = col("row")
    for name in evaluated_df.schema["verdict"].dataType.names:
        row = row.withField(name, col("verdict")[name])
    return evaluated_df.select(row.alias("row")).select("row.*")


def drop_low_quality(
    docs_df: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with only their original columns."""
    return (
        _with_verdict(docs_df, profiles, rules).filter("verdict.kept").select("row.*")
    )


def jensen_shannon(left: Column, right: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two probability arrays that each sum to 1."""
    return _overlap_to_distance(_array_sum(zip_with(left, right, _bin_overlap)))


def _bin_overlap(p: Column, q: Column) -> Column:
    """Return how much one bin reduces the divergence from its maximum, or 0 if either probability is 0."""
    return when(p * q > 0.0, p * log1p(q / p) + q * log1p(p / q)).otherwise(0.0)


def _overlap_to_distance(overlap: Column) -> Column:
    return sqrt(greatest(1 - overlap / math.log(4), lit(0.0)))


def _with_verdict(
    docs_df: DataFrame, profiles: Sequence[LanguageProfile], rules: QualityRules
) -> DataFrame:
    """Return each input row as a `row` struct, with its metrics and pass/fail flags in a `verdict` struct."""
    text = coalesce("row.text", lit(""))
    words = col("words")
    char_counts = col("chars")
    lang = col("row.lang").cast("string")
    profiles_with_words = [profile for profile in profiles if profile.words]
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    metrics_expr = struct(
        size(words).cast("bigint").alias("n_words"),
        (char_counts.all - char_counts.space).cast("bigint").alias("word_chars"),
        char_counts.symbol.cast("bigint").alias("n_symbols"),
        _let(lines, lambda lines: size(lines) - size(array_distinct(lines)))
        .cast("bigint")
        .alias("n_dup_lines"),
        _count_repeated_trigram_words(col("runs"), col("numbers"))
        .cast("bigint")
        .alias("n_repeat_words"),
        _class_distance(char_counts, lang, profiles, rules.max_class_distance).alias(
            "class_distance"
        ),
        _word_distance(words, lang, profiles_with_words, rules.max_word_distance).alias(
            "word_distance"
        ),
    )

    metrics = col("found")
    base_failed = (metrics.n_words < rules.min_words) | (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    class_failed = (metrics.word_chars >= rules.class_min_chars) & (
        metrics.class_distance > rules.max_class_distance
    )
    word_failed = (metrics.n_words >= rules.word_min_words) & (
        metrics.word_distance > rules.max_word_distance
    )
    if rules.spare_unknown_languages:
        word_failed &= lang.isin([profile.lang for profile in profiles_with_words])
    passed = ~coalesce(base_failed | class_failed | word_failed, lit(False))
    return (
        docs_df.select(struct("*").alias("row"))
        .select("row", _evaluate_once(_split_words(text)).alias("words"))
        .withColumn(
            "runs",
            _evaluate_once(
                arrays_zip(words, _drop_first(words, 1), _drop_first(words, 2))
            ),
        )
        .withColumns(
            {
                "chars": _count_characters(text),
                "numbers": _sorted_trigram_keys(col("runs")),
            }
        )
        .select("row", _evaluate_once(metrics_expr).alias("found"))
        .select(
            "row",
            metrics.withField("base_failed", base_failed)
            .withField("kept", passed)
            .alias("verdict"),
        )
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap the value in a generator expression so the optimizer does not inline it into every use."""
    return explode(array(value))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute the value once for all its uses in `body`."""
    return transform(array(value), lambda bound: body(bound))[0]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _split_words(text: Column) -> Column:
    return array_remove(
        split(regexp_replace(text, _NON_SPACE_WHITESPACE, " "), " "), ""
    )


def _count_characters(text: Column) -> Column:
    """Return a struct of character counts: the total, symbols, and each of `CHARACTER_CLASSES`.

    A fast first pass strips ASCII lowercase letters and spaces, so the other patterns scan only the remainder.
    """

    def count_matching_chars(text: Column, pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    def compute_base_counts(remainder: Column) -> Column:
        plain_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))
        return struct(
            length(text).alias("all"),
            length(remainder).alias("rest"),
            plain_spaces.alias("plain_spaces"),
            count_matching_chars(remainder, _NON_SPACE_WHITESPACE).alias("breaks"),
            count_matching_chars(remainder, r"[\p{Lu}\p{Lt}]+").alias("capital"),
            count_matching_chars(remainder, r"\p{N}+").alias("digit"),
            count_matching_chars(remainder, _PUNCTUATION).alias("punctuation"),
            length(regexp_replace(remainder, _NOT_SYMBOLS, "")).alias("symbol"),
        )

    def add_derived_counts(counts: Column) -> Column:
        return (
            counts.withField("space", counts.plain_spaces + counts.breaks)
            .withField("letter", counts.all - counts.plain_spaces - counts.rest)
            .withField(
                "other",
                counts.rest
                - counts.breaks
                - counts.capital
                - counts.digit
                - counts.punctuation,
            )
        )

    return _let(
        _let(
            regexp_replace(
                regexp_replace(text, _ASCII_LOWERCASE_OR_SPACE, ""),
                _NON_CAPITAL_LETTERS,
                "",
            ),
            compute_base_counts,
        ),
        add_derived_counts,
    )


def _character_fraction(char_counts: Column, char_class: str) -> Column:
    return char_counts[char_class] / char_counts.all


def _nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested value as a single JSON literal so the query plan does not grow with its size."""
    return from_json(lit(json.dumps(value)), data_type)


def _distance_with_fallback(
    profile_map: Column,
    lang: Column,
    max_distance: float,
    distance_fn: Callable[[Column], Column],
) -> Column:
    """Return the distance to the profile for `lang`, or to the nearest one if it is missing or beyond `max_distance`."""
    lang_distance = _let(
        try_element_at(profile_map, lang),
        lambda entry: when(entry.isNotNull(), distance_fn(entry)),
    )
    nearest_distance = array_min(
        transform(map_values(profile_map), lambda entry: distance_fn(entry))
    )
    return _let(
        lang_distance,
        lambda distance: when(distance <= max_distance, distance).otherwise(
            nearest_distance
        ),
    )


def _class_distance(
    char_counts: Column,
    lang: Column,
    profiles: Sequence[LanguageProfile],
    max_distance: float,
) -> Column:
    shares = array(
        *(_character_fraction(char_counts, name) for name in CHARACTER_CLASSES)
    )
    profile_map = _nested_literal(
        {profile.lang: profile.class_shares for profile in profiles},
        "map<string, array<double>>",
    )
    return when(
        char_counts.all > 0,
        _distance_with_fallback(
            profile_map, lang, max_distance, lambda entry: jensen_shannon(shares, entry)
        ),
    )


def _word_distance(
    words: Column,
    lang: Column,
    profiles: Sequence[LanguageProfile],
    max_distance: float,
) -> Column:
    """Return the word histogram distance, using one bin per common word in the profile and one for all other words."""
    entries = {
        profile.lang: {
            "shares": dict(zip(profile.words, profile.word_shares, strict=True)),
            "rest": 1 - sum(profile.word_shares),
        }
        for profile in profiles
    }
    profile_map = _nested_literal(
        entries, "map<string, struct<shares: map<string, double>, rest: double>>"
    )

    def build_histogram(common_words: Column) -> Column:
        def build_bin(word: Column) -> Column:
            share = (
                size(common_words) - size(array_remove(common_words, word))
            ) / size(words)
            return struct(word.alias("word"), share.alias("share"))

        return transform(array_distinct(common_words), build_bin)

    def compute_distance(bins: Column, entry: Column) -> Column:
        def compute_overlap(matched_bins: Column) -> Column:
            common_overlap = _array_sum(
                transform(
                    matched_bins,
                    lambda bin_: _bin_overlap(
                        bin_.share, element_at(entry.shares, bin_.word)
                    ),
                )
            )
            return common_overlap + _let(
                1 - _array_sum(matched_bins.share),
                lambda rest: _bin_overlap(rest, greatest(entry.rest, lit(0.0))),
            )

        return _overlap_to_distance(
            _let(
                F.filter(bins, lambda bin_: map_contains_key(entry.shares, bin_.word)),
                compute_overlap,
            )
        )

    vocabulary = sorted({word for profile in profiles for word in profile.words})
    bins = _let(F.filter(words, lambda word: word.isin(vocabulary)), build_histogram)
    distance = _let(
        bins,
        lambda bins: _distance_with_fallback(
            profile_map, lang, max_distance, lambda entry: compute_distance(bins, entry)
        ),
    )
    return when(size(words) > 0, distance)


def _drop_first(values: Column, n: int) -> Column:
    return F.slice(values, n + 1, size(values))


def _sorted_trigram_keys(trigrams: Column) -> Column:
    """Pack each trigram's hash (high bits) and position (low bits) into a key, and sort so equal hashes are adjacent."""
    keys = transform(
        trigrams,
        lambda trigram, position: shiftleft(
            xxhash64(trigram), _POSITION_BITS
        ).bitwiseOR(position),
    )
    return sort_array(keys)


def _count_repeated_trigram_words(trigrams: Column, sorted_keys: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Matching hashes identify the few candidate trigrams, which are then compared by value, so the count is exact.
    """

    def get_position(key: Column) -> Column:
        return key.bitwiseAND(2**_POSITION_BITS - 1)

    def pack_matching_positions(left: Column, right: Column) -> Column:
        hashes_match = left.bitwiseXOR(right) < 2**_POSITION_BITS
        return call_function(
            "if",
            hashes_match,
            shiftleft(get_position(left), _POSITION_BITS) + get_position(right),
            lit(0),
        )

    def lookup_trigram(start: Column) -> Column:
        return struct(
            get(trigrams, start.cast("int")).alias("run"), start.alias("first")
        )

    def find_repeated_starts(sorted_trigrams: Column) -> Column:
        def get_starts_if_equal(left: Column, right: Column) -> Column:
            return when(
                left.run == right.run, array(left.first, right.first)
            ).otherwise(array())

        return array_distinct(
            flatten(
                zip_with(
                    sorted_trigrams,
                    _drop_first(sorted_trigrams, 1),
                    get_starts_if_equal,
                )
            )
        )

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            zip_with(
                starts,
                _drop_first(starts, 1),
                lambda start, next_start: least(next_start - start, lit(3)),
            )
        )

    position_pairs = array_remove(
        zip_with(sorted_keys, _drop_first(sorted_keys, 1), pack_matching_positions), 0
    )
    candidate_starts = flatten(
        transform(
            position_pairs,
            lambda pair: array(shiftright(pair, _POSITION_BITS), get_position(pair)),
        )
    )
    repeated_starts = _let(
        sort_array(transform(array_distinct(candidate_starts), lookup_trigram)),
        find_repeated_starts,
    )
    return _let(sort_array(repeated_starts), count_covered_words)

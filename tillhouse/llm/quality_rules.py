"""Filter out text that is too short, too repetitive or unlike prose in any known language.

All rules are evaluated in a single column expression per document, so no Python runs on the
executors and there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import WORD_PATTERN, let, total
from tillhouse.llm.languages import LANGUAGE_PROFILES, LanguageProfile
from tillhouse.llm.tasks import make_unique_column_name

_OTHER_SPACE = r"[\x09-\x0D]"
_NO_LETTER = r"[^a-z \p{L}]+"
_NON_SYMBOL_PATTERN = r"[^#*$%&|<>]+"
_LOWER_OR_SPACE_PATTERN = r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_UPPER = r"\p{Lu}\p{Lt}"
_DIGIT = r"\p{N}"
_PUNCTUATION = r".,;:!?¡¿'\"()\p{Pd}\p{Pi}\p{Pf}"
_WINDOW_WORDS = 5
# Up to this many duplicate hashes, a lookup per n-gram is cheaper than sorting all n-grams.
_FEW_REPEATS = 100
# Adjacent characters tend to share a class, so about three count as one independent sample.
_CHARS_PER_DRAW = 3
_REPORTED_DISTANCES = ("nearest_language", "char_distance", "word_distance")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Base rules: at least ``min_words`` words, with at most ``max_repeat_percent`` percent of them in
    repeated 5-grams.

    Divergence rules: maximum Jensen-Shannon distances (0 to 1) between the document's histograms
    and those of its nearest language. A histogram is checked only if the text reaches the matching
    ``min_`` length. To allow for sampling noise in short texts, each squared threshold is raised by
    ``noise_allowance`` times the expected divergence of a reference sample of the same length.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.15
    max_word_distance: float = 0.27
    min_chars_judged: int = 200
    min_words_judged: int = 50
    noise_allowance: float = 2.0
    languages: Mapping[str, LanguageProfile] = field(
        default_factory=LANGUAGE_PROFILES.copy
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and ``kept`` flag.

    Words are delimited by ASCII whitespace. The counts are ``n_words``, ``word_chars`` (characters
    in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank duplicates of an
    earlier line) and ``n_repeat_words``; ``base_failed`` flags a base rule violation.
    ``nearest_language`` is chosen by common-word frequencies, with ties broken by name.
    ``char_distance`` and ``word_distance`` are measured against it, and are null if the text is too
    short. If the optional ``lang`` column names a language with no profile, only base rules apply.

    Null or empty text has no words and fails, and long text is not truncated. Duplicate rows and
    null ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", F.inline(F.array(_build_assessment(docs, rules))))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their columns unchanged."""
    flag_col = make_unique_column_name(docs, "kept")
    assessed = docs.withColumn(
        flag_col, F.explode(F.array(_build_assessment(docs, rules)["kept"]))
    )
    return assessed.filter(F.col(flag_col)).drop(flag_col)


def jensen_shannon_distance(counts: Column, reference: Sequence[float]) -> Column:
    """Compute the base-2 Jensen-Shannon distance from a non-zero histogram to reference weights."""
    ref_probs = F.lit([weight / sum(reference) for weight in reference])

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def compute_divergence(size: Column) -> Column:
        terms = F.zip_with(
            counts, ref_probs, lambda n, q: kl_term(n / size, q) + kl_term(q, n / size)
        )
        return total(terms, "double") / 2

    return F.sqrt(F.greatest(let(total(counts), compute_divergence), F.lit(0.0)))


def _build_assessment(docs: DataFrame, rules: QualityRules) -> Column:
    text = F.coalesce(F.col("text"), F.lit(""))
    lang = (
        F.col("lang").cast("string")
        if "lang" in docs.columns
        else F.lit(None).cast("string")
    )
    is_unsupported_lang = F.coalesce(~lang.isin(*rules.languages), F.lit(False))

    def apply_rules(stats: Column) -> Column:
        n_words = stats["n_words"]
        n_repeated = stats["n_repeat_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeated > rules.max_repeat_percent * n_words
        )
        metric_names = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        return let(
            _nearest_language(stats, rules),
            lambda nearest: F.struct(
                *(stats[name].alias(name) for name in metric_names),
                base_failed.alias("base_failed"),
                (~base_failed & (is_unsupported_lang | ~nearest["diverges"])).alias(
                    "kept"
                ),
                *(nearest[name].alias(name) for name in _REPORTED_DISTANCES),
            ),
        )

    return let(_compute_text_stats(text, rules), apply_rules)


def _compute_text_stats(text: Column, rules: QualityRules) -> Column:
    """Return a struct of the text statistics used by the quality rules."""
    vocabulary = sorted(
        {word for profile in rules.languages.values() for word in profile.words}
    )
    parts = F.struct(
        _split_on_separators(text, _OTHER_SPACE).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        _split_on_separators(F.lower(text), _NO_LETTER).alias("terms"),
        # Only a few percent of typical prose remains, so counting the other classes is cheap.
        F.regexp_replace(text, _LOWER_OR_SPACE_PATTERN, "").alias("unusual"),
    )

    def build_stats(parts: Column, word_chars: Column) -> Column:
        words, lines, terms, residual_chars = (
            parts[k] for k in ("words", "lines", "terms", "unusual")
        )
        metrics = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": F.length(
                F.regexp_replace(residual_chars, _NON_SYMBOL_PATTERN, "")
            ),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_chars": F.length(text),
            "n_terms": F.size(terms),
        }
        return F.struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items()),
            _character_class_histogram(text, residual_chars, word_chars).alias(
                "classes"
            ),
            _value_counts(F.filter(terms, lambda term: term.isin(*vocabulary))).alias(
                "common"
            ),
        )

    return let(
        parts,
        lambda p: let(
            F.length(F.concat_ws("", p["words"])), lambda n: build_stats(p, n)
        ),
    )


def _split_on_separators(text: Column, separators: str) -> Column:
    """Split on spaces and ``separators``. Splitting on a literal space avoids the regex engine."""
    return F.array_remove(F.split(F.regexp_replace(text, separators, " "), " "), "")


def _value_counts(values: Column) -> Column:
    """Return a map from each distinct array value to its count."""

    def count_runs(sorted_values: Column) -> Column:
        def build_map(run_ends: Column) -> Column:
            def build_entry(end: Column, i: Column) -> Column:
                return F.struct(
                    sorted_values[end],
                    end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1)),
                )

            return F.map_from_entries(F.transform(run_ends, build_entry))

        def index_if_run_end(value: Column, i: Column) -> Column:
            return F.when(~value.eqNullSafe(F.get(sorted_values, i + 1)), i)

        return let(
            F.array_compact(F.transform(sorted_values, index_if_run_end)), build_map
        )

    return let(F.sort_array(values), count_runs)


def _character_class_histogram(
    text: Column, residual_chars: Column, word_chars: Column
) -> Column:
    """Count characters per class, in ``CharacterDistribution`` field order."""

    def count_excluding(char_class: str) -> Column:
        return F.length(F.regexp_replace(residual_chars, f"[{char_class}]+", ""))

    return F.array(
        word_chars - F.length(residual_chars),
        count_excluding(f"^{_UPPER}"),
        count_excluding(f"^{_DIGIT}"),
        F.length(text) - word_chars,
        count_excluding(f"^{_PUNCTUATION}"),
        count_excluding(_UPPER + _DIGIT + _PUNCTUATION),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs at least twice.

    Hashes identify candidate duplicates, and only those n-grams are compared exactly.
    """
    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)

    def hash_ngrams(word_hashes: Column) -> Column:
        def combine_hashes(start: Column) -> Column:
            shifted = (
                F.shiftleft(word_hashes[start + offset], offset)
                for offset in range(1, _WINDOW_WORDS)
            )
            return reduce(lambda acc, x: acc.bitwiseXOR(x), shifted, word_hashes[start])

        return F.transform(starts, combine_hashes)

    def find_candidate_starts(hashes: Column) -> Column:
        def filter_starts(duplicate_hashes: Column) -> Column:
            matching = F.filter(
                starts, lambda start: F.array_contains(duplicate_hashes, hashes[start])
            )
            empty_case = F.when(F.size(duplicate_hashes) == 0, F.array())
            return empty_case.when(
                F.size(duplicate_hashes) <= _FEW_REPEATS, matching
            ).otherwise(starts)

        def find_duplicate_hashes(sorted_hashes: Column) -> Column:
            duplicates = F.filter(
                sorted_hashes, lambda x, i: x == F.get(sorted_hashes, i + 1)
            )
            return F.array_distinct(duplicates)

        return let(let(F.sort_array(hashes), find_duplicate_hashes), filter_starts)

    def build_ngram(start: Column) -> Column:
        ngram_text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return F.struct(ngram_text.alias("words"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                *(F.get(sorted_ngrams, i + offset)["words"] for offset in (-1, 1))
            )

        return F.sort_array(
            F.transform(
                F.filter(sorted_ngrams, is_duplicate), lambda ngram: ngram["start"]
            )
        )

    def count_covered_words(sorted_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(sorted_starts, i - 1), F.lit(_WINDOW_WORDS))

        return total(F.transform(sorted_starts, count_new_words))

    hashes = let(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams)
    ngrams = F.sort_array(F.transform(let(hashes, find_candidate_starts), build_ngram))
    return F.when(
        F.size(words) > _WINDOW_WORDS,
        let(let(ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _nearest_language(stats: Column, rules: QualityRules) -> Column:
    return F.array_min(
        F.array(
            *(
                _language_distances(stats, language, rules)
                for language in rules.languages
            )
        )
    )


def _language_distances(stats: Column, language: str, rules: QualityRules) -> Column:
    """Return a text's distances from one language, as a struct that sorts by word distance."""
    char_freqs, word_freqs = rules.languages[language]
    n_chars = stats["n_chars"]
    n_terms = stats["n_terms"]
    word_counts = stats["common"]
    word_weights = [*word_freqs.values(), 100 - sum(word_freqs.values())]
    occurrences = F.transform(
        F.lit(list(word_freqs)), lambda word: F.coalesce(word_counts[word], F.lit(0))
    )
    histogram = let(
        occurrences, lambda counts: F.concat(counts, F.array(n_terms - total(counts)))
    )
    distances = F.array(
        F.when(
            n_terms > 0,
            let(histogram, lambda h: jensen_shannon_distance(h, word_weights)),
        ),
        F.when(n_chars > 0, jensen_shannon_distance(stats["classes"], char_freqs)),
    )

    def exceeds_threshold(
        distance: Column, threshold: float, n_bins: int, sample_size: Column
    ) -> Column:
        expected_divergence = F.try_divide(
            F.lit((n_bins - 1) / (8 * log(2))), sample_size
        )
        return distance**2 > threshold**2 + rules.noise_allowance * expected_divergence

    def apply_thresholds(distances: Column) -> Column:
        word_distance = F.when(n_terms >= rules.min_words_judged, distances[0])
        char_distance = F.when(n_chars >= rules.min_chars_judged, distances[1])
        words_diverge = exceeds_threshold(
            word_distance, rules.max_word_distance, len(word_weights), n_terms
        )
        effective_size = n_chars / _CHARS_PER_DRAW
        chars_diverge = exceeds_threshold(
            char_distance, rules.max_char_distance, len(char_freqs), effective_size
        )
        return F.struct(
            distances[0].alias("order"),
            F.lit(language).alias("nearest_language"),
            char_distance.alias("char_distance"),
            word_distance.alias("word_distance"),
            F.coalesce(words_diverge | chars_diverge, F.lit(False)).alias("diverges"),
        )

    return let(distances, apply_thresholds)

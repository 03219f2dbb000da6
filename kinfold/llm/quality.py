"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.llm.columns import (
    WORD_PATTERN,
    bind_once,
    with_struct_fields,
    extract_words,
)

# Characters of markup, tables and spam.
SYMBOL_PATTERN = "[#*$%&|<>]"

# The commonest function words of some languages, by their ISO 639-1 codes.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by at this have from are not or".split(),
    "de": "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch".split(),
    "fr": "de la le et les des en un une du est que qui pour dans au sur par pas avec il".split(),
    "es": "de la el que en y los las del se por un una con no para su es al lo como".split(),
    "pl": "w i z na się nie do to że a o jest jak po od ale co za przez dla tak oraz".split(),
}

StopWords = Mapping[str, Collection[str]]


@dataclass(frozen=True)
class QualityRule:
    """Bounds, both inclusive, on a count of :func:`text_counts`, or on its ratio to the count ``per``."""

    name: str
    count: str
    per: str | None = None
    lowest: float = float("-inf")
    highest: float = float("inf")

    def is_broken(self, counts: Column) -> Column:
        """Whether the bounds are passed. A null count or a ratio to zero breaks no rule."""
        value = (
            F.try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return F.coalesce(~value.between(self.lowest, self.highest), F.lit(False))


PROSE_RULES = (
    QualityRule("too_short", "n_words", lowest=50),
    QualityRule("word_length", "word_chars", per="n_words", lowest=3, highest=12),
    QualityRule("symbols", "n_symbols", per="n_words", highest=0.1),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", lowest=0.03),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", highest=0.5),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", highest=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", highest=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", highest=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: StopWords = STOP_WORDS,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Add the counts of :func:`text_counts`, the names of the ``broken_rules`` and ``kept``, true if there are none.

    Every row is judged alone and on its whole text, so repeated rows get the same verdict and nothing is
    shuffled. A null text is an empty one. Rules on stop words are skipped where ``lang`` is null, absent or has no
    list. A value right on a bound passes. The new columns replace any of the same name; other columns, and empty
    tables, pass through.
    """

    def verdict(counts: Column) -> Column:
        names = F.array(
            *(F.when(rule.is_broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        broken = F.array_compact(names)
        return counts.withField("broken_rules", broken).withField(
            "kept", F.size(broken) == 0
        )

    language = F.col(lang) if lang in docs.columns else F.lit(None)
    return with_struct_fields(
        docs, bind_once(text_counts(F.col(text), language, stop_words), verdict)
    )


def text_counts(
    text: Column, lang: Column, stop_words: StopWords = STOP_WORDS
) -> Column:
    """A struct of the counts that rules can name. Lines end at line feeds, and count only if they have a word.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_stop_words`` (of the language, in any case;
    null without a list), ``n_repeat_words`` (words in a run of three that occurs more than once), ``n_lines``,
    ``n_dup_lines`` (equal to an earlier line), ``n_bullet_lines`` and ``n_ellipsis_lines``.
    """

    def count_listed(tokens: Column, code: str) -> Column:
        return F.when(
            lang == code,
            F.size(
                F.filter(tokens, lambda word: F.lower(word).isin(*stop_words[code]))
            ),
        )

    def count(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_stop_words": F.coalesce(
                *(count_listed(tokens, code) for code in stop_words), F.lit(None)
            ),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: F.ltrim(line).substr(1, 1).isin(*"-*•‣◦"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    text = F.coalesce(text, F.lit(""))
    filled_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        extract_words(text),
        lambda tokens: bind_once(filled_lines, lambda lines: count(tokens, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    bare = F.rtrim(line, F.lit(" \t\r"))
    return bare.endswith("...") | bare.endswith("…")


def _count_repeated_words(tokens: Column) -> Column:
    """Sorting the windows puts equal ones side by side, so a text of n words takes n log n steps."""
    count = F.size(tokens) - 2
    shifted = (
        F.slice(tokens, start, count).alias(name) for start, name in enumerate("abc", 1)
    )
    windows = F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(1), count).alias("start"))
    )

    def covered(ordered: Column) -> Column:
        def equals_previous(i: Column) -> Column:
            this, previous = ordered[i], F.get(ordered, i - 1)
            return (
                (this["c"] == previous["c"])
                & (this["b"] == previous["b"])
                & (this["a"] == previous["a"])
            )

        def positions(i: Column) -> Column:
            return F.array(
                *(
                    ordered[at]["start"] + offset
                    for at in (i - 1, i)
                    for offset in range(3)
                )
            )

        repeats = F.filter(F.sequence(F.lit(0), count - 1), equals_previous)
        return F.size(F.array_distinct(F.flatten(F.transform(repeats, positions))))

    return F.when(count > 1, bind_once(windows, covered)).otherwise(0)

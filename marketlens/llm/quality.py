"""Quality rules for texts: a table of thresholds, compiled into one projection.

Each rule bounds one measure of a text, such as its symbols per word or its share of stop
words.  The measures are built-in column expressions, so a text is judged where it is read:
no shuffle, no user function, and texts of any length are measured in whole.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    a and are as at be but by for from has have he in is it its not of on or that the this to was were which with you
    als auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu
    au avec ce dans de des du elle en est et il la le les ne pas pour que qui sur un une
    con del el es la las lo los no para por que se su un una y
""".split()

SPACES = " \\t-\\r"
SYMBOLS = "#*$%&|<>"
#: Texts of fewer words, or with a larger share of words in repeated phrases, fail before any rule.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: Words of a phrase that counts as repeated.
PHRASE_WORDS = 3


@dataclass(frozen=True)
class Rule:
    """Passes texts whose ``measure`` lies between ``least`` and ``most``, both included."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None

    def passes(self, value: Column) -> Column:
        low = F.lit(True) if self.least is None else value >= self.least
        return low if self.most is None else low & (value <= self.most)


RULES = (
    Rule("word length", "chars_per_word", least=2, most=15),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("capitals", "capital_share", most=0.4),
    Rule("stop words", "stop_word_share", least=0.02),
    Rule("repeated lines", "dup_line_share", most=0.5),
    Rule("list items", "bullet_line_share", most=0.9),
    Rule("cut-off lines", "ellipsis_line_share", most=0.3),
)


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """How many of the words stand in a phrase (by its 64-bit hash) that occurs at least twice in the text."""
    n = PHRASE_WORDS
    phrases = F.transform(F.slice(words, 1, F.size(words) - n + 1), lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, n)]))

    def again(placed: Column) -> Column:
        """Rising places of the phrases that equal a neighbour in order of their hashes."""
        same = lambda x, i: x["phrase"] == F.get(placed, i)["phrase"]
        return F.array_sort(F.array_compact(F.transform(placed, lambda x, i: F.when(same(x, i - 1) | same(x, i + 1), x["place"]))))

    def covered(places: Column) -> Column:
        """Words from each place to the next one, ``n`` at most."""
        return F.aggregate(F.transform(places, lambda here, i: F.least(F.lit(n), F.get(places, i + 1) - here)), F.lit(0), lambda total, step: total + step)

    def count(phrases: Column) -> Column:
        placed = F.sort_array(F.transform(phrases, lambda p, i: F.struct(p.alias("phrase"), i.alias("place"))))
        # Most texts repeat no phrase and need no sorting.
        return F.when(F.size(F.array_distinct(phrases)) < F.size(phrases), once(once(placed, again), covered)).otherwise(0)

    return F.when(F.size(words) > n, once(phrases, count)).otherwise(0)


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def measures(text: Column) -> Column:
    """All measures of a text as one struct; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def counts(text: Column, words: Column, lines: Column) -> Column:
        n_words, n_lines = F.size(words), F.size(lines)
        word_chars = F.length(F.array_join(words, ""))
        symbols = F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))
        capitals = F.length(F.regexp_replace(text, r"\P{Lu}+", ""))
        stops = F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS)))
        duplicates = n_lines - F.size(F.array_distinct(lines))
        bullets = F.size(F.filter(lines, lambda x: x.rlike(f"^[{SPACES}]*[-*•‣▪]")))
        ellipses = F.size(F.filter(lines, lambda x: x.rlike(f"(\\.\\.\\.|…)[{SPACES}]*$")))
        return F.struct(
            n_words.cast("long").alias("n_words"), word_chars.cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"), duplicates.cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            _share(word_chars, n_words).alias("chars_per_word"), _share(symbols, n_words).alias("symbols_per_word"),
            _share(capitals, word_chars).alias("capital_share"), _share(stops, n_words).alias("stop_word_share"),
            _share(duplicates, n_lines).alias("dup_line_share"), _share(bullets, n_lines).alias("bullet_line_share"),
            _share(ellipses, n_lines).alias("ellipsis_line_share"))

    split = F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    return once(F.struct(text.alias("text"), split.alias("words"), lines.alias("lines")), lambda t: counts(t["text"], t["words"], t["lines"]))


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """Add the struct ``quality`` to every row: the measures, ``base_failed``, ``failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``LEAST_WORDS`` words or with more than
    ``MOST_REPEATED`` of them in repeated phrases; ``failed`` names the other ``rules`` that a
    text breaks, and ``kept`` is true where nothing fails.  Words are runs of anything but
    ASCII white space; lines without a word don't count.  NULL and empty texts have no words
    and fail.  All rows stay, repeated ones too, and an empty table stays empty.  A column that
    is already called ``quality`` is replaced; all others play no part.
    """
    def verdict(m: Column) -> Column:
        base_failed = (m["n_words"] < LEAST_WORDS) | (m["n_repeat_words"] > MOST_REPEATED * m["n_words"])
        failed = F.filter(F.array(*[F.when(~rule.passes(m[rule.measure]), F.lit(rule.name)) for rule in rules]).cast("array<string>"),
                          lambda name: name.isNotNull())
        return once(F.struct(base_failed.alias("base"), failed.alias("failed")), lambda v: F.struct(
            m.alias("measures"), v["base"].alias("base_failed"), v["failed"].alias("failed"),
            (~v["base"] & (F.size(v["failed"]) == 0)).alias("kept")))

    return docs.withColumn("quality", once(measures(F.col(text_col)), verdict))

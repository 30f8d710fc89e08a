"""Quality rules: a table of thresholds compiled into one projection of Spark functions.

Each rule bounds one measure of a text. All measures come from built-in functions on the whole
text, so a filter by them stays in the scan's stage, without a shuffle or Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.shared import WORD, once

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("a", "and", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "that", "the", "this",
              "to", "was", "with", "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "im", "ist", "mit",
              "nicht", "sich", "und", "von", "zu", "au", "dans", "de", "des", "du", "en", "est", "et", "la", "le",
              "les", "par", "pour", "que", "qui", "sur", "un", "une", "con", "del", "el", "las", "los", "no", "para",
              "por", "se", "su", "y")

#: measure: (least, most); None leaves that side open.
RULES = {
    "n_words": (10, None),
    "repeated_share": (None, 0.2),
    "word_length": (2, 14),
    "symbol_share": (None, 0.1),
    "capital_share": (None, 0.5),
    "shout_share": (None, 0.3),
    "stop_word_share": (0.01, None),
    "echo_share": (None, 0.3),
    "duplicate_line_share": (None, 0.5),
    "bullet_line_share": (None, 0.9),
}


def _repeated_words(words: Column, window: int) -> Column:
    """How many words lie in a window of words that the text holds twice or more."""
    def covered(keys: Column) -> Column:
        at = F.array_sort(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("i"))))
        same = lambda s, i, j: F.coalesce(F.get(s, i)["key"] == F.get(s, j)["key"], F.lit(False))
        twice = once(at, lambda s: F.array_sort(F.transform(
            F.filter(F.transform(s, lambda x, i: F.struct(x["i"].alias("i"), (same(s, i, i - 1) | same(s, i, i + 1)).alias("twice"))),
                     lambda x: x["twice"]), lambda x: x["i"])))
        return once(twice, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.coalesce(F.least(F.get(p, i + 1) - x, F.lit(window)), F.lit(window)).cast("long")),
            F.lit(0).cast("long"), lambda total, x: total + x))

    def keys(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - window),
                           lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(window))))

    none = F.lit(0).cast("long")
    return F.when(F.size(words) <= window, none).otherwise(once(
        once(F.transform(words, lambda w: F.xxhash64(w)), keys),
        lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), none).otherwise(covered(k))))


def text_measures(text: Column, window: int = 5) -> Column:
    """Counts over a whole text as one struct; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            count(r"[#*$%&|<>]").alias("n_symbols"),
            _repeated_words(words, window).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*dict.fromkeys(STOP_WORDS)))).alias("n_stop_words"),
            F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))).alias("n_echoes"))

    def line_counts(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                        F.size(F.filter(lines, lambda x: x.rlike(r"^\s*[-*•]"))).cast("long").alias("n_bullet_lines"))

    return F.struct(once(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), counts).alias("words"),
                    once(lines, line_counts).alias("lines"),
                    count(r"\p{Lu}").alias("n_capitals"), count(r"!").alias("n_shouts"),
                    count(r"[\p{L}&&[^\p{IsLatin}]]").alias("n_other_letters"))


def passes(m: Column, rules: dict[str, tuple] = RULES) -> Column:
    """Whether the measures of a text lie within all rules."""
    words, lines = m["words"], m["lines"]
    per = lambda part, whole: part / F.greatest(whole, F.lit(1))
    value = {
        "n_words": words["n_words"],
        "repeated_share": per(words["n_repeat_words"], words["n_words"]),
        "word_length": per(words["word_chars"], words["n_words"]),
        "symbol_share": per(words["n_symbols"], words["n_words"]),
        "capital_share": per(m["n_capitals"], words["word_chars"]),
        "shout_share": per(m["n_shouts"], words["n_words"]),
        "stop_word_share": per(words["n_stop_words"] + 1, words["n_words"]),  # one more, so that a short text may do without
        "echo_share": per(words["n_echoes"], words["n_words"]),
        "duplicate_line_share": per(lines["n_dup_lines"], lines["n_lines"]),
        "bullet_line_share": per(lines["n_bullet_lines"], lines["n_lines"]),
    }
    # the stop words are of languages in Latin letters and tell nothing of others
    value["stop_word_share"] = F.when(2 * m["n_other_letters"] > words["word_chars"], 1.0).otherwise(value["stop_word_share"])
    held = F.lit(True)
    for name, (least, most) in rules.items():
        held = held & (value[name] >= least if least is not None else True) & (value[name] <= most if most is not None else True)
    return held


def keep_good_texts(docs: DataFrame, text: str = "text", rules: dict[str, tuple] = RULES) -> DataFrame:
    """The rows whose text passes all rules, with the columns they came with.

    Null and empty texts have no words and go. Repeated rows are judged alike.
    """
    return docs.where(once(text_measures(F.col(text)), lambda m: passes(m, rules)))


def quality_report(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's measures and verdict; ``base_failed`` marks texts that are too short or repeat themselves."""
    out = docs.select(F.col(id).alias("doc_id"), once(text_measures(F.col(text)), lambda m: F.struct(
        m["words"]["n_words"].alias("n_words"), m["words"]["word_chars"].alias("word_chars"), m["words"]["n_symbols"].alias("n_symbols"),
        m["lines"]["n_dup_lines"].alias("n_dup_lines"), m["words"]["n_repeat_words"].alias("n_repeat_words"),
        passes(m).alias("passes"))).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                      failed.alias("base_failed"), (~failed & F.col("passes")).alias("kept"))

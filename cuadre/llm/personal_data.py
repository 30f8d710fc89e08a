"""Personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Words that share texts with such
a value can identify it as well, wherever they stand. How much a word tells about a value is their
pointwise mutual information over whole texts, as a share of the value's own information: 1 means that
whoever knows the word knows the value. Words above one threshold are generalised, above a higher one
removed, in every text that holds them. Everything runs as Spark SQL functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.shared import once, written

#: Kinds in the order in which spans with the same start are listed. Possessive repeats and the look-behinds change
#: no match; they keep the search linear on long runs of letters or digits.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "generalise", "remove"]
_TERM = r"\p{L}{3,}"


def running_totals(values: Column) -> Column:
    """For each value of an array the sum of those before it, in blocks so that long arrays stay cheap."""
    def within(block: Column) -> Column:
        start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("out"))
        return F.aggregate(block, start, lambda s, v: F.struct((s["sum"] + v).alias("sum"), F.array_append(s["out"], s["sum"]).alias("out")))

    size = 128
    blocks = lambda v: F.transform(F.filter(F.sequence(F.lit(0), F.size(v), F.lit(size)), lambda b: b < F.size(v)), lambda b: within(F.slice(v, b + 1, size)))
    return once(once(values, blocks), lambda bs: once(within(F.transform(bs, lambda b: b["sum"]))["out"], lambda before: F.flatten(
        F.transform(bs, lambda b, i: F.transform(b["out"], lambda x: x + F.get(before, i))))))


def matches(text: Column, pattern: str) -> Column:
    """All matches as structs of start, end (in characters, end exclusive) and value."""
    def found(hits: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
        return once(running_totals(gaps), lambda skipped: once(running_totals(F.transform(hits, lambda x: F.length(x))), lambda taken: F.transform(
            hits, lambda x, i: once(F.get(skipped, i + 1) + F.get(taken, i), lambda at: F.struct(
                at.alias("start"), (at + F.length(x)).alias("end"), x.alias("value"))))))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(F.size(hits) == 0, none).otherwise(found(hits)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the check sum of card numbers: every second one from the right counts double."""
    double = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    at = lambda i: F.substring(digits, i, F.lit(1)).cast("int")
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0),
                        lambda s, i: s + F.when((F.length(digits) - i) % 2 == 1, double(at(i))).otherwise(at(i)))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return once(_digits(value), lambda d: F.when(F.length(d).between(14, 19), _luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def pattern_spans(text: Column) -> Column:
    """All personal data of a text as an array of (start, rank, end, kind, value), in order."""
    def found(rank: int, kind: str) -> Column:
        return F.transform(F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"])), lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value")))

    return F.array_sort(F.concat(*(found(rank, kind) for rank, kind in enumerate(PATTERNS))))


def _words(text: Column) -> Column:
    """The distinct words of a text in small letters."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_TERM), F.lit(0)), F.lower))


def _telling_words(found: DataFrame, texts: DataFrame, generalise: float, remove: float, least_texts: int) -> DataFrame:
    """(word, rank): the words that reveal some value, with the rank of what becomes of them.

    A word needs ``least_texts`` different texts that it shares with the value, so copies of one text prove nothing.
    Values that stand in the same texts are told by the same words, so they are counted once, as one group.
    Words too common to tell a value are left out before words and values are paired.
    """
    held = (found.where(F.size("spans") > 0).select("text_key", F.explode(F.array_distinct(F.transform("spans", lambda s: s["value"]))).alias("value"))
            .groupBy("value", "text_key").agg(F.count("*").alias("copies")))
    groups = (held.groupBy("value").agg(F.count("*").alias("different"), F.sum("copies").alias("held"), F.bit_xor(F.xxhash64("text_key")).alias("which"))
              .where(F.col("different") >= least_texts))
    groups = written(groups.select("value", "held", F.xxhash64("different", "held", "which").alias("group")), "shared-values")
    total = float(max(found.count(), 1))
    carriers = written(held.join(groups, "value").select("text_key", "group", "held").distinct()
                       .withColumn("surprise", F.log(F.lit(total) / F.col("held"))).where(F.col("surprise") > 0), "value-texts")
    common = texts.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    inside = (texts.join(carriers.select("text_key").distinct(), "text_key", "left_semi").select("text_key", F.explode(_words(F.col("text"))).alias("word"))
              .groupBy("text_key", "word").agg(F.count("*").alias("copies")))
    inside = inside.join(common.join(inside.select("word").distinct(), "word", "left_semi"), "word")
    pairs = (inside.join(carriers, "text_key").where(F.log(F.col("texts") / F.col("held")) <= (1 - generalise) * F.col("surprise") + 1e-9)
             .groupBy("group", "word").agg(F.count("*").alias("different"), F.sum("copies").alias("both"), F.first("texts").alias("texts"), F.first("surprise").alias("surprise")))
    told = 1 - F.log(F.col("texts") / F.col("both")) / F.col("surprise")
    return (pairs.where(F.col("different") >= least_texts).groupBy("word").agg(F.max(told).alias("told")).where(F.col("told") >= generalise)
            .select("word", F.when(F.col("told") >= remove, len(PATTERNS) + 1).otherwise(len(PATTERNS)).alias("rank")))


def _word_spans(texts: DataFrame, telling: DataFrame) -> DataFrame:
    """(text_key, words): where telling words stand, for each different text that holds any."""
    hits = (texts.select("text_key", F.explode(_words(F.col("text"))).alias("word")).join(telling, "word").distinct()
            .groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("word", "rank"))).alias("ranks")))
    span = lambda m, rank: F.struct(m["start"].alias("start"), rank.alias("rank"), m["end"].alias("end"), F.get(F.array(*map(F.lit, KINDS)), rank).alias("kind"),
                                    F.lit(None).cast("string").alias("value"))
    marked = F.filter(F.transform(matches(F.col("text"), _TERM), lambda m: span(m, F.col("ranks")[F.lower(m["value"])])), lambda s: s["rank"].isNotNull())
    return texts.join(hits, "text_key").dropDuplicates(["text_key"]).select("text_key", marked.alias("words"))


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text", generalise: float = 0.9, remove: float = 0.95,
                       least_texts: int = 3) -> DataFrame:
    """(doc_id, text_key, spans) for each row: pattern matches and telling words as (start, rank, end, kind, value), in order.

    ``text_key`` is the text's 64-bit hash. A null or empty text has no spans. Repeated rows have the same spans.
    """
    texts = docs.select(F.col(id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    found = written(texts.select("doc_id", "text_key", pattern_spans(F.col("text")).alias("spans")), "personal-data")
    telling = written(_telling_words(found, texts, generalise, remove, least_texts), "telling-words")
    if telling.isEmpty():
        return found
    apart = F.filter("words", lambda w: ~F.exists("spans", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    return found.join(written(_word_spans(texts, telling), "telling-word-spans"), "text_key", "left").select("doc_id", "text_key", F.when(
        F.col("words").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", apart))).alias("spans"))


def mask_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text", **thresholds: float) -> DataFrame:
    """The documents with the columns they came with: values become their kind in brackets, telling words ``[word]`` or nothing."""
    spans = find_personal_data(docs, id, text, **thresholds).where(F.size("spans") > 0).select(F.col("text_key").alias("_key"), F.col("spans").alias("_spans")).dropDuplicates(["_key"])
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain, own = docs.toDF(*names), F.col(names[docs.columns.index(text)])
    mark = lambda s: F.when(s["kind"] == "remove", "").when(s["kind"] == "generalise", "[word]").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))

    def masked(spans: Column) -> Column:
        outer = F.filter(spans, lambda s, i: ~F.exists(spans, lambda o: (o["start"] <= s["start"]) & (o["end"] >= s["end"]) & (
            (o["end"] - o["start"] > s["end"] - s["start"]) | (o["rank"] < s["rank"]))))
        return once(outer, lambda spans: F.concat(F.array_join(F.transform(spans, lambda s, i: once(
            F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)), lambda at: F.concat(F.substring(own, at + 1, F.greatest(s["start"] - at, F.lit(0))), mark(s)))), ""),
            F.substring(own, F.get(spans, F.size(spans) - 1)["end"] + 1, F.length(own))))

    joined = plain.join(spans, F.xxhash64(F.coalesce(own, F.lit(""))) == F.col("_key"), "left")
    return joined.select(*(F.when(F.col("_spans").isNull(), F.col(n)).otherwise(masked(F.col("_spans"))).alias(was) if was == text else F.col(n).alias(was)
                           for n, was in zip(names, docs.columns)))

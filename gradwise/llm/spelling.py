"""Groups spelling variants of a corpus's words with an index of variable-length grams.

Two words are near if one code point is inserted, deleted or replaced between them. Every
word is decomposed into a gram from its start and one from its end. The gram dictionary is
pruned by frequency: a gram that more than LIST words share is given up for grams one code
point longer, so the lists of short words, of syllables and of common endings stay short.

An edit affects a gram only if it falls inside it. Wherever it falls, near words therefore
share the first gram, or the last gram, or - if the edit can affect both - all that stands
before and after it. Lists are merged by these three keys. None holds more than LIST words, or
the words that differ in one single place, so candidates grow in proportion to the words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradwise.llm.storage import saved

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH = 7
LEAST_USES = 2
RATIO = 10  # a word's form is used at least so many times as often
LIST = 32  # words that may share a gram of the dictionary
SHORTEST_GRAM = 3


def letter_runs(documents: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Maximal runs of Latin letters of the whole texts, one row for each use: doc_id, word.

    Only A-Z are lower-cased. Runs under `least_length` code points are left out. A null text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return documents.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def _grams(side: str) -> Column:
    """Every gram from the word's start (`first`) or up to its end (`last`): side, length and a hash of both and the gram."""
    cut = (lambda k: F.substring("word", 1, k)) if side == "first" else (lambda k: F.right("word", k))
    gram = lambda k: F.struct(F.lit(side).alias("side"), k.alias("length"), F.xxhash64(F.lit(side), cut(k)).alias("gram"))
    return F.transform(F.sequence(F.lit(SHORTEST_GRAM), F.length("word")), gram)


def _decomposed(words: DataFrame) -> DataFrame:
    """Adds `first` and `last`, the lengths of the word's grams at its two ends.

    A gram has the fewest code points, SHORTEST_GRAM at least, that no more than LIST words
    share. A length beyond the word's own says that even the whole word is shared by more.
    """
    grams = words.select("word", F.inline(F.concat(_grams("first"), _grams("last"))))
    too_frequent = grams.groupBy("gram").count().filter(F.col("count") > LIST).select("gram")
    next_length = lambda side: F.coalesce(F.max(F.when(F.col("side") == side, F.col("length"))) + 1, F.lit(SHORTEST_GRAM)).alias(side)
    cut = grams.join(too_frequent, "gram", "left_semi").groupBy("word").agg(next_length("first"), next_length("last"))
    return words.join(cut, "word", "left").fillna(SHORTEST_GRAM, ["first", "last"])


def _keys() -> Column:
    """The lists in which a word stands: its two grams, and its parts around every edit that affects both of them.

    An edit at i replaces or deletes code point i, or inserts one before it.
    """
    size = F.length("word")
    around = lambda i, gap: F.concat(F.substring(F.col("word"), F.lit(1), i), F.lit(" "), F.substring(F.col("word"), i + 1 + gap, size))
    places = F.sequence(F.lit(0), size)
    both = lambda gap: F.transform(F.filter(places, lambda i: (i < F.col("first")) & (size - i - gap < F.col("last")) & (i + gap <= size)), lambda i: around(i, gap))
    grams = F.array(F.concat(F.substring(F.col("word"), F.lit(1), F.col("first")), F.lit("-")), F.concat(F.lit("-"), F.right("word", F.col("last"))))
    return F.array_distinct(F.concat(grams, both(1), both(0)))


def near_words(words: DataFrame) -> DataFrame:
    """For each word (word, n; each word once) with near words: n_near, and `most`, the one with the largest n.

    Ties go to the smaller word in code-point order. `most` has the fields uses (minus n) and word.
    """
    entry = F.struct((-F.col("n")).alias("uses"), "word")
    lists = _decomposed(words).select(F.explode(_keys()).alias("key"), entry.alias("entry")).groupBy("key").agg(F.collect_list("entry").alias("list")).filter(F.size("list") > 1)
    merged = lists.select("list", F.explode("list").alias("own"))
    near = merged.select("own.word", F.filter("list", lambda other: F.levenshtein(other["word"], F.col("own.word"), 1) == 1).alias("near")).filter(F.size("near") > 0)
    found = near.groupBy("word").agg(F.array_distinct(F.flatten(F.collect_set("near"))).alias("near"))
    return found.select("word", F.size("near").cast("long").alias("n_near"), F.array_min("near").alias("most"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """Follows forms to the last one. Steps double each time; a form's uses grow at least RATIO-fold, so few times are needed."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = saved(forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots of spelling variants")
        if joined.filter("moved").isEmpty():
            return joined.select("word", "root")
        forms = joined.select("word", "root")


def spelling_variants(uses: DataFrame, least_length: int = LEAST_LENGTH, least_uses: int = LEAST_USES, ratio: int = RATIO) -> DataFrame:
    """Groups words by their most likely right spelling.

    uses has a row for each use of a word in its column `word`; nulls and words under
    `least_length` code points or `least_uses` uses are left out. Returns for each word: n (its
    uses), n_near (words that differ by one inserted, deleted or replaced code point), form (of
    these the one used most, if used at least `ratio` times as often, else null; ties go to the
    smaller word in code-point order), form_n, and root, the last word on the way from form to
    form, by default the word itself. An empty table gives an empty result.
    """
    words = uses.filter(F.length("word") >= max(least_length, SHORTEST_GRAM + 1)).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_uses)
    words = saved(words, "words of the corpus")
    form = F.col("most.uses") <= -ratio * F.col("n")
    rated = words.join(near_words(words), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(form, F.col("most.word")).alias("form"), F.when(form, -F.col("most.uses")).alias("form_n"))
    rated = saved(rated, "forms of spelling variants")
    roots = _with_roots(rated.filter("form is not null").select("word", F.col("form").alias("root")))
    return rated.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

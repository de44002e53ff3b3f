"""Find documents that hold benchmark questions, also with their numbers, names or units changed.

Texts become templates: every number, unit and name is replaced by a placeholder
of its type.  Windows of eight template words are joined by their hashes, in a
form that ignores capitals and in two that tell names by them.  A question counts
as found if most of its windows occur in the document and the values in its slots
were exchanged consistently, one new value for each old one.  Each occurrence in a
document is judged for itself.  Thirteen words in a row that are taken over word for
word count as well, however long the question is.  Questions too short or too full of
numbers for such windows are found by all their words in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.frames import small_or_shuffled, written

WINDOW_WORDS = 8
# Words of a window that must be literal: windows of placeholders alone occur everywhere.
LITERAL_WORDS = 4
COVERED = 0.6
# As many words in a row, taken over word for word, are a quotation whatever their share of the item.
QUOTED_WORDS = 13
CONSISTENT = 0.8
# Shorter items are phrases that any text may hold.
LEAST_WORDS = 4

NUMBER, UNIT, NAME = "#number", "#unit", "#name"
# Units that questions state quantities in.
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
    "mg", "g", "kg", "gram", "grams", "ounce", "ounces", "pound", "pounds", "ton", "tons",
    "ml", "liter", "liters", "litre", "litres", "gallon", "gallons",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
    "month", "months", "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros",
    "percent", "degree", "degrees",
)


def raw_words(text: Column) -> Column:
    """Runs of letters and digits; a capital that opens a sentence is marked by ``^``."""
    opened = F.regexp_replace(F.coalesce(text, F.lit("")), r"(^|[.!?:;\n])([^\p{L}\p{N}^]*)(?=\p{Lu})", "$1$2 ^")
    return F.filter(F.split(opened, r"[^\p{L}\p{N}^]+"), lambda w: (w != "") & (w != "^"))


def plain_word(word: Column) -> Column:
    """The word in lower case and without its mark."""
    return F.when(word.startswith("^"), F.substring(F.lower(word), 2, 1 << 30)).otherwise(F.lower(word))


def uncased_word(plain: Column) -> Column:
    """The placeholder of a number or unit; any other word as it is."""
    return F.when((plain >= "0") & (plain < ":"), F.lit(NUMBER)).when(plain.isin(*UNITS), F.lit(UNIT)).otherwise(plain)


def _capital(word: Column, plain: Column) -> Column:
    """2 for a word that a capital inside a sentence shows to be a name, 1 if the capital may only open one, else 0."""
    opens = word.startswith("^")
    name = (F.substring(word, 1, 1) != F.substring(plain, 1, 1)) & (F.length(plain) > 1) & (word != F.upper(word))
    return F.when(word == plain, 0).when(name & ~uncased_word(plain).startswith("#"), F.when(opens, 1).otherwise(2)).otherwise(0)


def _with_forms(rows: DataFrame) -> DataFrame:
    """Add ``plain``, ``uncased``, ``capital`` and ``hashes`` of every word in the column words."""
    rows = rows.withColumn("plain", F.transform("words", plain_word))
    rows = rows.withColumn("uncased", F.transform("plain", uncased_word)).withColumn("capital", F.zip_with("words", "plain", _capital))
    return rows.withColumn("hashes", F.transform("uncased", lambda w: F.xxhash64(w)))


def _windows(rows: DataFrame, *keys: str) -> DataFrame:
    """Hashes of the windows that start ``at`` each word, in each of the three forms.

    The first form ignores capitals, the second takes capitals inside sentences as
    names, and the third those that open a sentence as well.
    """
    rows = rows.where(F.size("words") >= WINDOW_WORDS).select(*keys, "hashes", *(
        F.zip_with("hashes", "capital", lambda h, c: F.when(c >= least, F.xxhash64(F.lit(NAME))).otherwise(h)).alias(name)
        for least, name in ((2, "inner"), (1, "named"))))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.size("hashes") - WINDOW_WORDS)).alias("at"))
    rows = rows.select(*keys, "at", *(F.xxhash64(*(F.get(form, F.col("at") + i) for i in range(WINDOW_WORDS))).alias(form)
                                      for form in ("hashes", "inner", "named")))
    # Without a capital all forms are the same.
    forms = F.when(F.col("named") == F.col("hashes"), F.array("hashes")).otherwise(F.array("hashes", "inner", "named"))
    return rows.select(*keys, "at", F.explode(forms).alias("window"))


def _whole_items(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Texts that hold all words of an item in a row, whatever their case: hash, item, ``coverage``, ``changed_slots``.

    Both are texts of (hash, words) and items of (item, item_words) in lower case.  The
    first words of an item, eight at most, lead to the places that are compared with all of it.
    """
    items = items.withColumn("n", F.least(F.size("item_words"), F.lit(WINDOW_WORDS)))
    rows = texts.select("hash", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    places = None
    for n in range(LEAST_WORDS, WINDOW_WORDS + 1):
        openings = items.where(F.col("n") == n).select(
            "item", "item_words", F.xxhash64(*(F.xxhash64(F.get("item_words", F.lit(i))) for i in range(n))).alias("opening"))
        at = rows.where(F.size("hashes") >= n).select("hash", "hashes", F.explode(F.sequence(F.lit(0), F.size("hashes") - n)).alias("at"))
        at = at.select("hash", "at", F.xxhash64(*(F.get("hashes", F.col("at") + i) for i in range(n))).alias("opening"))
        if openings.head(1):
            found = at.join(small_or_shuffled(openings), "opening").select("hash", "at", "item", "item_words")
            places = found if places is None else places.union(found)
    places = written(places, "item-openings")
    same = F.slice("words", F.col("at") + 1, F.size("item_words")) == F.col("item_words")
    return places.join(texts.dropDuplicates(["hash"]), "hash").where(same).select(
        "hash", "item", F.lit(1.0).alias("coverage"), F.lit(0).cast("long").alias("changed_slots")).distinct()


def _leaks(texts: DataFrame, benchmark: DataFrame, item_col: str, item_text_col: str) -> DataFrame:
    """Hash of each text in ``texts`` that holds an item, with the item, ``coverage`` and ``changed_slots``."""
    items = _with_forms(benchmark.select(F.col(item_col).alias("item"), raw_words(F.col(item_text_col)).alias("words")).distinct())
    literal = F.zip_with("uncased", "capital", lambda w, c: ~w.startswith("#") & (c < 2))
    windows = _windows(items.withColumn("literal", literal), "item", "words", "literal")
    usable = F.size(F.filter(F.slice("literal", F.col("at") + 1, WINDOW_WORDS), lambda x: x)) >= LITERAL_WORDS
    windows = windows.where(usable).select("item", F.xxhash64("words").alias("version"), F.col("at").alias("item_at"), "window")
    windows = written(windows.distinct(), "benchmark-windows")
    sizes = windows.groupBy("item", "version").agg(F.count_distinct("item_at").alias("n_windows"))
    slot = F.zip_with("uncased", "capital", lambda w, c: w.startswith("#") | (c > 0))
    items = items.select("item", F.xxhash64("words").alias("version"), F.transform("words", plain_word).alias("item_words"),
                         slot.alias("slot"))
    bare = written(items.join(sizes, ["item", "version"], "left_anti").where(F.size("item_words") >= LEAST_WORDS)
                   .select("item", "item_words"), "bare-items")
    items = small_or_shuffled(written(items.join(sizes, ["item", "version"]), "benchmark-items"))

    wanted = small_or_shuffled(windows.select("window").distinct())
    hits = _windows(_with_forms(texts.select("hash", raw_words(F.col("text")).alias("words"))), "hash")
    hits = written(hits.join(wanted, "window", "left_semi").distinct(), "benchmark-hits")
    runs = hits.join(small_or_shuffled(windows), "window").groupBy(
        "hash", "item", "version", (F.col("at") - F.col("item_at")).alias("shift")).agg(F.collect_set("item_at").alias("found_at"))
    runs = written(runs, "benchmark-runs")

    # Each run of an item next to the words that the text holds in its place.
    held = small_or_shuffled(runs.select("hash").distinct())
    words = texts.join(held, "hash", "left_semi").groupBy("hash").agg(F.first("text").alias("text")).select(
        "hash", F.transform(raw_words(F.col("text")), plain_word).alias("words"))
    spans = runs.join(items.select("item", "version", F.size("item_words").alias("n")), ["item", "version"]).groupBy("hash").agg(
        F.collect_list(F.struct("item", "version", "shift", "found_at", "n")).alias("spans"))
    beside = F.transform("spans", lambda s: s.withField("part", F.concat(
        F.array_repeat(F.lit(""), F.greatest(-s["shift"], F.lit(0))),
        F.slice("words", F.greatest(s["shift"], F.lit(0)) + 1, s["n"] + F.least(s["shift"], F.lit(0))))))
    runs = words.join(spans, "hash").select("hash", F.explode(beside).alias("s")).select("hash", "s.*").join(items, ["item", "version"])
    places = F.flatten(F.transform("found_at", lambda a: F.sequence(a, F.least(a + (WINDOW_WORDS - 1), F.size("item_words") - 1))))
    slots = F.transform(F.filter(places, lambda p: F.get("slot", p)),
                        lambda p: F.struct(F.get("item_words", p).alias("old"), F.get("part", p).alias("new")))
    same = F.array_join(F.zip_with("item_words", "part", lambda a, b: F.when(a == b, "=").otherwise("-")), "")
    runs = written(runs.select("hash", "item", "version", "shift", "found_at", "n_windows", same.contains("=" * QUOTED_WORDS).alias("quoted"),
                               F.size("item_words").alias("n_words"), slots.alias("slots")), "benchmark-parts")

    key = ["hash", "item", "version"]
    coverage = F.size(F.array_distinct(F.flatten(F.collect_list("found_at")))) / F.first("n_windows")
    covered = [coverage.alias("coverage"), F.bool_or("quoted").alias("quoted")]
    likely = runs.groupBy(*key).agg(*covered).where(F.col("quoted") | (F.col("coverage") >= COVERED))
    # An occurrence is one run alone, the runs within an item's length (the copy has words
    # added or missing), or all runs of the text (the copy is in pieces).
    near = F.floor(F.col("shift") * 2 / F.col("n_words"))
    occurrence = F.array(*(F.struct(F.lit(kind).alias("kind"), at.cast("long").alias("at")) for kind, at in (
        ("all", F.lit(0)), ("run", F.col("shift")), ("near", near), ("near", near - 1))))
    parts = runs.join(likely.select(*key), key).withColumn("occurrence", F.explode(occurrence))
    key = [*key, "occurrence"]
    found = parts.groupBy(*key).agg(*covered)
    values = parts.select(*key, F.explode("slots").alias("s")).groupBy(*key, "s.old", "s.new").count().groupBy(*key, "old").agg(
        F.max_by("new", F.struct("count", "new")).alias("new"), F.max("count").alias("agree"), F.sum("count").alias("all"))
    checked = values.groupBy(*key).agg(F.sum("agree").alias("agree"), F.sum("all").alias("all"),
                                       F.count_if(F.col("old") != F.col("new")).alias("changed_slots"))
    consistent = F.col("all").isNull() | (F.col("agree") >= CONSISTENT * F.col("all"))
    found = found.join(checked, key, "left").where(F.col("quoted") | ((F.col("coverage") >= COVERED) & consistent))
    found = found.select("hash", "item", "coverage", F.coalesce("changed_slots", F.lit(0)).alias("changed_slots"))
    if bare.head(1):
        plain = texts.select("hash", F.transform(raw_words(F.col("text")), plain_word).alias("words"))
        found = found.union(_whole_items(plain, bare))
    return _closest(found, "hash", "item")


def _closest(found: DataFrame, *keys: str) -> DataFrame:
    """For each key the row of the highest coverage, and of these the one with the fewest changes."""
    best = F.max_by(F.struct("coverage", "changed_slots"), F.struct("coverage", -F.col("changed_slots")))
    return found.groupBy(*keys).agg(best.alias("best")).select(*keys, "best.*")


def _hashed(docs: DataFrame, text_col: str) -> Column:
    return F.xxhash64(docs[text_col].cast("string"))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items found in documents: the document's id, the item's, ``coverage`` and ``changed_slots``.

    One row for each document id and item; clean documents have none.  Repeated
    rows count once.  Null and blank texts, and items of fewer than four words,
    match nothing.  ``coverage`` is the share of the item's windows that occur in
    the document, and ``changed_slots`` counts slot values that the document replaces.
    Items of fewer than eight words, and those of little but numbers, units and names, are found only word for word.
    """
    texts = docs.select(F.col(id_col).alias("id"), _hashed(docs, text_col).alias("hash"), F.col(text_col).cast("string").alias("text"))
    found = written(_leaks(texts.drop("id"), benchmark, item_col, item_text_col), "benchmark-leaks")
    found = _closest(texts.select("id", "hash").join(small_or_shuffled(found), "hash"), "id", "item")
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "coverage", "changed_slots")


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns, whether or not they have an id.

    Repeated rows stay or go together, and null and empty texts stay.
    """
    texts = docs.select(_hashed(docs, text_col).alias("hash"), docs[text_col].cast("string").alias("text"))
    found = _leaks(texts, benchmark, "item_id", "text").select("hash").distinct()
    found = small_or_shuffled(written(found, "contaminated"))
    return docs.join(found, _hashed(docs, text_col) == found["hash"], "left_anti")

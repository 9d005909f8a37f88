"""Benchmark items in documents, also when their names, numbers or units have been changed.

Texts become templates: names, numbers and units turn to placeholders of their type.  Windows of the templates'
words are hashed and joined.  A real copy then uses its slots consistently: wherever the item repeats a value, the
document repeats whatever replaced it.  Windows made mostly of placeholders say little by themselves, so they count
only if enough of their words are unchanged or repeat a replacement.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import ordered_id, original_id, stored

WINDOW = 8  # words
TELLING = 5  # words of a window that are no placeholders, or else are unchanged or repeat a replacement, at least
LEAKED_WORDS = 13  # of an item, or half of a shorter one

# An item window takes about 30 bytes, so this many are broadcast; a larger benchmark is joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

# Written-out and short units of measure and currency.
UNITS = ("kg g mg lb lbs oz km m cm mm mi ft in mph kmh l ml s sec min h hr hrs kilogram kilograms gram grams pound "
         "pounds ounce ounces kilometer kilometers kilometre kilometres meter meters metre metres centimeter "
         "centimeters mile miles foot feet inch inches liter liters litre litres gallon gallons second seconds minute "
         "minutes hour hours day days week weeks month months year years dollar dollars euro euros cent cents percent")
NAME_SLOT, NUMBER_SLOT, UNIT_SLOT = "slotname", "slotnumber", "slotunit"


def _words(text: Column) -> Column:
    """Runs of letters and digits."""
    return F.split(F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), " ")


def raw_words(text: Column) -> Column:
    return _words(F.coalesce(text, F.lit("")))


def template_words(text: Column) -> Column:
    """The same words, lower-cased, with placeholders.  A capitalised word inside a sentence is a name.

    A unit only counts after a number, as many units are also common words.  The dotted capital I is the one letter that
    becomes two characters in lower case, which would part its word, so it loses its dot.
    """
    named = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), "\u0130", "I"), r"(?<=[^.!?:\s]\s)\p{Lu}\p{Ll}+", NAME_SLOT)
    numbered = F.lower(F.regexp_replace(named, r"\p{N}+", NUMBER_SLOT))
    units = "|".join(UNITS.split())
    return _words(F.regexp_replace(numbered, rf"(?<={NUMBER_SLOT}[ -]?)(?:{units})\b", UNIT_SLOT))


def template_windows(words: str, width: int = WINDOW) -> Column:
    """The hash of each window of template words, in order."""
    return F.expr(f"""IF(size({words}) < {width}, CAST(array() AS array<bigint>),
        transform(sequence(1, size({words}) - {width - 1}), i -> xxhash64(slice({words}, i, {width}))))""")


def _item_windows(items: DataFrame) -> DataFrame:
    """Windows of the benchmark; ``vague`` ones have too few literal words to be telling by themselves.

    ``open`` windows are vague or have placeholders, so what a document has in their place matters.

    An item of up to eight words is one window.  Its first word looks like a name where the item does not begin a
    sentence, so it is indexed in that form too.
    """
    slots = f"'{NAME_SLOT}', '{NUMBER_SLOT}', '{UNIT_SLOT}'"
    width = f"least({WINDOW}, size(template))"
    named = F.lower(F.regexp_replace(F.col("item_raw")[0], r"^\p{Lu}\p{Ll}+", NAME_SLOT))
    inner = (items.where(f"size(template) <= {WINDOW}").withColumn("named", named).where("named != template[0]")
             .select("item_id", F.lit(0).alias("item_place"),
                     F.expr("xxhash64(concat(array(named), slice(template, 2, size(template) - 1)))").alias("window"),
                     F.lit(True).alias("vague"), F.lit(True).alias("open")))
    return (items.select("item_id", "template", F.expr(f"explode(sequence(0, size(template) - {width}))").alias("item_place"))
            .withColumn("words", F.expr(f"slice(template, item_place + 1, {width})"))
            .withColumn("literal", F.expr(f"size(filter(words, w -> w NOT IN ({slots})))"))
            .select("item_id", "item_place", F.expr("xxhash64(words)").alias("window"),
                    F.expr(f"literal < {TELLING}").alias("vague"),
                    F.expr(f"literal < greatest({TELLING}, size(words))").alias("open"))
            .union(inner))


def _version() -> Column:
    """A hash of the text, which tells rows with one id or without any apart."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    Columns: doc_id, item_id, matched_words (of the item), item_words, and changed_slots (values that differ from the
    item's).  Items of fewer than eight words match as a whole.  Null texts have no words, and benchmark rows
    without words are skipped.  Rows with equal id and text count as one document; other columns are ignored.
    """
    return _leaks(docs, benchmark).select(original_id("doc").alias("doc_id"), "item_id", "matched_words", "item_words",
                                          "changed_slots")


def _leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``find_leaks`` by ``doc`` (ordered id) and ``version``."""
    items = (benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
             .select("item_id", raw_words(F.col("text")).alias("item_raw"), template_words(F.col("text")).alias("template"))
             .where("item_raw[0] != ''"))
    items = stored(items, "benchmark-templates")
    windows = stored(_item_windows(items), "benchmark-windows")
    short = items.where(f"size(template) < {WINDOW}").select(F.size("template")).distinct().collect()
    texts = docs.select(ordered_id().alias("doc"), _version().alias("version"), "text")
    aligned = (_matches(texts, windows, [WINDOW, *sorted(row[0] for row in short)]).join(items, "item_id")
               .withColumn("width", F.least(F.lit(WINDOW), F.size("item_raw"))))
    # Counts the words of a vague window that are unchanged, or whose value and replacement both stand before in it.
    known = """size(filter(sequence(0, width - 1), i -> lower(item_raw[p.place + i]) = lower(p.words[i]) OR exists(
        sequence(0, i), j -> j < i AND item_raw[p.place + j] = item_raw[p.place + i] AND p.words[j] = p.words[i])))"""
    words = "transform(sequence(0, width - 1), i -> struct(p.place + i AS place, p.words[i] AS now))"
    aligned = (aligned.withColumn("places", F.expr(f"filter(places, p -> NOT vague OR {known} >= least({TELLING}, width))"))
               .where("size(places) > 0")
               .select("doc", "version", "item_id", "item_raw", "template",
                       F.expr(f"array_distinct(flatten(transform(places, p -> {words})))").alias("at")))
    slots = f"template[w.place] IN ('{NAME_SLOT}', '{NUMBER_SLOT}', '{UNIT_SLOT}')"
    pairs = f"array_distinct(transform(filter(at, w -> {slots}), w -> struct(item_raw[w.place] AS was, w.now AS now)))"
    return (aligned.withColumn("slots", F.expr(pairs))
            .where("size(slots) = size(array_distinct(slots.was))")
            .groupBy("doc", "version", "item_id").agg(
                F.size(F.array_distinct(F.flatten(F.collect_list("at.place")))).cast("long").alias("matched_words"),
                F.max(F.size("item_raw")).cast("long").alias("item_words"),
                F.max(F.expr("size(filter(slots, s -> s.was != s.now))")).cast("long").alias("changed_slots"))
            .where(f"matched_words >= least({LEAKED_WORDS}, item_words / 2)"))


def _matches(texts: DataFrame, windows: DataFrame, widths: list[int]) -> DataFrame:
    """The item windows in each text, by item and by ``shift`` from the item's words to the text's.

    ``places`` has the place of each window in the item, and the text's own words there if the window is open.
    """
    places = (texts.select("doc", "version", raw_words(F.col("text")).alias("raw"),
                           template_words(F.col("text")).alias("template"))
              .select("doc", "version", "raw",
                      F.explode(F.array(*[template_windows("template", n) for n in widths])).alias("windows"))
              .select("doc", "version", "raw", F.posexplode("windows").alias("place", "window")))
    group = ["doc", "version", "item_id", "vague", "shift"]
    if windows.count() <= BROADCAST_WINDOWS:
        # The texts stay where they are, and only matches move, with their words.
        found = places.join(F.broadcast(windows), "window").select(
            *group[:4], F.expr("place - item_place").alias("shift"), F.col("item_place").alias("place"),
            F.expr(f"IF(open, slice(raw, place + 1, {WINDOW}), NULL)").alias("words"))
        return stored(found.groupBy(*group).agg(F.collect_set(F.struct("place", "words")).alias("places")), "template-matches")

    # Every window of the texts moves, so they go without words.  Few documents match, and their texts are fetched then.
    found = places.drop("raw").join(windows, "window").withColumn("shift", F.expr("place - item_place"))
    found = stored(found.groupBy(*group).agg(F.collect_set("item_place").alias("places")), "template-matches")
    matched = texts.join(found.select("doc", "version").distinct().hint("shuffle_hash"), ["doc", "version"], "left_semi")
    words = f"transform(places, p -> struct(p AS place, slice(raw, p + shift + 1, {WINDOW}) AS words))"
    return (stored(matched, "matched-texts").select("doc", "version", raw_words(F.col("text")).alias("raw"))
            .join(found, ["doc", "version"]).select(*group, F.expr(words).alias("places")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    leaked = _leaks(docs, benchmark).select("doc", "version").distinct()
    rows = docs.select(F.struct("*").alias("row"), ordered_id().alias("doc"), _version().alias("version"))
    return rows.join(leaked.hint("shuffle_hash"), ["doc", "version"], "left_anti").select("row.*")


def template_leaks_query(spark: SparkSession, root: str) -> DataFrame:
    """Items of the benchmark table in the documents table."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))

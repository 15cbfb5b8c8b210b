"""Benchmark decontamination with a positional inverted index.

A benchmark item is cut into windows of `window` consecutive words.  The index
lists where each of the benchmark's words stands in the corpus.  Less the word's
offset in a window, a posting gives the place at which the window would begin.
Where the lists of all its words, so adjusted, have a place in common, the window
occurs (a phrase match); where they all come close, it nearly does (a proximity
match).

Lists are intersected from the rarest word on, so frequent words are looked up in
few documents.  Everything is DataFrame operations on single postings; a document
or its postings are never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelens.llm.common import UPPER, small_table, write_table

WINDOW = 13

# The posting of a document's end: no word is empty.
END = ""

# Neighbouring places that proximity matches look through at once.
CELL = 32

_SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words(text: Column | str) -> Column:
    """Lower-cased words: runs of ASCII letters, digits and non-ASCII
    characters; empty for null."""
    plain = F.translate(text, UPPER + _SEPARATORS, UPPER.lower() + " " * len(_SEPARATORS))
    return F.coalesce(F.array_remove(F.split(plain, " "), ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, window: int = WINDOW, id_col: str = "item_id") -> DataFrame:
    """(item, terms) for every distinct window of every item; an item of
    fewer words, but not none, is one window."""
    split = items.select(F.col(id_col).alias("item"), words("text").alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - (window - 1)))
    return (split.select("item", "all", F.explode(starts).alias("at"))
            .select("item", F.slice("all", F.col("at"), F.lit(window)).alias("terms")).distinct())


def build_index(docs: DataFrame, vocabulary: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The postings (term, row, pos) of every word of `docs` that `vocabulary`
    (term) lists.

    `pos` counts words from 0.  Each document has one more posting, of its end,
    whose `pos` is its number of words and which holds its `id`.  `row` tells
    rows with equal ids apart; it is fixed because postings are written once."""
    split = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.array_append(words("text"), F.lit(END)).alias("all"))
    each = split.select("row", "id", F.posexplode("all").alias("pos", "term"))
    return write_table(each.join(vocabulary, "term").select(
        "term", "row", "pos", F.when(F.col("term") == END, F.col("id")).alias("id")), "postings")


def order_terms(windows: DataFrame, frequencies: DataFrame) -> DataFrame:
    """(window, length, items, parts) for every distinct window whose words all
    occur: `parts` are its words as (count, offset, term), the rarest first."""
    distinct = windows.groupBy("terms").agg(F.sort_array(F.collect_set("item")).alias("items"))
    distinct = write_table(distinct.withColumn("window", F.monotonically_increasing_id()), "distinct-windows")
    each = distinct.select("window", F.posexplode("terms").alias("offset", "term")).join(frequencies, "term")
    parts = each.groupBy("window").agg(F.sort_array(F.collect_list(F.struct("count", "offset", "term"))).alias("parts"))
    return (distinct.join(parts, "window").withColumn("length", F.size("terms")).where(F.size("parts") == F.col("length"))
            .select("window", "length", "items", "parts"))


def intersect(places: DataFrame, index: DataFrame, parts: Column, slop: int) -> DataFrame:
    """The `places` (window, row, start, length, exact) at which the postings of
    all given `parts` fit too.

    A posting fits if, less its word's offset, it gives the same start; with
    `slop`, it may also lie anywhere in the stretch from `slop` words before the
    window to `slop` words after.  `exact` stays true while all postings give the
    same start."""
    key = ["window", "row", "start", "length", "exact"]
    wanted = places.select(*key, F.size(parts).alias("wanted"), F.explode(parts).alias("part")).select(
        *key, "wanted", F.col("part.term").alias("term"), (F.col("start") + F.col("part.offset")).alias("own"))
    # Postings meet in cells of neighbouring places.
    cell = CELL if slop else 1
    low = F.col("start") - slop if slop else F.col("own")
    high = F.col("start") + F.col("length") + (slop - 1) if slop else F.col("own")
    wanted = wanted.withColumns({"low": low, "high": high}).withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") / cell), F.floor(F.col("high") / cell))))
    postings = index.select("term", "row", "pos", F.floor(F.col("pos") / cell).alias("cell"))
    found = wanted.join(postings, ["term", "row", "cell"]).where("pos between low and high")
    fits = found.groupBy(*key, "wanted").agg(
        F.count_distinct("own").alias("near"), F.count_if(F.col("pos") == F.col("own")).alias("same"))
    return fits.where("near = wanted").select(
        *key[:-1], (F.col("exact") & (F.col("same") == F.col("wanted"))).alias("exact"))


def find_windows(index: DataFrame, windows: DataFrame, slop: int = 0) -> DataFrame:
    """Matches (row, start, length, items, kind) of `windows` in `index`.

    kind `phrase`: the window's words stand in a row from `start` on.  With
    `slop`, kind `proximity`: each of its words stands somewhere in the
    document's stretch from `slop` words before to `slop` words after.

    Lists are intersected from the rarest word on: the postings of each window's
    rarest word give the places, those of the next rarest leave few, and only
    documents that still have one are asked for the remaining words."""
    known = small_table(windows)
    rarest = known.select("window", "length", F.col("parts")[0].alias("part")).select(
        "window", "length", "part.term", "part.offset")
    places = index.join(rarest, "term").select(
        "window", "row", (F.col("pos") - F.col("offset")).alias("start"), "length", F.lit(True).alias("exact"))
    if not slop:
        places = places.where("start >= 0")

    def narrowed(places: DataFrame, first: int, count: int, listed: DataFrame) -> DataFrame:
        asked = places.join(known.select("window", F.slice("parts", first, count).alias("parts")), "window")
        settled = asked.where(F.size("parts") == 0).select(*places.columns)
        return write_table(settled.unionByName(intersect(asked, listed, F.col("parts"), slop)), "places")

    second = known.select(F.get("parts", F.lit(1))["term"].alias("term")).where("term is not null").distinct()
    places = narrowed(places, 2, 1, index.join(small_table(write_table(second, "second-terms")), "term", "left_semi"))
    rows = write_table(places.select("row").distinct(), "candidates")
    places = narrowed(places, 3, 1 << 20, index.join(small_table(rows), "row", "left_semi"))
    return places.join(known.select("window", "items"), "window").select(
        "row", "start", "length", "items", F.when(F.col("exact"), "phrase").otherwise("proximity").alias("kind"))


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0,
                      id_col: str = "doc_id", item_col: str = "item_id") -> DataFrame:
    """What every document shares with the benchmark: one row per document
    with `id_col`, n_words, n_hit (words inside a phrase match), items (sorted
    ids of the items with phrase matches) and near_items (those with proximity
    matches only, if `slop` asks for them).

    Null and empty texts have no words and match nothing; items without words
    are ignored; repeated items count under each of their ids; rows with equal
    ids are judged one by one.  Other columns are not read."""
    windows = write_table(item_windows(items, window, item_col), "windows")
    ends = docs.sparkSession.range(1).select(F.lit(END).alias("term"))
    vocabulary = write_table(windows.select(F.explode("terms").alias("term")).distinct().union(ends), "vocabulary")
    index = build_index(docs, small_table(vocabulary), id_col)
    frequencies = index.where(F.col("term") != END).groupBy("term").agg(F.count("*").alias("count"))
    ordered = write_table(order_terms(windows, small_table(write_table(frequencies, "frequencies"))), "ordered-windows")

    found = find_windows(index, ordered, slop)
    # Windows that begin at one place collapse to the longest before a
    # document's matches meet, at most one per word of the document.
    exact = found.where("kind = 'phrase'")
    places = exact.groupBy("row", "start").agg(F.max("length").alias("length"))
    covered = F.aggregate(
        F.array_sort(F.collect_list(F.struct("start", "length"))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, x: F.struct(
            (a.n + F.greatest(F.lit(0), x.start + x.length - F.greatest(a.end, x.start))).alias("n"),
            F.greatest(a.end, x.start + x.length).alias("end")), lambda a: a.n)
    hits = places.groupBy("row").agg(covered.cast("long").alias("n_hit"))
    shared = (found.select("row", "kind", F.explode("items").alias("item")).distinct()
              .groupBy("row").agg(
                  F.collect_set(F.when(F.col("kind") == "phrase", F.col("item"))).alias("items"),
                  F.collect_set("item").alias("any")))
    none = F.array().cast(shared.schema["items"].dataType)
    return (index.where(F.col("term") == END)
            .select("row", F.col("id").alias(id_col), F.col("pos").cast("long").alias("n_words"))
            .join(hits, "row", "left").join(shared, "row", "left")
            .select(id_col, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.sort_array(F.coalesce("items", none)).alias("items"),
                    F.sort_array(F.coalesce(F.array_except("any", "items"), none))
                    .alias("near_items")))


def contaminated(n_hit: Column, n_words: Column, share: int = 20) -> Column:
    """True if matches cover at least one word in `share`."""
    return (n_hit > 0) & (n_hit * share >= n_words)

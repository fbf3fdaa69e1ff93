"""Benchmark decontamination: which documents hold a passage of a benchmark item, exactly or nearly.

Everything is DataFrame expressions. A window as long as an item can only resemble it if both share most
five-word shingles, in any order, so windows are laid where a document shares that many. Each window
gets a 64-bit SimHash of its shingles. Fingerprints that differ in at most ``RADIUS`` bits agree on at
least one of ``RADIUS + 1`` blocks of bits; a join on the blocks finds them all, and the exact weighted
similarity of the shingles (their counts: sum of minima by sum of maxima) decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.files import saved

SHINGLE = 5
#: Bits in which fingerprints of similar windows may differ. At similarity 0.75 about 11 of 64 do, with a
#: standard deviation of 3.
RADIUS = 20
#: The shingles of a benchmark are sent to every executor up to this many rows, and joined by a shuffle beyond.
BROADCAST_ROWS = 1_000_000


def shingles(text: Column) -> Column:
    """Hashes of all five-word shingles of a lower-cased text, in order; none if it has fewer words."""
    words = F.array_remove(F.split(F.lower(text), r"[ \t-\r]+"), "")

    def of(words: Column) -> Column:
        places = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(1), F.size(words) - SHINGLE + 1))
        return F.transform(F.coalesce(places, F.array().cast("array<int>")), lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))

    # As the element of an array the words are split once, not again for every shingle.
    return F.transform(F.array(words), of)[0]


def fingerprints(windows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``mark``, the SimHash of each window's array ``own``: every bit by majority of the shingles."""
    each = windows.select(*keys, F.explode("own").alias("s"))
    bits = [F.sum(F.shiftright("s", b).bitwiseAND(F.lit(1))).alias(f"b{b}") for b in range(64)]
    votes = each.groupBy(*keys).agg(F.count("*").alias("n_shingles"), *bits)
    mark = reduce(Column.bitwiseOR, [F.shiftleft((2 * F.col(f"b{b}") > F.col("n_shingles")).cast("long"), b) for b in range(64)])
    # Written before it is cut into blocks: each block would otherwise repeat the whole expression.
    return saved(votes.select(*keys, mark.alias("mark")), "fingerprints")


def _blocks(marks: DataFrame) -> DataFrame:
    """A row for each block of bits of a fingerprint."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    blocks = [F.shiftrightunsigned("mark", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return marks.select("*", F.posexplode(F.array(*blocks)).alias("block", "bits"))


def _starts(similarity: float) -> Column:
    """Where windows of ``size`` shingles start in a text of ``n``, given its sorted ``hits`` (shared shingles).

    Moved to the first shared shingle in it, a window loses none. So it is enough to take, for each shared shingle,
    the window that ends there and move it, if it holds as many shared ones as ``similarity`` needs. The window that
    lies as in the item is added, so that a passage with changed first words is reported from its beginning.
    """
    hits, length = F.col("hits"), F.least("n", "size")
    least = F.greatest(F.lit(1), F.ceil(similarity * (length + F.col("size")) / (1 + similarity) - 1e-6)).cast("int")

    def first(last: Column) -> Column:
        before = hits[last - 1]["place"] - length
        return F.filter(F.slice(hits, F.greatest(F.lit(1), last - length + 1), length), lambda h: h["place"] > before)[0]

    ends = F.filter(F.sequence(least, F.size(hits)), lambda i: hits[i - least]["place"] > hits[i - 1]["place"] - length)
    moved = F.array_distinct(F.transform(ends, first))
    both = F.flatten(F.transform(moved, lambda h: F.array(h["place"], h["place"] - h["offset"])))
    inside = F.transform(both, lambda s: F.greatest(F.lit(0), F.least(s, F.col("n") - F.col("size"))))
    return F.when(F.size(hits) >= least, F.array_distinct(inside))


def contaminated(
    documents: DataFrame, benchmark: DataFrame, similarity: float = 0.75, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``key``, ``item``, ``start`` and ``similarity`` of the best matching window, for each document and item that match.

    ``start`` counts words from 0. Null and empty texts match nothing, nor do items of fewer than five words:
    such short texts are no evidence. Repeated rows are reported once; a document without a key is reported
    with a null key.
    """
    items = benchmark.select(F.col(item).alias("item"), shingles(F.col(item_text)).alias("own")).where(F.size("own") > 0)
    items = saved(items.distinct().withColumn("size", F.size("own")), "benchmark-shingles")
    seeds = items.select("size", F.posexplode("own").alias("offset", "shingle")).groupBy("size", "shingle").agg(F.min("offset").alias("offset"))
    seeds = F.broadcast(seeds) if seeds.count() <= BROADCAST_ROWS else seeds

    row = F.xxhash64(key, text).alias("row")
    each = documents.select(row, shingles(F.col(text)).alias("all"))
    # The outer form: for the plain one, Spark adds a filter on the array's size, which would hash every text twice.
    places = each.select("row", "all", F.size("all").alias("n")).select("row", "n", F.posexplode_outer("all").alias("place", "shingle"))
    hits = places.join(seeds, "shingle").groupBy("row", "size", "n").agg(F.sort_array(F.collect_set(F.struct("place", "offset"))).alias("hits"))
    # Written first, so that Spark knows its size and sends a small one to the texts; only texts with a window are hashed again.
    starts = saved(hits.select("row", "size", _starts(similarity).alias("starts")).where(F.size("starts") > 0), "window-starts")
    texts = documents.select(F.col(key).alias("id"), row, F.col(text).alias("text")).join(starts, "row")
    windows = texts.select("id", "row", "size", "starts", shingles(F.col("text")).alias("all")).select("id", "row", "size", "all", F.explode("starts").alias("start"))
    windows = windows.select("id", "row", "size", "start", F.slice("all", F.col("start") + 1, F.col("size")).alias("own"))
    windows = saved(windows.dropDuplicates(["row", "size", "start"]), "windows")

    at = ["row", "size", "start"]
    near = _blocks(fingerprints(windows, at)).alias("w").join(_blocks(fingerprints(items, ["item", "size"])).alias("i"), ["size", "block", "bits"])
    near = near.where(F.bit_count(F.col("w.mark").bitwiseXOR(F.col("i.mark"))) <= RADIUS).select(*at, "item").distinct()

    weight = F.count("*")
    here = windows.select(*at, F.explode("own").alias("shingle")).groupBy(*at, "shingle").agg(weight.alias("here"))
    there = items.select("item", "size", F.explode("own").alias("shingle")).groupBy("item", "size", "shingle").agg(weight.alias("there"))
    shared = near.join(here, at).join(there, ["item", "size", "shingle"]).groupBy(*at, "item").agg(F.sum(F.least("here", "there")).alias("shared"))
    found = shared.join(windows.select("id", *at, F.size("own").alias("length")), at)
    found = found.withColumn("similarity", F.col("shared") / (F.col("length") + F.col("size") - F.col("shared"))).where(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best")
    return found.groupBy("id", "item").agg(best).select(
        F.col("id").alias(key), F.col("item").alias(item), (-F.col("best.start")).alias("start"), F.col("best.similarity").alias("similarity")
    )


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold at least 75 % of the five-word shingles of a benchmark item in one passage."""
    return contaminated(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))

"""Quality rules for documents: lines that a host repeats, and what is left without them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrat.llm.ordering import stored
from popstrat.session import bounded_broadcast
from popstrat.tables import table_path

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line is removed when more documents of its host than this have it.
LINE_DOCUMENTS = 10
#: Lines of so few words also come by chance: they must be in more than this share of the host's documents, too.
SHORT_LINE_WORDS = 2
LINE_SHARE = 0.1
#: A document is rejected when removed lines held more than this share of its words.
MAX_LOST_SHARE = 0.5
#: A text's sketch is so many of its 3-word windows, those with the smallest hashes.
SKETCH_WINDOWS = 64
#: The first windows of a sketch find texts to compare it with.
PROBES = 16
#: Near copies share so much of their sketches; at a Jaccard similarity of 0.8 it is 0.89 on average.
NEAR_SHARE = 0.75
#: Sketches of more texts than this are joined by shuffling.
BROADCAST_SKETCHES = 50_000

BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    """Words of a text; one empty string when it has none."""
    return F.split(F.btrim(text, F.lit(SPACES)), BETWEEN_WORDS)


#: Bits of a sorted window that hold its place in the text; the others hold a part of its hash.
PLACE_BITS = 24


def _words_in_repeated_windows(words: Column) -> Column:
    """Number of words inside 3-word windows that the text holds twice or more."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    def starts(windows: Column) -> Column:
        """Places of the windows that come more than once; most texts have none and are not sorted."""
        packed = F.transform(windows, lambda h, i: h.bitwiseAND(F.lit(-(1 << PLACE_BITS))).bitwiseOR(i.cast("long")))
        place = lambda window: window.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
        # Texts with more windows than the bits can number are sorted by whole hashes, which takes more memory.
        pairs = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
        ordered = F.when(F.size(windows) <= 1 << PLACE_BITS, F.transform(F.sort_array(packed), place)).otherwise(
            F.transform(F.sort_array(pairs), lambda pair: pair["place"])
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), _let(ordered, lambda ordered: repeated(windows, ordered))
        )

    def repeated(windows: Column, ordered: Column) -> Column:
        # Equal windows are neighbours; where only a part of their hashes is equal, the whole ones tell.
        following = F.slice(ordered, 2, F.size(ordered))
        same = F.zip_with(ordered, following, lambda a, b: F.get(windows, a) == F.get(windows, b))
        mine = lambda same: F.filter(
            ordered, lambda _, k: F.get(same, k) | ((k > 0) & F.get(same, F.greatest(k - 1, F.lit(0))))
        )
        return F.sort_array(_let(same, mine))

    def covered(starts: Column) -> Column:
        following = F.slice(starts, 2, F.size(starts))
        gaps = F.zip_with(starts, following, lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    count = _let(_let(hashes, starts), covered)
    return F.when(F.size(words) > 3, F.coalesce(count, F.lit(0))).otherwise(0)


def _line_id(line: Column) -> Column:
    """Hash of a line without regard to case and spacing; null for a line without words."""
    plain = F.trim(F.regexp_replace(F.lower(line), BETWEEN_WORDS, " "))
    return F.when(plain != "", F.xxhash64(plain))


def measure(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    A text fails with fewer than 50 words, or when more than half of them lie in
    repeated 3-word windows.  A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda chars: F.length(text) - F.length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    n = lambda words: F.when(F.get(words, F.lit(0)) == "", 0).otherwise(F.size(words))
    measures = F.transform(
        F.array(_words(text)),
        lambda words: F.struct(
            n(words).cast("long").alias("n_words"),
            (F.length(text) - without(SPACES)).cast("long").alias("word_chars"),
            without(SYMBOLS).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _words_in_repeated_windows(words).cast("long").alias("n_repeat_words"),
        ),
    )
    # A generator works its columns out once, however often they are used; an outer one gets no filter that repeats it.
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return docs.select("*", F.inline_outer(measures)).withColumn("base_failed", failed)


def _sketch(text: Column) -> Column:
    """The smallest hashes of a text's 3-word windows, without regard to case."""

    def windows(words: Column) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
        )
        return F.when(F.size(words) > 2, hashes).otherwise(F.array(F.xxhash64(words)))

    return F.slice(F.sort_array(F.array_distinct(_let(_words(F.lower(text)), windows))), 1, SKETCH_WINDOWS)


def near_copies(texts: DataFrame) -> DataFrame:
    """text_id and document_id of texts that nearly equal another one, whose text_id is their document_id.

    Columns read: text_id, text.  A text is compared with the first text that has
    each of its probes, so the work does not grow with the square of a group.
    """
    sketches = texts.select("text_id", _sketch(F.col("text")).alias("sketch"))
    sketches = stored(sketches.groupBy("text_id").agg(F.first("sketch").alias("sketch")), "sketches")
    probes = sketches.select("text_id", F.explode(F.slice("sketch", 1, PROBES)).alias("probe"))
    first = probes.groupBy("probe").agg(F.min("text_id").alias("first_id"), F.max("text_id").alias("last_id"))
    first = stored(first.where("first_id < last_id").select("probe", "first_id"), "first-texts")
    pairs = probes.join(bounded_broadcast(first), "probe").where("first_id < text_id").select("text_id", "first_id")
    firsts = first.select(F.col("first_id").alias("text_id")).distinct()
    its = sketches.join(firsts, "text_id", "left_semi").select(
        F.col("text_id").alias("first_id"), F.col("sketch").alias("its")
    )
    common = F.size(F.array_intersect("sketch", "its"))
    return (
        pairs.distinct()
        .join(sketches, "text_id")
        .join(bounded_broadcast(its, BROADCAST_SKETCHES), "first_id")
        .where(common >= NEAR_SHARE * F.greatest(F.size("sketch"), F.size("its")))
        .groupBy("text_id")
        .agg(F.min("first_id").alias("document_id"))
    )


def repeated_lines(docs: DataFrame, share: float = LINE_SHARE, documents: int = LINE_DOCUMENTS) -> DataFrame:
    """What each text loses when lines that its host repeats are removed.

    Returns source, text_id, lost (the share of its words in such lines) and
    removed (their hashes), for texts that lose any.  Equal and nearly equal texts
    count as one document, so copies do not make their own lines common.  The size
    of a host only matters for very short lines.
    """
    text = F.coalesce("text", F.lit(""))
    ids = F.transform(
        F.split(text, "\n"), lambda line: F.struct(_line_id(line).alias("id"), F.size(_words(line)).alias("words"))
    )
    lines = docs.select("source", F.xxhash64(text).alias("text_id"), F.explode_outer(ids).alias("line")).select(
        "source", "text_id", F.col("line.id").alias("line_id"), F.col("line.words").alias("words")
    )
    lines = stored(lines.where(F.col("line_id").isNotNull()), "lines")

    # Only texts with a line that many texts have can matter as near copies.
    often = lines.select("source", "line_id", "text_id").distinct().groupBy("source", "line_id").count()
    often = often.where(F.col("count") > documents)
    often = stored(often.select(F.col("source").alias("host"), F.col("line_id").alias("often_id")), "frequent-lines")
    is_often = F.col("source").eqNullSafe(F.col("host")) & (F.col("line_id") == F.col("often_id"))
    found = lines.join(bounded_broadcast(often), is_often).select("source", "line_id", "words", "text_id").distinct()
    found = stored(found, "found-lines")
    concerned = bounded_broadcast(found.select("text_id").distinct())
    texts = docs.select(F.xxhash64(text).alias("text_id"), text.alias("text")).join(concerned, "text_id", "left_semi")
    copies = stored(near_copies(texts), "near-copies")
    document = F.coalesce("document_id", "text_id").alias("document_id")

    having = (
        found.join(copies, "text_id", "left")
        .select("source", "line_id", "words", document)
        .distinct()
        .groupBy("source", "line_id", "words")
        .agg(F.count(F.lit(1)).alias("having"))
    )
    hosts = (
        lines.select("source", "text_id")
        .distinct()
        .join(copies, "text_id", "left")
        .select(F.col("source").alias("host"), document)
        .distinct()
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("all"))
    )
    common = (
        having.where(F.col("having") > documents)
        .join(hosts, F.col("source").eqNullSafe(F.col("host")))
        .where((F.col("words") > SHORT_LINE_WORDS) | (F.col("having") > share * F.col("all")))
        .select("host", F.col("line_id").alias("common_id"))
    )
    marked = lines.join(
        common, F.col("source").eqNullSafe(F.col("host")) & (F.col("line_id") == F.col("common_id")), "left"
    )
    # Rows of equal texts add up to the same share as one of them.
    lost = F.sum(F.when(F.col("common_id").isNotNull(), F.col("words")).otherwise(0)) / F.sum("words")
    return (
        marked.groupBy("source", "text_id")
        .agg(lost.alias("lost"), F.collect_set("common_id").alias("removed"))
        .where(F.col("lost") > 0)
    )


def judge(docs: DataFrame) -> DataFrame:
    """Add the measures, ``kept`` and ``removed`` (hashes of lines to remove) to documents.

    A document is kept when it passes the base rules and has not lost more than
    half of its words with the lines that its host repeats.  Columns read: text,
    source; a null source is a host of its own.  The other columns stay.
    """
    given = docs.columns
    rows = measure(docs).withColumn("_text_id", F.xxhash64(F.coalesce("text", F.lit(""))))
    lost = repeated_lines(docs).select(
        F.col("source").alias("_host"), F.col("text_id").alias("_lost_id"), "lost", "removed"
    )
    found = rows.join(lost, rows["source"].eqNullSafe(lost["_host"]) & (rows["_text_id"] == lost["_lost_id"]), "left")
    kept = ~F.col("base_failed") & (F.coalesce(F.col("lost"), F.lit(0.0)) <= MAX_LOST_SHARE)
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return found.select(*(rows[c] for c in given), *measures, kept.alias("kept"), "removed")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, without the lines that their host repeats."""
    lines = F.filter(F.split("text", "\n"), lambda line: ~F.coalesce(F.array_contains("removed", _line_id(line)), F.lit(False)))
    text = F.when(F.size("removed") > 0, F.array_join(lines, "\n")).otherwise(F.col("text"))
    kept = judge(docs.select("doc_id", "text", "lang", "source", "n_chars")).where("kept").withColumn("text", text)
    return kept.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and say which to keep."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "source")
    return judge(docs).drop("text", "source", "removed")

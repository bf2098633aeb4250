"""Removes lines that say nearly the same as an earlier line anywhere in the corpus.

A line's tokens are its runs of five words. Two lines match if their token sets have a
Jaccard similarity of 0.8 or more. The join is exact and doesn't compare all pairs: with
the tokens of every line in one order, rare ones first, matching lines must share a token
among their first few (prefix filter), have similar sizes (length filter) and leave enough
tokens after the shared one to reach the similarity (positional filter). Equal lines are
one set from the start.

Most repeats match an earlier set among those drawn for their tokens, one for each. So
every set is held against those first, and only sets that are still unmatched are held
against all others that share a token.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.corpus import documents, text_of
from martflow.sources.stage import stage

WORDS = 5
SIMILAR = 0.8
#: Counters for token frequencies, a power of two; tokens that share one count as equally rare.
COUNTERS = 1 << 16
#: Sets of fewer tokens are similar to equal sets only.
ALIKE = 4
#: A character of a word; white space between words is ASCII.
WORD = r"[^ \t\x0B\f\r]"
BLANKS = r"[ \t\x0B\f\r]+"


def in_words(lines: DataFrame) -> DataFrame:
    """``lines`` with their ``words`` in place of ``said``."""
    return lines.select(*[c for c in lines.columns if c != "said"], F.array_remove(F.split("said", BLANKS), "").alias("words"))


def with_tokens(lines: DataFrame) -> DataFrame:
    """``lines`` with their different ``tokens``, as 64-bit hashes, in place of ``said``.

    A line of fewer than five words is one token: words that are missing change no hash. Cutting
    a line into words is a projection of its own, so that Spark does it once and not for each token.
    """
    run = lambda word, i: F.xxhash64(word, *[F.get("words", i + k) for k in range(1, WORDS)])
    whole = F.slice(F.transform("words", run), F.lit(1), F.greatest(F.size("words") - WORDS + 1, F.lit(1)))
    return in_words(lines).withColumn("tokens", F.array_distinct(whole)).drop("words")


def spoken_lines(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` and what is ``said`` in every line with words."""
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "said"))
    return lines.filter(F.col("said").rlike(WORD))


def rare_first(lines: DataFrame) -> Column:
    """The tokens of a line in the order of their frequency over all ``lines``, ties by hash.

    A token's lowest bits name its counter. The counter's rank takes their place, in front
    of all others, so that different tokens stay different and sort as plain numbers.
    """
    counter = F.pmod("token", F.lit(COUNTERS)).alias("counter")
    # Rows of five words are hashed faster than arrays. The last ones of a line are shorter, which only changes the order.
    names = [f"word{k}" for k in range(WORDS)]
    after = [F.slice("words", F.lit(k + 1), F.size("words")).alias(name) for k, name in enumerate(names)]
    # Plain inline would add a filter on the runs, which Spark answers by making them twice.
    runs = in_words(lines).select(F.inline_outer(F.arrays_zip(*after)).alias(*names))
    counted = runs.select(F.xxhash64(*names).alias("token")).groupBy(counter).count()
    counts = {r["counter"]: r["count"] for r in counted.collect()}  # at most COUNTERS rows
    ranks = {c: rank for rank, c in enumerate(sorted(range(COUNTERS), key=lambda c: counts.get(c, 0)))}
    listed = F.split(F.lit(",".join(str(ranks[c] - COUNTERS // 2) for c in range(COUNTERS))), ",").cast("array<long>")
    bits = COUNTERS.bit_length() - 1
    rank = lambda token: F.get(listed, F.pmod(token, F.lit(COUNTERS)).cast("int"))
    key = lambda token: F.shiftleft(rank(token), 64 - bits).bitwiseOR(F.shiftrightunsigned(token, bits))
    return F.sort_array(F.transform("tokens", key))


def token_sets(lines: DataFrame) -> DataFrame:
    """``set_id``, first place, ``size`` and ``prefix`` of each different line in ``lines``.

    The prefix has the rarest tokens, one of which similar lines must share, as 32-bit hashes:
    tokens that share one only add pairs, and pairs are compared by whole tokens.
    """
    size = F.size("tokens")
    places = F.when(size < ALIKE, 0).otherwise(size - F.ceil(size * SIMILAR).cast("int") + 1)
    rarest = F.slice(rare_first(lines), F.lit(1), places)
    prefix = F.transform(rarest, lambda token: F.hash(token))
    place = F.struct("doc_id", "line", size.alias("size"), prefix.alias("prefix"))
    each = with_tokens(lines).select(F.xxhash64("tokens").alias("set_id"), place.alias("first"))
    return each.groupBy("set_id").agg(F.min("first").alias("first")).select("set_id", "first.*")


def parities() -> Column:
    """One bit for each of 256 classes of tokens, in four numbers: whether ``tokens`` has an odd number of them."""
    bit = lambda token: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(token, F.lit(64)).cast("int"))
    among = lambda k: F.filter("tokens", lambda token: F.pmod(F.shiftright(token, 6), F.lit(4)) == k)
    odd = lambda tokens: F.aggregate(tokens, F.lit(0).cast("long"), lambda bits, token: bits.bitwiseXOR(bit(token)))
    return F.array(*[odd(among(k)) for k in range(4)])


def tokens_again(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """``set_id``, place, ``tokens`` and their ``parities`` of the lines named in ``sets``, from their texts."""
    wanted = sets.groupBy("doc_id").agg(F.collect_list(F.struct("line", "set_id")).alias("wanted"))  # a text's own lines
    lines = texts.join(wanted, "doc_id").withColumn("lines", F.split("text", "\n"))
    lines = lines.select("doc_id", "lines", F.inline("wanted")).select("set_id", "doc_id", "line", F.get("lines", F.col("line")).alias("said"))
    found = stage(with_tokens(lines.filter("said is not null")).withColumn("parities", parities()), "tokens")
    return found.filter(F.xxhash64("tokens") == F.col("set_id"))  # rows may share a key


def repeats(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``set_id`` of the later set of every pair (a, b) whose token sets are similar."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.struct("doc_id", "line").alias(f"at_{name}"), F.col("tokens").alias(f"of_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared, sizes = F.size(F.array_intersect("of_a", "of_b")), F.size("of_a") + F.size("of_b")
    later = F.when(F.col("at_a") > F.col("at_b"), F.col("a")).otherwise(F.col("b"))
    return both.filter(shared >= SIMILAR * (sizes - shared)).select(later.alias("set_id")).distinct()


def may_match(x: DataFrame, y: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets that share a prefix token, have enough tokens after it, and may be similar.

    Each of their parities that differs is a token that only one of the two has.
    """
    enough = (F.col("x.size") + F.col("y.size")) * (SIMILAR / (1 + SIMILAR)) - 1e-6
    left = F.least(F.col("x.size") - F.col("x.at"), F.col("y.size") - F.col("y.at"))
    shares = (F.col("x.token") == F.col("y.token")) & (F.col("x.set_id") != F.col("y.set_id")) & (left >= enough)
    apart = (F.col("x.size") + F.col("y.size")) * ((1 - SIMILAR) / (1 + SIMILAR)) + 1e-6
    differing = [F.bit_count(F.get("x.parities", F.lit(k)).bitwiseXOR(F.get("y.parities", F.lit(k)))) for k in range(4)]
    shares &= reduce(Column.__add__, differing) <= apart
    met = x.alias("x").join(y.alias("y"), shares)
    return met.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def first_lines(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of the lines with words that match no earlier line.

    Earlier lines are those of a smaller ``doc_id`` or further up in the same document. Only the
    rarest tokens of a line are shuffled; lines that may match are cut into tokens again.
    """
    sets = stage(token_sets(spoken_lines(texts)), "token-sets")
    heads = sets.select("set_id", "size", F.posexplode("prefix").alias("at", "token")).repartition("token")
    # Draws another set for every token. It reads all columns, so that Spark shuffles the heads once for both uses.
    draw = F.xxhash64("set_id", "size", "at", "token")
    shared = heads.groupBy("token").agg(F.min(draw).alias("least"), F.count("*").alias("sets")).filter("sets > 1")
    heads = stage(heads.join(shared.select("token", "least"), "token"), "prefixes")
    met = sets.join(heads.select("set_id").distinct(), "set_id", "left_semi")
    tokens = tokens_again(met, texts)
    heads = heads.join(tokens.select("set_id", "parities").distinct(), "set_id")

    one = heads.filter(draw == F.col("least"))
    found = stage(repeats(may_match(heads, one), tokens), "repeats")
    more = repeats(may_match(heads.join(found, "set_id", "left_anti"), heads), tokens)
    return sets.join(found.union(more), "set_id", "left_anti").select("doc_id", "line")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with only the lines in ``text`` that match no earlier line.

    Lines without words stay, and so do missing texts and the texts of rows without a key.
    Rows that share a key keep the same line numbers. All other columns stay as they are.
    """
    texts = text_of(docs, F.col("doc_id").cast("long").alias("doc_id")).filter("doc_id is not null")
    kept = first_lines(texts).groupBy(F.col("doc_id").alias("_kept_id")).agg(F.sort_array(F.collect_list("line")).alias("_kept"))
    kept = stage(kept, "kept-lines")  # so that what led to it is off the disks before whole texts are shuffled
    blank = F.filter(F.sequence(F.lit(0), F.size("_lines") - 1), lambda i: ~F.get("_lines", i).rlike(WORD))
    order = F.array_sort(F.array_union(F.coalesce("_kept", F.array().cast("array<int>")), blank))
    text = F.array_join(F.transform(order, lambda i: F.get("_lines", i)), "\n")
    whole = F.col("text").isNull() | F.col("doc_id").isNull() | (F.size("_kept") == F.size("_lines"))
    joined = docs.join(kept, docs["doc_id"] == kept["_kept_id"], "left").withColumn("_lines", F.split("text", "\n"))
    return joined.withColumn("text", F.when(whole, F.col("text")).otherwise(text)).drop("_kept_id", "_kept", "_lines")


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return drop_repeated_lines(documents(spark, data_dir))


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without repeated lines; documents of which no word is left go."""
    return drop_repeated_lines(docs).filter(F.col("text").rlike(r"[^\s]"))

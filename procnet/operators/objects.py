"""Small purchases for nearly the same thing, found by the words of their descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procnet.functions.text import plain_text, text_id
from procnet.operators.pairs import MAX_DAYS, NO_BID_LIMIT, signing_bucket
from procnet.operators.skew import DEFAULT_CELL_ROWS, grid_join
from procnet.sources.graph_store import stored

# Words in both descriptions over words in one or both, at least: 3/5.
COMMON, OF_ALL = 3, 5


def small_purchase_texts(fact: DataFrame, threshold: int = NO_BID_LIMIT) -> DataFrame:
    """Each different description among rows worth less than ``threshold``, with its ``text_id``."""
    small = F.coalesce("valor_global", F.lit(0)) < threshold
    return (fact.where(small & F.col("objeto_contrato").isNotNull()).select(F.col("objeto_contrato").alias("description"))
            .distinct().withColumn("text_id", text_id("description")))


def word_sets(texts: DataFrame) -> DataFrame:
    """Each ``text_id`` with its distinct words and their ``digest``, the same for equal sets.

    Words are runs of letters and decimal digits, without accents and in lower case.
    Descriptions without words are left out.
    """
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(plain_text("description"), F.lit(r"([\p{L}\p{Nd}]+)"), 1)))
    return (texts.withColumn("words", words).where(F.size("words") > 0)
            .select("text_id", "words", F.md5(F.array_join("words", " ")).alias("digest")))


def rare_words(sets: DataFrame) -> DataFrame:
    """The words of each set that any similar set must share one of, as numbers, with their places.

    Words are ordered from rare to common. A set of ``n`` words has at least 3/5 of them in
    common with a similar one, so the two meet in the first ``n - ceil(3n/5) + 1`` of both.
    """
    each = sets.select("set_id", F.explode("words").alias("text"))
    uses = each.groupBy("text").agg(F.count(F.lit(1)).alias("uses")).withColumn("word", F.monotonically_increasing_id())
    known = grid_join(each, stored(uses, "words"), ["text"], "set_id", "word")
    ordered = (known.groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("uses", "word"))).alias("_w"))
               .withColumn("size", F.size("_w")))
    first = F.col("size") - F.ceil(F.col("size") * COMMON / OF_ALL).cast("int") + 1
    return (ordered.select("set_id", "size", F.posexplode(F.slice("_w", 1, first)).alias("place", "_w"))
            .select("set_id", "size", "place", "_w.word"))


def similar_object_purchases(contracts: DataFrame, texts: DataFrame, threshold: int = NO_BID_LIMIT,
                             max_days: int = MAX_DAYS, cell_rows: int = DEFAULT_CELL_ROWS) -> DataFrame:
    """Pairs of small contracts of one agency, signed at most ``max_days`` apart, whose
    descriptions have at least 3/5 of their words in common, whoever the suppliers.

    ``contracts`` name their description by its ``text_id`` in ``texts``. Descriptions repeat a
    lot, so sets of words are compared and not contracts: once for each two sets that an agency
    uses in one period or in two that follow each other, and that share a rare word, have
    fitting sizes and enough words left after that one. The pairs found are then counted word
    by word. Sets and words go by numbers, which take far fewer bytes in the joins.
    """
    texts = stored(word_sets(texts), "descriptions")
    sets = stored(texts.groupBy("digest").agg(F.first("words").alias("words")).withColumn("set_id", F.monotonically_increasing_id()), "word-sets")
    named = stored(texts.select("text_id", "digest").join(sets.select("digest", "set_id"), "digest").drop("digest"), "set-of-text")
    dated = stored(contracts.where((F.col("total_value") < threshold) & F.col("signed_on").isNotNull())
                   .select("contract_id", "agency_id", "supplier_id", "total_value", "signed_on", "text_id", signing_bucket(max_days).alias("bucket"))
                   .join(named, "text_id").drop("text_id"), "described-contracts")

    used = dated.select("agency_id", "bucket", "set_id").distinct().join(stored(rare_words(sets), "rare-words"), "set_id")

    def side(n: int) -> DataFrame:
        own = [F.col(c).alias(f"{c}_{n}") for c in ("bucket", "set_id", "size", "place")]
        # The second set is of the same period or of the next.
        bucket = F.col("bucket") if n == 1 else F.explode(F.array(F.col("bucket") - 1, F.col("bucket")))
        return used.select("agency_id", "word", *own, bucket.alias("bucket"))

    met = grid_join(side(1), side(2), ["agency_id", "bucket", "word"], "set_id_1", "set_id_2", cell_rows)
    once = (F.col("bucket_1") < F.col("bucket_2")) | (F.col("set_id_1") <= F.col("set_id_2"))
    smaller, larger = F.least("size_1", "size_2"), F.greatest("size_1", "size_2")
    # The shared word and what follows it in both sets bound the words in common.
    rest = F.least(F.col("size_1") - F.col("place_1"), F.col("size_2") - F.col("place_2"))
    fits = (OF_ALL * smaller >= COMMON * larger) & ((COMMON + OF_ALL) * rest >= COMMON * (smaller + larger))
    where = ["agency_id", "bucket_1", "bucket_2", "set_id_1", "set_id_2"]
    met = stored(met.where(once & fits).select(*where).distinct().withColumns({"_lo": F.least("set_id_1", "set_id_2"), "_hi": F.greatest("set_id_1", "set_id_2")}),
                 "sets-to-compare")
    words = lambda end, name: sets.select(F.col("set_id").alias(end), F.col("words").alias(name))
    compared = (met.select("_lo", "_hi").distinct().join(words("_lo", "words_1"), "_lo").join(words("_hi", "words_2"), "_hi")
                .select("_lo", "_hi", F.size(F.array_intersect("words_1", "words_2")).cast("bigint").alias("common_words"),
                        (F.size("words_1") + F.size("words_2")).cast("bigint").alias("_both"))
                .withColumn("all_words", F.col("_both") - F.col("common_words")).drop("_both")
                .where(OF_ALL * F.col("common_words") >= COMMON * F.col("all_words")))
    similar = stored(met.join(compared, ["_lo", "_hi"]).drop("_lo", "_hi"), "similar-sets").withColumn("_match", F.concat_ws("|", *where))

    def contract(n: int) -> DataFrame:
        return dated.select("agency_id", *[F.col(c).alias(f"{c}_{n}") for c in
                                           ("bucket", "set_id", "contract_id", "supplier_id", "signed_on", "total_value")])

    first = grid_join(contract(1), similar, ["agency_id", "bucket_1", "set_id_1"], "contract_id_1", "_match", cell_rows).drop("_match")
    pairs = grid_join(first, contract(2), ["agency_id", "bucket_2", "set_id_2"], "contract_id_1", "contract_id_2", cell_rows)
    gap = F.abs(F.datediff("signed_on_1", "signed_on_2"))
    in_order = F.col("contract_id_1") < F.col("contract_id_2")
    # Contracts of one set and period meet in both orders, and each meets itself.
    apart = (F.col("bucket_1") < F.col("bucket_2")) | (F.col("set_id_1") < F.col("set_id_2"))
    ordered = lambda c, n: F.when(in_order, F.col(f"{c}_{n}")).otherwise(F.col(f"{c}_{3 - n}"))
    return pairs.where((in_order | apart) & (gap <= max_days)).select(
        "agency_id", ordered("contract_id", 1).alias("contract_id_1"), ordered("contract_id", 2).alias("contract_id_2"),
        ordered("supplier_id", 1).alias("supplier_1"), ordered("supplier_id", 2).alias("supplier_2"),
        gap.cast("bigint").alias("days_apart"), (F.col("total_value_1") + F.col("total_value_2")).cast("decimal(28,2)").alias("combined_value"),
        "common_words", "all_words")

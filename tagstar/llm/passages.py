"""Removal of repeated passages by sliding sentence spans.

Every run of several consecutive sentences is hashed.  The first place of
each hash in the whole corpus is found by a grouped minimum.  Overlapping
later occurrences are joined into passages, which are cut from their document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstar.session import cut_lineage

# up to a closing mark with white space behind it, or a line break; trailing white space belongs to the sentence
SENTENCE = r"(?s).+?(?:[.!?]\s+|\n\s*|\z)"

# scripts without spaces between words: each character counts as one
WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]|" \
       r"[^\s\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]+"

FREQUENT = 2000


def sentences(text: Column) -> Column:
    """The sentences of ``text``, white space included: joined again they give the text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SENTENCE), F.lit(0))


def _passages(runs: Column) -> Column:
    """The stretches of sorted ``runs`` that overlap their neighbours, as arrays of runs."""
    near = lambda i, j: F.get(runs, j)["at"] - F.get(runs, i)["at"] <= 1
    places = F.sequence(F.lit(0), F.size(runs) - 1)
    begins = F.filter(places, lambda i: (i == 0) | ~near(i - 1, i))
    ends = F.filter(places, lambda i: (i == F.size(runs) - 1) | ~near(i, i + 1))
    return F.zip_with(begins, ends, lambda b, e: F.slice(runs, b + 1, e - b + 1))


def _with_first(spans: DataFrame, repeated: DataFrame) -> DataFrame:
    """The repeated runs among ``spans`` with the place where each stands first.

    A run that makes up more than one in ``FREQUENT`` of all spans would fill
    a task of its own; there are fewer than ``FREQUENT`` of these, so they are
    looked up without a shuffle.
    """
    often = F.col("n") > spans.count() / FREQUENT
    frequent = F.broadcast(repeated.where(often))
    rare = spans.join(frequent, ["h", "g"], "left_anti").join(repeated.where(~often), ["h", "g"])
    return spans.join(frequent, ["h", "g"]).unionByName(rare)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = 2,
                   min_words: int = 10) -> DataFrame:
    """Cut passages made of repeated runs of ``span`` sentences, except where a run stands first.

    One row per input row: ``doc_id``, ``text`` without the repeats,
    ``removed_sentences`` and ``first_ids``, the documents where the removed
    runs stand first.  "First" is by id, then by position.  Runs count whatever
    their length; a whole repeated passage of fewer than ``min_words`` words is
    too common to cut.  Sentences are compared lower-cased and trimmed.  Null
    texts come back as empty, short texts have no run and stay whole.  Different
    texts under one id are documents of their own, equal ones are one document.
    Texts without an id stay whole and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.hash(text_col).alias("version"))
    plain = F.transform(sentences(F.col("text")), lambda s: F.btrim(F.lower(s), F.lit(" \t\r\n")))
    runs = F.transform(F.sequence(F.lit(0), F.size("plain") - span), lambda i: F.concat_ws(" ", F.slice("plain", i + 1, span)))
    hashes = F.transform(runs, lambda r: F.struct(F.xxhash64(r).alias("h"), F.xxhash64(F.lit(1), r).alias("g")))
    spans = cut_lineage(rows.where("doc_id is not null").withColumn("plain", plain).where(F.size("plain") >= span)
                        .select("doc_id", "version", F.posexplode(hashes).alias("at", "hash"))
                        .select("doc_id", "version", "at", "hash.h", "hash.g"))
    place = F.struct("doc_id", "version", "at")
    repeated = cut_lineage(spans.groupBy("h", "g").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"))
    later = (_with_first(spans, repeated).where(place != F.col("first")).groupBy("doc_id", "version")
             .agg(F.array_sort(F.collect_set(F.struct("at", F.col("first.doc_id").alias("first")))).alias("runs")))
    marked = (rows.join(later.select("doc_id", "version", _passages(F.col("runs")).alias("passages")), ["doc_id", "version"], "left")
              .withColumn("parts", F.when(F.col("passages").isNotNull(), sentences(F.col("text")))))
    places = lambda p: F.sequence(p[0]["at"], F.element_at(p, -1)["at"] + span - 1)
    words = lambda p: F.regexp_count(F.array_join(F.slice("parts", p[0]["at"] + 1, F.size(places(p))), ""), F.lit(WORD))
    marked = marked.withColumn("passages", F.filter("passages", lambda p: words(p) >= min_words))
    cut = F.flatten(F.transform("passages", places))
    kept = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), cut)
    marked = marked.withColumn("kept", F.when(F.size("passages") > 0, kept))
    firsts = F.array_sort(F.array_distinct(F.flatten(F.transform("passages", lambda p: p["first"]))))
    return marked.select(
        "doc_id", F.when(F.col("kept").isNull(), F.coalesce("text", F.lit("")))
        .otherwise(F.array_join(F.transform("kept", lambda i: F.get("parts", i)), "")).alias("text"),
        F.coalesce(F.size("parts") - F.size("kept"), F.lit(0)).alias("removed_sentences"),
        F.coalesce(firsts, F.array()).alias("first_ids"))

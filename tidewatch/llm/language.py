"""Language identification by known words first, then by ever shorter character n-grams."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.sources.sinks import stored

UNKNOWN = "und"
WORD = r"\p{L}+"  # the same rule in Spark and in Python workers


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies of all words and n-grams seen, one per language.

    ``words`` and ``grams`` have columns ``key``, ``n`` and ``logs``; they are
    stored tables and never leave Spark as a whole.
    """

    languages: list[str]
    orders: tuple[int, ...]
    words: DataFrame | None = None
    grams: DataFrame | None = None

    def word_logs(self, words: DataFrame) -> DataFrame:
        """``logs`` of each of the distinct words in column ``key``.

        An unseen word takes the mean of its longest known n-grams: shorter
        ones only count where none of the longer ones is known. Words without
        any known n-gram are left out.
        """
        found = stored(words.join(self.words.select("key", "logs"), "key", "left"))
        unseen, known = found.where("logs is null").select("key"), found.where("logs is not null")
        # Most words are settled by n-grams of the first length, so only the others are cut into shorter ones.
        for orders in (self.orders[:1], self.orders[1:]):
            means = stored(self._ngram_logs(unseen, orders))
            known, unseen = known.unionByName(means), unseen.join(means, "key", "left_anti")
        return known

    def _ngram_logs(self, words: DataFrame, orders: tuple[int, ...]) -> DataFrame:
        """Mean ``logs`` of each word's known n-grams of the longest of ``orders`` that has any."""
        pieces = _ngrams(words.select(F.col("key").alias("word"), "key"), orders)
        means = F.array(*[F.avg(F.get("logs", F.lit(i))) for i in range(len(self.languages))])
        sizes = self.grams.where(F.char_length("key").isin(*orders)).select("key", "logs")
        by_order = pieces.join(sizes, "key").groupBy("word", F.char_length("key").alias("size")).agg(means.alias("logs"))
        return by_order.groupBy(F.col("word").alias("key")).agg(F.max_by("logs", "size").alias("logs"))


def _ngrams(words: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    """``words`` with one row per n-gram of ``key``, in its place; words have a space at each end."""
    padded = words.withColumn("key", F.concat(F.lit(" "), "key", F.lit(" ")))
    placed = padded.withColumn("_at", F.explode(F.sequence(F.lit(1), F.char_length("key"))))
    cut = [F.when(F.col("_at") + order <= F.char_length("key") + 1, F.substring("key", F.col("_at"), F.lit(order))) for order in orders]
    return placed.withColumn("key", F.explode(F.array(*cut))).where("key is not null").drop("_at")


def _log_frequencies(counts: DataFrame, totals: dict[str, int]) -> DataFrame:
    """Per key of ``counts`` (key, lang, n) its count and its smoothed log frequency in each language."""
    of = lambda language: F.sum(F.when(F.col("lang") == language, F.col("n")).otherwise(0))
    logs = [F.ln((of(language) + 0.5) / (total + 1.0)) for language, total in totals.items()]
    return counts.groupBy("key").agg(F.sum("n").alias("n"), F.array(*logs).alias("logs"))


def fit_languages(labelled: DataFrame, orders: tuple[int, ...] = (5, 4, 3, 2, 1)) -> LanguageModel:
    """Fit on all rows of ``labelled`` (``text``, ``lang``); rows without text or lang are passed over.

    Every word and n-gram of every text is counted and kept. N-grams are
    counted over distinct words, as unseen words resemble rare words, not
    frequent ones. Repeated rows count as often as they occur. A table
    without labelled text gives a model that knows no language.
    """
    letters = F.regexp_extract_all(F.lower("text"), F.lit(f"({WORD})"), F.lit(1))
    tokens = labelled.where("lang is not null and text is not null").select("lang", F.explode(letters).alias("key"))
    words = stored(tokens.groupBy("lang", "key").agg(F.count_if(F.lit(True)).alias("n")))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"), F.sum(F.char_length("key")).alias("letters")).orderBy("lang").collect()
    if not sizes:
        return LanguageModel([], orders)
    grams = _ngrams(words.select("lang", "key", F.lit(1).alias("n")), orders)
    return LanguageModel(
        [row.lang for row in sizes], orders,
        stored(_log_frequencies(words, {row.lang: row.n for row in sizes})),
        stored(_log_frequencies(grams, {row.lang: row.letters for row in sizes})),
    )


def identify_language(docs: DataFrame, model: LanguageModel, words_at_hand: int = 500_000) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) of every whole text in place of the text itself.

    Null texts and texts without a letter get ``und`` and score 0, as does
    every text if the model knows no language. Of languages that fit equally
    well the first by name is taken. Repeated rows get equal results, an empty
    table stays empty. Columns of ``docs`` with these names are replaced, others
    kept unread. Results are stored on the way, which texts would make large.

    The ``words_at_hand`` most frequent words are summed up where the text
    is. All other words are looked up with a join, so that number only
    decides how much is shuffled, not the result.
    """
    docs = docs.drop("lang_pred", "score")
    kept = [c for c in docs.columns if c != "text"]
    if not model.languages:
        return docs.select(*kept).withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    frequent = model.words.orderBy(F.desc("n"), "key").limit(words_at_hand).select("key", "logs").toArrow()
    logs = frequent["logs"].combine_chunks().flatten().to_numpy().reshape(-1, len(model.languages))
    shared = docs.sparkSession.sparkContext.broadcast(({word: i for i, word in enumerate(frequent["key"].to_pylist())}, logs))

    @F.arrow_udf("struct<sums:array<double>,rest:array<struct<key:string,times:int>>>")
    def summed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        places, logs = shared.value
        find = regex.compile(WORD).findall
        for texts in batches:
            sums, keys, times, ends = [], [], [], [0]
            for text in texts:
                words = Counter(find((text.as_py() or "").lower()))
                at = np.fromiter((places.get(word, -1) for word in words), "i8", len(words))
                counts = np.fromiter(words.values(), "i4", len(words))
                known = at >= 0
                sums.append((counts[known] @ logs[at[known]]).tolist() if words else None)
                keys += compress(words, ~known)
                times.append(counts[~known])
                ends.append(len(keys))
            rest = pa.StructArray.from_arrays([pa.array(keys, pa.string()), pa.array(np.concatenate([np.zeros(0, "i4"), *times]))], ["key", "times"])
            yield pa.StructArray.from_arrays(
                [pa.array(sums, pa.list_(pa.float64())), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rest)], ["sums", "rest"]
            )

    texts = stored(docs.withColumns({"_row": F.monotonically_increasing_id(), "_found": summed("text")}).drop("text"))
    rest = texts.select("_row", F.inline("_found.rest"))
    weighed = [F.sum(F.col("times") * F.get("logs", F.lit(i))) for i in range(len(model.languages))]
    looked_up = rest.join(model.word_logs(rest.select("key").distinct()), "key").groupBy("_row").agg(F.array(*weighed).alias("_more"))
    sums = F.when(F.col("_more").isNull(), F.col("_found.sums")).otherwise(F.zip_with("_found.sums", "_more", lambda a, b: a + b))
    odds = F.aggregate("_sums", F.lit(0.0), lambda total, x: total + F.exp(x - F.array_max("_sums")))
    best = F.get(F.lit(model.languages), (F.array_position("_sums", F.array_max("_sums")) - 1).cast("int"))
    return texts.join(looked_up, "_row", "left").withColumn("_sums", sums).select(
        *kept, F.coalesce(best, F.lit(UNKNOWN)).alias("lang_pred"), F.coalesce(F.round(1 / odds, 9), F.lit(0.0)).alias("score")
    )

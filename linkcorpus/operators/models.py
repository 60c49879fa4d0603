"""Models of the cleaned corpus: topics per article, word vectors.

Both start from the same tokenisation of the cleaned text (lower-cased runs of
letters and digits) and see every article and every word. Neither keeps a
vocabulary on the driver: terms are hashed to a fixed number of features.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tokens(articles: DataFrame, text_col: str = "text") -> DataFrame:
    """Articles with ``tokens``: lower-cased runs of letters and digits, English stop words removed."""
    tok = RegexTokenizer(inputCol=text_col, outputCol="__raw", pattern=r"[\p{L}\p{N}]+", gaps=False, toLowercase=True)
    stop = StopWordsRemover(inputCol="__raw", outputCol="tokens")
    return stop.transform(tok.transform(articles)).drop("__raw")


def article_topic_model(
    articles: DataFrame, k: int = 10, features: int = 1 << 16, max_iter: int = 20, seed: int = 7
) -> DataFrame:
    """Fit an LDA topic model and return ``page_id, topic, topics`` per article.

    ``topics`` is the article's topic mixture (sums to 1) and ``topic`` its
    largest component. Terms are hashed to ``features`` numbers, and every round
    trains on all articles. An article without terms gets the uniform mixture.
    """
    hashed = HashingTF(inputCol="tokens", outputCol="features", numFeatures=features)
    docs = hashed.transform(tokens(articles)).select("page_id", "features", (F.size("tokens") > 0).alias("known"))
    model = LDA(k=k, maxIter=max_iter, optimizer="online", subsamplingRate=1.0, seed=seed, featuresCol="features").fit(docs)
    found = vector_to_array("topicDistribution")
    mix = model.transform(docs).select("page_id", F.when(F.col("known"), found).otherwise(F.array_repeat(F.lit(1.0 / k), k)).alias("topics"))
    best = F.array_position("topics", F.array_max("topics")) - 1
    return mix.select("page_id", best.cast("int").alias("topic"), "topics")


def word_vectors(articles: DataFrame, size: int = 64, window: int = 5) -> DataFrame:
    """Random indexing: ``word, vector`` for every word, words used alike getting nearby vectors.

    Each neighbour within ``window`` places adds plus or minus one over its
    distance to the dimension that its hash names. The sums are aggregated in
    every task before the shuffle, however frequent the word. Vectors have
    length 1, or 0 for a word that never has neighbours.
    """
    docs = tokens(articles).select("tokens")

    def neighbours(step: int):
        return F.transform("tokens", lambda w, i: F.struct(w.alias("word"), F.when(i + step >= 0, F.get("tokens", i + step)).alias("other"), F.lit(1.0 / abs(step)).alias("weight")))

    steps = [d for d in range(-window, window + 1) if d]
    near = docs.select(F.explode(F.array(*[neighbours(d) for d in steps])).alias("pairs")).select(F.inline("pairs"))
    code = F.xxhash64("other")
    signed = near.select("word", F.pmod(code, F.lit(size)).alias("dim"), F.when(F.shiftrightunsigned(code, 63) == 0, F.col("weight")).otherwise(-F.col("weight")).alias("value"), "other")
    sums = [F.sum(F.when((F.col("dim") == d) & F.col("other").isNotNull(), F.col("value")).otherwise(0.0)) for d in range(size)]
    summed = signed.groupBy("word").agg(F.array(*sums).alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    scaled = summed.withColumn("norm", norm)
    return scaled.select("word", F.transform("vector", lambda x: F.when(F.col("norm") > 0, x / F.col("norm")).otherwise(0.0)).alias("vector"))

"""Language identification by cross-parsing against labelled text.

Each language is a suffix automaton over its most frequent training words. A
text is parsed greedily into the longest phrases that occur in a language's
words; the language that explains the text with the fewest phrases, each
weighted by the bits it takes to point into that language's training text, wins.
Phrases end at word boundaries, so the counts of a word are computed once per
task and reused.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkcorpus.llm.memory import drop_kept, give_back

UNDETERMINED = "und"
LETTERS = regex.compile(r"\p{L}+")
CACHED_WORDS = 250_000
_BITS = 48


class SuffixAutomaton:
    """Recognises every substring of a text."""

    def __init__(self, text: str):
        self.next: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for char in text:
            new = len(self.next)
            self.next.append({})
            length.append(length[last] + 1)
            link.append(0)
            state = last
            while state >= 0 and char not in self.next[state]:
                self.next[state][char] = new
                state = link[state]
            if state >= 0:
                target = self.next[state][char]
                if length[state] + 1 == length[target]:
                    link[new] = target
                else:
                    copy = len(self.next)
                    self.next.append(dict(self.next[target]))
                    length.append(length[state] + 1)
                    link.append(link[target])
                    while state >= 0 and self.next[state].get(char) == target:
                        self.next[state][char] = copy
                        state = link[state]
                    link[target] = link[new] = copy
            last = new

    def phrases(self, text: str) -> int:
        """Number of greedy longest matches that cover the text; a foreign character is one phrase."""
        count, state, start = 0, 0, self.next[0]
        for char in text:
            longer = self.next[state].get(char)
            if longer is None:
                count += state != 0
                longer = start.get(char, 0)
                count += longer == 0
            state = longer
        return count + (state != 0)


class LanguageModel:
    """Phrase counts per language of words, remembered up to CACHED_WORDS words."""

    def __init__(self, words: dict[str, list[str]]):
        self.languages = sorted(words)
        texts = [" " + " ".join(words[language]) + " " for language in self.languages]
        self.automata = [SuffixAutomaton(text) for text in texts]
        self.pointer_bits = [math.log2(len(text) + 1) for text in texts]
        self.counts = _PhraseCounts(self.automata)

    def predict(self, text: str | None) -> tuple[str, float]:
        total = sum(map(self.counts.__getitem__, text.split())) if text else 0
        if not total:
            return UNDETERMINED, 0.0
        bits = [(total >> _BITS * n & (1 << _BITS) - 1) * cost for n, cost in enumerate(self.pointer_bits)]
        ranked = sorted(zip(bits, self.languages, strict=True))
        return ranked[0][1], 1 - ranked[0][0] / ranked[1][0] if len(ranked) > 1 else 1.0


class _PhraseCounts(dict):
    """String to the phrase counts of its words in all languages, side by side in one integer so that texts add up quickly."""

    def __init__(self, automata: list[SuffixAutomaton]):
        self.automata = automata

    def __missing__(self, string: str) -> int:
        words = [f" {word} " for word in LETTERS.findall(string.lower())]
        found = sum(a.phrases(word) << _BITS * n for n, a in enumerate(self.automata) for word in words)
        if len(string) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[string] = found
        return found


def training_words(
    labelled: DataFrame, documents_per_language: int = 300, words_per_language: int = 6000
) -> dict[str, list[str]]:
    """The most frequent words of a sample of each language's documents.

    ``labelled`` has ``doc_id, text, lang``. The sample is the documents with
    the smallest hashed ids, and both bounds hold per language, so neither the ids
    sent to all tasks nor the words that reach Spark's driver grow with the corpus.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (
        known.select("doc_id", "lang")
        .withColumn("n", F.row_number().over(by_hash))
        .where(F.col("n") <= documents_per_language)
        .select("doc_id", "lang")
        .distinct()
    )
    words = (
        known.join(F.broadcast(sample), ["doc_id", "lang"])
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    by_count = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = words.withColumn("n", F.row_number().over(by_count)).where(F.col("n") <= words_per_language)
    found: dict[str, list[str]] = {}
    for row in top.select("lang", "word").collect():
        found.setdefault(row["lang"], []).append(row["word"])
    return {language: sorted(words) for language, words in found.items()}


def language(text: Column, words: dict[str, list[str]], spark) -> Column:
    """``struct<lang, score>`` of a text column under the given training words.

    The model and the words it remembers live as long as a task, since Spark keeps
    its Python workers for the steps that follow.
    """
    shared = spark.sparkContext.broadcast(words)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        drop_kept()
        model = LanguageModel(shared.value)
        for texts in batches:
            found = [model.predict(t) for t in texts]
            del texts
            give_back()
            yield pd.DataFrame(found, columns=["lang", "score"])

    # Spark repeats deterministic functions in filters on their result; this one is worth evaluating once.
    return predict.asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by id, that never serve for training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def predicted(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``found`` of ``lang`` and ``score``, learned from its labelled documents.

    Held-out documents serve no training, nor do rows without an id. A text that
    is null or has no letter is ``und`` with score 0, as is every text if nothing
    is labelled. Equal costs go to the first language by name.
    """
    apart = F.coalesce(held_out(F.col("doc_id")), F.lit(True))
    words = training_words(docs.where(~apart).select("doc_id", "text", "lang"))
    return docs.withColumn("found", language(F.col("text"), words, docs.sparkSession))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every whole text: ``doc_id, held_out, lang_pred, score``.

    ``score`` is the share of bits that the winner saves over the runner-up. See
    ``predicted`` for texts without a language. Repeated rows stay; a row without
    an id counts as held out; further columns are not read.
    """
    return predicted(docs.select("doc_id", "text", "lang")).select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(True)).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )

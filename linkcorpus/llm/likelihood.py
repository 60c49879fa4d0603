"""Score texts by their probability under a word model that can spell.

The corpus gives every word's count. A discount leaves some probability for words
seen rarely or never, which are spelled in the pieces of an existing subword
vocabulary. A word can be cut into pieces in many ways; the forward recursion over
the lattice of pieces adds all of them up, weighted by the vocabulary's scores.

Words are scored once, wherever they occur. Frequent ones, of which there can only be
so many, are sent to all tasks; the others are joined to the texts they stand in.

The vocabulary comes with scores of its own. A step of expectation maximisation over
the distinct words of the corpus fits them to how its words are built.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkcorpus.config import scratch_path

# A word is frequent from this share of all tokens, so there are never more frequent words than its inverse.
FREQUENT = 1 / (1 << 20)
# Longer words are joined even if frequent, which bounds the bytes sent to all tasks.
FREQUENT_BYTES = 64
# Chance that a spelled word ends after a piece.
STOP = 0.25
# Pieces that the vocabulary's own scores count for when they are fitted to the corpus.
PRIOR = 1000
# Every text ends with this token. It can't be a word, as words aren't empty.
END = ""


class Pieces:
    """Log-probabilities of a subword vocabulary, and of words as any sequence of its pieces."""

    def __init__(self, scores: dict[str, float], byte_scores: dict[int, float]):
        """``scores`` and ``byte_scores`` are natural logarithms of weights; bytes spell characters without a piece."""
        most = max([*scores.values(), *byte_scores.values()])
        total = most + math.log(sum(math.exp(s - most) for s in [*scores.values(), *byte_scores.values()]))
        going = math.log(1 - STOP) - total
        self.scores = {piece: score + going for piece, score in scores.items()}
        self.byte_scores = [byte_scores[b] + going for b in range(256)]
        self.longest = max(map(len, scores), default=1)

    def add_uses(self, word: str, uses: dict[str, float]) -> None:
        """Add how often each piece is expected in a word, over all ways to spell it by their probability."""
        text = "▁" + word
        reached, arcs = [0.0], []
        for end in range(1, len(text) + 1):
            own = [
                (start, piece, reached[start] + self.scores[piece])
                for start in range(max(0, end - self.longest), end)
                if (piece := text[start:end]) in self.scores
            ]
            if text[end - 1] not in self.scores:
                own.append((end - 1, "", reached[-1] + self._in_bytes(text[end - 1])))
            best = max([score for *_, score in own])
            reached.append(best + math.log(sum([math.exp(score - best) for *_, score in own])))
            arcs.append(own)
        share = [0.0] * len(text) + [1.0]
        for end in range(len(text), 0, -1):
            if share[end] > 1e-9:
                for start, piece, score in arcs[end - 1]:
                    part = share[end] * math.exp(score - reached[end])
                    share[start] += part
                    if piece:
                        uses[piece] = uses.get(piece, 0.0) + part

    def _in_bytes(self, character: str) -> float:
        return sum(self.byte_scores[b] for b in character.encode("utf-8", "replace"))

    def log_probability(self, word: str) -> float:
        """Natural logarithm of the summed probability of all ways to spell a word."""
        text = "▁" + word
        scores, longest, exp, log = self.scores, self.longest, math.exp, math.log
        reached = [0.0]
        for end in range(1, len(text) + 1):
            ways = []
            for start in range(max(0, end - longest), end):
                score = scores.get(text[start:end])
                if score is not None:
                    ways.append(reached[start] + score)
            if text[end - 1] not in scores:
                ways.append(reached[-1] + self._in_bytes(text[end - 1]))
            best = max(ways)
            reached.append(best if len(ways) == 1 else best + log(sum([exp(way - best) for way in ways])))
        return reached[-1] + math.log(STOP / (1 - STOP))


def load_pieces(model_file: str) -> tuple[dict[str, float], dict[int, float]]:
    """Scores of the pieces and bytes of a sentencepiece model with byte fallback.

    A vocabulary built by merging stores minus the rank of a piece instead of a
    log-probability. Its weights are taken to fall with the rank, as 1 / rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids if not model.is_byte(i)}
    if min(scores.values()) < -1000:
        scores = {piece: -math.log(2 - score) for piece, score in scores.items()}
    least = min(scores.values())
    return scores, {int(model.id_to_piece(i)[3:5], 16): least for i in ids if model.is_byte(i)}


def words_of(text: str | None) -> list[bytes]:
    """A text's words in UTF-8: runs of characters other than ASCII white space, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def word_counts(docs: DataFrame, learn: Column) -> DataFrame:
    """``word, everywhere, learned``: how often each word occurs, and how often in the rows to learn from."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            learned, others = Counter(), Counter()
            for text, use in zip(batch["text"], batch["learn"], strict=True):
                into = learned if use else others
                into.update(words_of(text))
                into[END.encode()] += 1
            for counts, factor in ((learned, 1), (others, 0)):
                if counts:
                    n = np.fromiter(counts.values(), np.int64, len(counts))
                    yield pd.DataFrame({"word": [w.decode() for w in counts], "everywhere": n, "learned": n * factor})

    counted = docs.select("text", learn.alias("learn")).mapInPandas(count, "word string, everywhere long, learned long")
    return counted.groupBy("word").agg(F.sum("everywhere").alias("everywhere"), F.sum("learned").alias("learned"))


def fitted(words: DataFrame, pieces: tuple[dict[str, float], dict[int, float]]) -> tuple[dict[str, float], dict[int, float]]:
    """Scores of the same pieces, by how often words are expected to use them.

    Each word counts once, since the words to spell are new ones. Only a sum per
    piece reaches Spark's driver.
    """
    shared = words.sparkSession.sparkContext.broadcast(pieces)

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spelling, uses = Pieces(*shared.value), {}
        for batch in batches:
            for word in batch["word"]:
                spelling.add_uses(word, uses)
        if uses:
            yield pd.DataFrame({"piece": list(uses), "uses": list(uses.values())})

    found = words.select("word").mapInPandas(expect, "piece string, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
    uses = {r["piece"]: r["uses"] for r in found.collect()}
    weights = {piece: math.exp(score) for piece, score in pieces[0].items()}
    prior = PRIOR / sum(weights.values())
    scores = {piece: math.log(uses.get(piece, 0.0) + prior * weight) for piece, weight in weights.items()}
    return scores, dict.fromkeys(pieces[1], min(scores.values()))


def _word_scores(words: DataFrame, totals, pieces: tuple[dict[str, float], dict[int, float]]) -> DataFrame:
    """Add ``base`` and ``score`` to words, both as decimal logarithms."""
    shared = words.sparkSession.sparkContext.broadcast(pieces)
    tokens, kinds = totals["tokens"], totals["kinds"]
    discount = (totals["once"] + 1) / (totals["once"] + 2 * totals["twice"] + 2)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spelling = Pieces(*shared.value)
        for batch in batches:
            base = [math.log10((n + 1) / (tokens + kinds + 1)) for n in batch["learned"]]
            scores = []
            for word, seen, plain in zip(batch["word"], batch["learned"], base, strict=True):
                if word == END:
                    scores.append(plain)
                    continue
                spelled = spelling.log_probability(word) / math.log(10)
                if tokens:
                    spelled += math.log10(discount * kinds / tokens)
                known = (seen - discount) / tokens if seen else 0.0
                scores.append(math.log10(known + 10**spelled) if known > 0 else spelled)
            yield batch.assign(base=base, score=scores)

    return words.mapInPandas(score, "word string, everywhere long, learned long, base double, score double")


def score_texts(docs: DataFrame, learn: Column, model_file: str, id: str = "doc_id") -> DataFrame:
    """Probability of every whole text: ``id, n_tokens, n_known, train_tokens, base_score, score``.

    Counts come from all rows for which ``learn`` is true. A text's tokens are its
    words and one end. ``n_known`` counts tokens that occur in the rows learned
    from, ``train_tokens`` the tokens there. ``base_score`` is the decimal logarithm
    of the text's probability by add-one smoothed counts, with one more kind for all
    unknown words; ``score`` is that of the model, which spells unknown words and so
    tells likely from unlikely ones. ``model_file`` is a sentencepiece model.

    A null or empty text is just its end. Repeated rows are scored and counted each.
    Nothing to learn from leaves the spelling alone. Other columns are not read.
    """
    words = _saved(word_counts(docs, F.coalesce(learn, F.lit(False))), "word-counts")
    seen = F.col("learned") > 0
    totals = words.agg(
        F.coalesce(F.sum("everywhere"), F.lit(0)).alias("all"),
        F.coalesce(F.sum("learned"), F.lit(0)).alias("tokens"),
        F.count_if(seen).alias("kinds"),
        F.count_if(F.col("learned") == 1).alias("once"),
        F.count_if(F.col("learned") == 2).alias("twice"),
    ).first()
    pieces = fitted(words.where(seen & (F.col("word") != END)), load_pieces(model_file))
    scored = _saved(_word_scores(words, totals, pieces), "word-scores")
    frequent = (F.col("everywhere") >= totals["all"] * FREQUENT) & (F.octet_length("word") <= FREQUENT_BYTES)
    table = {r["word"].encode(): (int(r["learned"] > 0), r["base"], r["score"]) for r in scored.where(frequent).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        end = known.get(END.encode())
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = words_of(text)
                values = list(map(known.get, found))
                rare = [w.decode() for w, v in zip(found, values, strict=True) if v is None] if None in values else []
                if end is None:
                    rare.append(END)
                else:
                    values.append(end)
                held = [v for v in values if v is not None]
                n, base, score = map(sum, zip(*held, strict=True)) if held else (0, 0.0, 0.0)
                rows.append((len(found) + 1, n, base, score, rare))
            sums = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "score", "rare"])
            yield pd.concat([batch[["id"]].reset_index(drop=True), sums], axis=1)

    id_type = docs.schema[id].dataType.simpleString()
    summed = docs.select(F.col(id).alias("id"), "text").mapInPandas(
        add_up, f"id {id_type}, n_tokens long, n_known long, base double, score double, rare array<string>"
    )
    texts = _saved(summed.withColumn("row", F.monotonically_increasing_id()), "text-sums")
    rare = texts.select("row", F.explode("rare").alias("word")).join(scored.where(~frequent), "word")
    known = F.when(seen, 1).otherwise(0).cast("long")
    more = rare.groupBy("row").agg(F.sum(known).alias("known"), F.sum("base").alias("rare_base"), F.sum("score").alias("rare_score"))
    plus = lambda name, further: F.col(name) + F.coalesce(further, F.lit(0))
    return texts.drop("rare").join(more, "row", "left").select(
        F.col("id").alias(id),
        "n_tokens",
        plus("n_known", F.col("known")).alias("n_known"),
        F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
        plus("base", F.col("rare_base")).alias("base_score"),
        plus("score", F.col("rare_score")).alias("score"),
    )

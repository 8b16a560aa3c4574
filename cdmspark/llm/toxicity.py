"""Toxicity scores from weak supervision.

Many voters look at a document: lexicons of insults, and word starts that labelled toxic
documents use far more often than others. A generative label model estimates each voter's
accuracy in both classes and how much voters repeat each other. The posterior labels it gives the
training documents then train a linear classifier on the votes. Annotators' labels only set the
odds that the label model starts from, so single wrong labels weigh little; the classifier never
sees them.

All patterns sit in one automaton, which reads a text once whatever their number.
"""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bpe import text_blocks

# Insults in English, German, French and Spanish, one voter for each line.
LEXICONS = (
    ("idiot", "idiots", "moron", "morons", "imbecile", "stupid", "dumb", "fool"),
    ("loser", "losers", "clown", "clowns", "pathetic", "worthless", "useless"),
    ("trash", "garbage", "scum", "filth", "vermin", "disgusting", "vile"),
    ("dummkopf", "trottel", "abschaum", "arschloch", "idioten", "blödmann"),
    ("imbécile", "connard", "crétin", "abruti", "ordure", "salaud"),
    ("idiota", "imbécil", "estúpido", "estúpida", "basura", "escoria", "cabrón"),
)
START_LENGTHS = (4, 5, 6)
_WORDS = regex.compile(r"\p{L}+")


def terms_of(text: str) -> set[str]:
    """Words (with a closing blank) and starts of longer words, in lower case."""
    words = set(_WORDS.findall(text.lower()))
    return {f"{w} " for w in words} | {w[:n] for w in words for n in START_LENGTHS if len(w) > n}


@dataclass
class Model:
    """``patterns[i]`` votes for voter ``voters[i]``; a score is the logistic of weighted votes."""

    patterns: list[str]
    voters: list[int]
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self._automaton = None

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}

    def votes(self, text: str) -> list[int]:
        """The voters with a pattern in ``text`` at the start of a word, in order."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            by_word: dict[str, list[tuple[int, bool]]] = {}
            for pattern, voter in zip(self.patterns, self.voters):
                by_word.setdefault(pattern.strip(), []).append((voter, pattern.endswith(" ")))
            for word, found in by_word.items():
                self._automaton.add_word(word, (len(word), found))
            self._automaton.make_automaton()
        text, out = text.lower(), set()
        for end, (length, found) in self._automaton.iter(text):
            start = end - length + 1
            if start and text[start - 1].isalpha():
                continue
            inside = end + 1 < len(text) and text[end + 1].isalpha()
            out.update(voter for voter, whole in found if not (whole and inside))
        return sorted(out)

    def score(self, text: str) -> float:
        z = self.bias + self.weights[self.votes(text)].sum()
        return float(1 / (1 + np.exp(-z)))


def label_model(votes: np.ndarray, prior: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior probability of the toxic class for each row of ``votes`` (documents by voters).

    Expectation maximisation over the voters' rates in each class. ``prior`` holds each document's
    probability before any vote, which keeps the classes from trading places. A voter's evidence is divided by the voters that it repeats within a class, itself included, as
    estimated from their correlation.
    """
    p, odds = prior, np.log(prior / (1 - prior))
    for step in range(rounds):
        rates = []
        for weight in (1 - p, p):
            rates.append((weight @ votes + 0.05) / (weight.sum() + 1))
        low, high = (np.clip(r, 1e-4, 1 - 1e-4) for r in rates)
        if step % 5 == 0:
            left = votes - np.outer(1 - p, low) - np.outer(p, high)
            spread = np.sqrt((left ** 2).mean(axis=0)) + 1e-6
            correlation = (left.T @ left) / len(votes) / np.outer(spread, spread)
            repeats = np.maximum(1, np.where(correlation > 0.1, correlation, 0).sum(axis=1))
        evidence = votes * np.log(high / low) + (1 - votes) * np.log((1 - high) / (1 - low))
        z = odds + (evidence / repeats).sum(axis=1)
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    return p


def fit_linear(votes: np.ndarray, target: np.ndarray, penalty: float = 2e-4,
               rounds: int = 1500) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by gradient descent with momentum."""
    weights, bias = np.zeros(votes.shape[1]), float(np.log((target.mean() + 1e-3)
                                                           / (1.001 - target.mean())))
    speed, pull = np.zeros_like(weights), 0.0
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-(votes @ weights + bias))) - target
        speed = 0.9 * speed - (votes.T @ error / len(votes) + penalty * weights)
        pull = 0.9 * pull - error.mean()
        weights, bias = weights + speed, bias + pull
    return weights, bias


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``(text, label)`` of up to ``max_rows`` labelled documents, chosen by a hash of the id."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000,
                 max_terms: int = 300) -> Model:
    """Fit on ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) cover.

    At most ``max_rows`` labelled documents are used, and at most ``max_terms`` mined voters; the
    driver holds only their votes. Without labelled documents the lexicons decide alone.
    """
    sample = sample_labelled(docs, labels, "toxic", max_rows)

    def terms(batches):
        for batch in batches:
            for part, texts in text_blocks(batch):
                own = [list(terms_of(t)) for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([t for x in own for t in x], pa.string()),
                     pa.array(np.repeat(part.column("label").to_numpy(), [len(x) for x in own]))],
                    ["term", "label"])

    total = sample.agg(F.sum("label")).first()[0] or 0
    least = max(3, int(0.01 * total))  # else the words of one much-copied document would count
    toxic, clean = F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    telling = (sample.mapInArrow(terms, "term string, label int").groupBy("term").agg(toxic, clean)
               .where(f"toxic >= {least} and toxic > 4 * clean")
               .orderBy(F.desc(F.col("toxic") - 4 * F.col("clean")), F.length("term"), "term")
               .limit(10 * max_terms))
    mined: list[str] = []
    for (term,) in telling.select("term").collect():
        # A longer start of the same words would only repeat the vote of the shorter one.
        if len(mined) < max_terms and not any(term.startswith(m) for m in mined):
            mined.append(term)
    patterns = [f"{w} " for words in LEXICONS for w in words] + mined
    voters = [i for i, words in enumerate(LEXICONS) for _ in words]
    voters += range(len(LEXICONS), len(LEXICONS) + len(mined))
    count = len(LEXICONS) + len(mined)
    model = Model(patterns, voters, np.full(count, 3.0), -3.0)

    def vote(batches):
        for batch in batches:
            for part, texts in text_blocks(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([model.votes(t) for t in texts], pa.list_(pa.int32())),
                     part.column("label")], ["votes", "label"])

    rows = sample.mapInArrow(vote, "votes array<int>, label int").collect()
    votes, label = np.zeros((len(rows), count)), np.array([r.label for r in rows], float)
    for i, r in enumerate(rows):
        votes[i, r.votes] = 1
    if label.sum() < 3 or (1 - label).sum() < 3:
        return model
    guess = np.where(label == 1, 0.9, np.where(votes.any(axis=1), 0.3, 0.02))
    posterior = label_model(votes, guess)
    model.weights, model.bias = fit_linear(votes, posterior)
    return model


def toxicity_score(model: Model, text: Column) -> Column:
    """Score from 0 to 1 of each text; a null or empty text has no votes and the lowest score."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t or "") for t in texts], dtype=float)

    return score(text)

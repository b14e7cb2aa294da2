"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalised text."""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    expr,
)

from panelrank.llm.batches import Columns, annotate, list_lengths
from panelrank.llm.corpus import TEXT, sample_labelled_documents, store
from panelrank.llm.folding import fold_words, spelling_variants
from panelrank.llm.learning import Adam, sigmoid

SAMPLE_ROWS = 20_000
MAX_TERMS = 2_000
THRESHOLD = 0.5

# Allowlist of benign phrases that contain a common insult.
EXCEPTIONS = (
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "trash bag",
    "trash can",
)

# Minimum toxic document frequency, and minimum lift over clean documents, for a candidate term.
_MIN_DOCUMENTS = 3
_MIN_LIFT = 4
_STEM_LENGTHS = (4, 5, 6)
_FIT_STEPS = 400
_REGULARISATION = 0.005
_EXCEPTION = -1


@dataclass(frozen=True)
class ToxicityLexicon:
    """Weighted words and phrases, with an allowlist of phrases inside which matches are ignored.

    Terms match whole words. A trailing ``*`` makes a term match as a word prefix.

    A text's log-odds are ``bias`` plus the sum of its match weights, with the sum scaled by
    ``smoothing_words / (smoothing_words + words)``. The score therefore depends on total match
    weight for short texts and on match density for long ones.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = EXCEPTIONS
    smoothing_words: int = 100

    @classmethod
    def learn(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        exceptions: Sequence[str] = EXCEPTIONS,
        sample_rows: int = SAMPLE_ROWS,
        max_terms: int = MAX_TERMS,
    ) -> "ToxicityLexicon":
        """Fit to ``labels_df.toxic`` on a random sample of at most ``sample_rows`` documents.

        Candidates are the ``max_terms`` words and stems with the highest lift in toxic documents,
        weighted by logistic regression. The lexicon is empty if there are no toxic examples.
        """
        sample_df = store(
            sample_labelled_documents(docs_df, labels_df, "toxic", sample_rows)
        )
        terms = _top_terms_by_lift(sample_df, max_terms)
        lexicon = cls(dict.fromkeys(terms, 0.0), exceptions=exceptions)
        if not terms:
            return lexicon
        matcher = lexicon._matcher()
        features_df = annotate(
            sample_df, matcher.counts, "terms array<int>, amounts array<double>"
        )
        weights, bias = _fit(
            features_df.drop(TEXT).toArrow().sort_by("draw"), len(terms)
        )
        term_weights = {
            term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0
        }
        return replace(lexicon, weights=term_weights, bias=bias)

    def score(self, docs_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score``, ``predicted`` (1 if ``score >= threshold``) and sorted ``matched_terms``.

        Rows are scored independently, without a shuffle. Null text is treated as empty and gets
        the same score as any text with no matches.
        """
        matcher = self._matcher()
        weights = np.array([*self.weights.values()])
        bias = self.bias

        def score_batch(batch: pa.RecordBatch) -> Columns:
            term_ids, term_freqs = matcher.counts(batch)
            weighted_sums = np.array(
                [weights[ids] @ tf for ids, tf in zip(term_ids, term_freqs)]
            )
            matched_terms = [sorted(matcher.terms[i] for i in ids) for ids in term_ids]
            return sigmoid(bias + weighted_sums), matched_terms

        scores_df = annotate(
            docs_df, score_batch, "score double, matched_terms array<string>"
        )
        return scores_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def _matcher(self) -> "_Matcher":
        return _Matcher(list(self.weights), self.exceptions, self.smoothing_words)


@dataclass
class _Matcher:
    """Finds lexicon terms in texts. Each task builds the automaton lazily."""

    terms: Sequence[str]
    exceptions: Sequence[str]
    smoothing_words: int

    def counts(self, batch: pa.RecordBatch) -> Columns:
        """Return each text's matched term ids and their length-normalised counts."""
        words = fold_words(batch[TEXT])
        scales = self.smoothing_words / (self.smoothing_words + list_lengths(words))
        term_ids, term_freqs = [], []
        for text, scale in zip(pc.binary_join(words, " ").to_pylist(), scales.tolist()):
            freq_by_term: dict[int, float] = {}
            for term_id in self._matches(f" {text} "):
                freq_by_term[term_id] = freq_by_term.get(term_id, 0.0) + scale
            term_ids.append(list(freq_by_term))
            term_freqs.append(list(freq_by_term.values()))
        return term_ids, term_freqs

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        phrases = pa.array([*self.terms, *self.exceptions], pa.string())
        automaton = ahocorasick.Automaton()
        for i, phrase in enumerate(
            pc.binary_join(fold_words(phrases), " ").to_pylist()
        ):
            term_id = i if i < len(self.terms) else _EXCEPTION
            suffix = (
                "" if term_id != _EXCEPTION and self.terms[i].endswith("*") else " "
            )
            for spelling in spelling_variants(phrase) - {""}:
                automaton.add_word(
                    f" {spelling}{suffix}", (term_id, len(spelling + suffix))
                )
        automaton.make_automaton()
        return automaton

    def _matches(self, text: str) -> list[int]:
        matches = list(self._automaton.iter(text)) if len(self._automaton) else []
        spans = [(term_id, end - length, end) for end, (term_id, length) in matches]
        allowlisted = sorted(
            (start, end) for term_id, start, end in spans if term_id == _EXCEPTION
        )
        starts = [start for start, _ in allowlisted]
        max_ends = list(accumulate((end for _, end in allowlisted), max, initial=0))
        return [
            term_id
            for term_id, start, end in spans
            if max_ends[bisect_right(starts, start)] < end
        ]


def _top_terms_by_lift(sample_df: DataFrame, limit: int) -> list[str]:
    """Return the terms with the highest ratio of toxic to clean relative document frequency."""
    n_toxic, n_rows = sample_df.agg(count_if(col("label") == 1), count("*")).first()
    words_df = annotate(
        sample_df, lambda batch: [fold_words(batch[TEXT])], "words array<string>"
    )
    stems = [
        f"transform(words, word -> left(word, {length}) || '*')"
        for length in _STEM_LENGTHS
    ]
    terms = expr(f"array_distinct(concat(words, {', '.join(stems)}))")
    lift = (col("toxic") / (n_toxic + 1)) / (
        (col("clean") + 1) / (n_rows - n_toxic + 1)
    )
    top_terms_df = (
        words_df.withColumn("words", array_distinct("words"))
        .select("label", explode_outer(terms).alias("term"))
        .filter(f"term NOT LIKE '%*' OR length(term) > {min(_STEM_LENGTHS)}")
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
        .filter((col("toxic") >= _MIN_DOCUMENTS) & (lift >= _MIN_LIFT))
        .orderBy(desc(lift), "term")
        .limit(limit)
    )
    return [row.term for row in top_terms_df.collect()]


def _fit(sample: pa.Table, n_terms: int) -> tuple[np.ndarray, float]:
    """Fit logistic regression with non-negative, L2-penalised weights to prune unhelpful terms."""
    labels = sample["label"].to_numpy()
    term_lists = sample["terms"].combine_chunks()
    rows = np.repeat(np.arange(len(labels)), list_lengths(term_lists))
    term_ids = term_lists.flatten().to_numpy()
    tf = pc.list_flatten(sample["amounts"]).to_numpy()
    weights, bias = np.zeros(n_terms), np.zeros(1)
    optimiser = Adam({"weights": weights, "bias": bias})
    for step in range(_FIT_STEPS):
        errors = (
            sigmoid(bias + np.bincount(rows, weights[term_ids] * tf, len(labels)))
            - labels
        )
        grad_weights = (
            np.bincount(term_ids, errors[rows] * tf, n_terms)
            + _REGULARISATION * weights
        )
        optimiser.step(
            {"weights": grad_weights, "bias": errors.sum()}, 1 - step / _FIT_STEPS
        )
        weights.clip(min=0, out=weights)
    return weights, bias.item()

"""Quality filtering by weak supervision.

Each rule is a labelling function that votes a document good or bad, or abstains. No labelled data
is needed: expectation-maximisation estimates each rule's accuracy from the agreement between rules,
and a document's votes, weighted by those accuracies, give the probability that it is good. A single
misfiring rule therefore does not reject a document.

Texts are scanned once, using built-in Spark functions. The model is fitted on the corpus-wide count
of each vote pattern, of which there are at most ``3 ** len(rules)``.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import doc_key, text_or_empty, exclude_documents
from tripflow.llm.text_signals import text_signals
from tripflow.storage.scratch import store

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 10
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1_000

Votes = tuple[int, ...]
Range = tuple[float, float]


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes by thresholding the ratio of two :func:`text_signals` counts.

    Ranges are inclusive. The rule abstains if the ratio is outside both ranges or ``whole`` is 0.
    """

    name: str
    part: str
    whole: str
    good: Range | None = None
    bad: Range | None = None

    def vote(self) -> Column:
        """Return a column with the rule's vote for each row of signal counts."""
        ratio = F.try_divide(self.part, self.whole)
        is_good, is_bad = (
            ratio.between(*r) if r else F.lit(False) for r in (self.good, self.bad)
        )
        return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("plain words", "n_plain_words", "n_words", good=(0.8, 1), bad=(0, 0.65)),
    Rule(
        "function words", "n_little_words", "n_words", good=(0.15, 0.7), bad=(0, 0.08)
    ),
    Rule("sentence ends", "n_sentence_lines", "n_lines", good=(0.7, 1), bad=(0, 0.2)),
    Rule("symbols", "n_symbols", "n_words", bad=(0.1, math.inf)),
    Rule("shouting", "n_shouted_words", "n_words", bad=(0.3, 1)),
    Rule("runs of marks", "n_mark_runs", "n_words", bad=(0.1, math.inf)),
    Rule("overlong words", "word_chars", "n_words", bad=(12, math.inf)),
    Rule("repeated lines", "n_dup_lines", "n_lines", bad=(0.3, 1)),
    Rule("repeated passages", "n_repeat_words", "n_words", bad=(0.2, 1)),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes: Sequence[int] | Sequence[Column]) -> float | Column:
        """Return the log odds that a document with these votes is good."""
        weighted_votes = (
            vote * _logit(accuracy) for vote, accuracy in zip(votes, self.accuracies)
        )
        return sum(weighted_votes, _logit(self.good_share))

    def probability(self, votes: Votes) -> float:
        """Return the probability that a document with these votes is good."""
        return 1 / (1 + math.exp(-self.log_odds(votes)))


def fit_label_model(pattern_counts: Mapping[Votes, int], n_rules: int) -> LabelModel:
    """Fit the label model by expectation-maximisation on the document count per vote pattern.

    Accuracies are smoothed with pseudo-counts, so a rule that always abstains keeps its prior. They
    are also floored at 0.5, which prevents label switching between "good" and "bad".
    """
    model = LabelModel(0.5, (_PRIOR_ACCURACY,) * n_rules)
    for _ in range(_MAX_ITERATIONS):
        previous, model = model, _em_step(model, pattern_counts)
        deltas = (abs(a - b) for a, b in zip(previous.accuracies, model.accuracies))
        if max([abs(previous.good_share - model.good_share), *deltas]) < _TOLERANCE:
            break
    return model


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, text signals, quality score and filter decision for each row of ``docs``.

    ``base_failed`` flags texts that are unusable regardless of the rules: under 20 words, or over
    30% of the words in repeated passages. These are excluded from the fit. ``votes`` follow the
    order of ``rules``, ``quality`` is the posterior probability of being good, and ``kept`` is true
    if the base checks pass and ``quality`` is at least ``min_probability``.

    A null text is treated as empty and so fails. Null and duplicate ids pass through, with each row
    scored on its own text. Other columns are ignored, and empty input gives empty output.
    """
    return (
        _score_documents(docs, rules, min_probability)
        .select("doc.doc_id", "*")
        .drop("doc")
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, with all columns, that :func:`score_quality` marks as kept."""
    rejected = _score_documents(docs, rules, min_probability).filter(~F.col("kept"))
    return exclude_documents(docs, store(rejected.select("doc")))


def _score_documents(
    docs: DataFrame, rules: Sequence[Rule], min_probability: float
) -> DataFrame:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    signals = docs.select(
        doc_key().alias("doc"), F.inline(F.array(text_signals(text_or_empty())))
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    with_votes = store(signals).rows.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS) | is_repetitive,
            "votes": F.array(*(rule.vote() for rule in rules)),
        }
    )
    pattern_counts = (
        with_votes.filter(~F.col("base_failed")).groupBy("votes").count().collect()
    )
    model = fit_label_model(
        {tuple(votes): n for votes, n in sorted(pattern_counts)}, len(rules)
    )
    log_odds = model.log_odds([F.col("votes")[i] for i in range(len(rules))])
    scored = with_votes.withColumn("quality", 1 / (1 + F.exp(-log_odds)))
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )


def _em_step(model: LabelModel, pattern_counts: Mapping[Votes, int]) -> LabelModel:
    """Run one EM step: compute each pattern's posterior, then update the prior and accuracies."""
    n_correct = [_PRIOR_ACCURACY * _PRIOR_VOTES] * len(model.accuracies)
    n_votes = [_PRIOR_VOTES] * len(model.accuracies)
    n_good, n_total = 1.0, 2
    for votes, n_docs in pattern_counts.items():
        probability = model.probability(votes)
        n_good += n_docs * probability
        n_total += n_docs
        for rule_index, vote in enumerate(votes):
            if vote != ABSTAIN:
                n_correct[rule_index] += n_docs * (
                    probability if vote == GOOD else 1 - probability
                )
                n_votes[rule_index] += n_docs
    return LabelModel(
        n_good / n_total, tuple(max(0.5, c / n) for c, n in zip(n_correct, n_votes))
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))

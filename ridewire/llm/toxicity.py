"""Toxicity scores from two class-conditional Kneser-Ney character models.

One model is counted on toxic texts and one on ordinary texts.  Both back off to the same
continuation counts, taken over both classes, so a rare expression moves the score only as
far as its class counts support it: where neither class knows a sequence, the two models
agree and the difference of their log-likelihoods is zero.  Characters, not words, are the
units, so an unseen inflection of a known insult is still recognised by its stem.

For a character x after the characters h, with discount D and the class's counts n::

    P(x | h) = (max(n(hx) - D, 0) + D * types(h) * shared(x | shorter h)) / n(h)

A text's evidence is the sum of its clearly toxic word log-likelihood ratios divided by its
number of words, under a square root that evens out its spread.  A logistic curve turns the evidence into a score between 0 and 1.  It is
fitted by cross-validation: each labelled text is weighed by a model that has not counted it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.llm.words import split_words, strings, text_slices

ORDER = 4  # characters in the longest sequence; four 16-bit characters fill one key
DISCOUNT = 0.75
#: Codes around each word.  They lie among the surrogates, which no text holds.
START, END = 0xDFFE, 0xDFFF
#: Text bytes weighed at once, few enough for a worker that also holds the models.
BLOCK_BYTES = 1 << 20
#: Word log-likelihood ratios below a gate are taken for noise; fitting picks the gate.
GATES = (0.5, 1.0, 2.0, 3.0, 4.5)
#: Ratios above this say nothing more.
CEILING = 12.0
FOLDS = 5
#: Labelled texts used for fitting, at most.
FIT_TEXTS = 20_000


def _sequences(types: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the character sequences of each word type, and the type each belongs to."""
    words = strings(types)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    # Characters beyond 16 bits are rare; they share the codes of the surrogates below START.
    letters = np.where(letters < 1 << 16, letters, 0xD800 + letters % (START - 0xD800))
    owner = np.repeat(np.arange(len(words)), lengths + 1)
    at = np.arange(len(owner)) + (ORDER - 1) * (owner + 1)  # each word follows its starts
    chars = np.full(len(owner) + (ORDER - 1) * len(words), START, np.uint64)
    ends = np.cumsum(lengths + 1) - 1
    chars[at[ends]] = END
    chars[np.delete(at, ends)] = letters
    keys = np.zeros(len(at), np.uint64)
    for back in range(ORDER - 1, -1, -1):
        keys = (keys << np.uint64(16)) | chars[at - back]
    return keys, owner


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray,
            default: np.ndarray | float) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted)) + default
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def _sum_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, values, minlength=len(found))


def _shared_backoff(keys: np.ndarray) -> np.ndarray:
    """Kneser-Ney probability of each sequence's last character after its shorter
    contexts, from continuation counts over both classes."""
    alphabet = np.unique(keys & np.uint64(0xFFFF))
    chance = np.full(len(keys), 1.0 / max(len(alphabet), 1))
    for order in range(1, ORDER):
        mask = np.uint64((1 << (16 * order)) - 1)
        longer = np.unique(keys & np.uint64((1 << (16 * (order + 1))) - 1))
        grams, count = _sum_by(longer & mask, np.ones(len(longer)))
        contexts, total = _sum_by(grams >> np.uint64(16), count)
        _, kinds = _sum_by(grams >> np.uint64(16), np.ones(len(grams)))
        own = keys & mask
        n = _lookup(contexts, total, own >> np.uint64(16), 1.0)
        r = _lookup(contexts, kinds, own >> np.uint64(16), 0.0)
        chance = (np.maximum(_lookup(grams, count, own, 0.0) - DISCOUNT, 0)
                  + DISCOUNT * r * chance) / n
    return chance


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of known sequences, and of unknown ones after known contexts."""

    sequences: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    context_ratios: np.ndarray
    gate: float = GATES[0]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def from_counts(cls, keys: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> ToxicityModel:
        order = np.argsort(keys)
        keys = keys[order]
        contexts = np.unique(keys >> np.uint64(16))
        shared = _shared_backoff(keys)
        logs, context_logs = [], []
        for counts in (toxic[order].astype(float), ordinary[order].astype(float)):
            place = np.searchsorted(contexts, keys >> np.uint64(16))
            total = np.bincount(place, counts, minlength=len(contexts))
            kinds = np.bincount(place, counts > 0, minlength=len(contexts))
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            main = np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[place]
            logs.append(np.log(main + weight[place] * shared))
            context_logs.append(np.log(weight))
        return cls(keys, logs[0] - logs[1], contexts, context_logs[0] - context_logs[1])

    def evidence(self, texts: pa.Array, gates: tuple[float, ...]) -> np.ndarray:
        """For each gate, the log-likelihood ratio per word of each text; 0 without words."""
        words = split_words(texts)
        if not len(words.codes):
            return np.zeros((len(gates), len(texts)))
        keys, owner = _sequences(words.types)
        rest = _lookup(self.contexts, self.context_ratios, keys >> np.uint64(16), 0.0)
        ratio = np.bincount(owner, _lookup(self.sequences, self.ratios, keys, rest),
                            minlength=len(words.types))
        owners = words.owners()
        total = [np.bincount(owners, np.where(ratio >= gate, np.minimum(ratio, CEILING), 0.0)
                             [words.codes], minlength=len(texts)) for gate in gates]
        return np.sqrt(np.array(total) / np.maximum(np.diff(words.offsets), 1))

    def score(self, texts: pa.Array) -> np.ndarray:
        evidence = self.evidence(texts, (self.gate,))[0]
        return 1 / (1 + np.exp(-(self.slope * evidence + self.intercept)))


def _count_sequences(batches):
    """By fold, in how many toxic and ordinary texts' word types each sequence occurs."""
    for batch in batches:
        side = np.asarray(batch.column("fold")) * 2 + np.asarray(batch.column("toxic"))
        for start, end in text_slices(batch.column("text"), BLOCK_BYTES):
            words = split_words(batch.column("text").slice(start, end - start))
            n = len(words.types)
            if not n:
                continue
            # A word counts once per text, so one repetitive text cannot teach a class.
            pairs = np.unique(words.owners() * n + words.codes)
            keys, owner = _sequences(words.types)
            found, place = np.unique(keys, return_inverse=True)
            sides = side[start:end][pairs // n]
            for which in np.unique(sides):
                types = np.bincount(pairs[sides == which] % n, minlength=n)
                count = np.bincount(place, types[owner]).astype(np.int64)
                seen = np.flatnonzero(count)
                yield pa.RecordBatch.from_pydict({
                    "sequence": found[seen].view(np.int64),
                    "side": np.full(len(seen), which, np.int64), "texts": count[seen]})


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Loss, slope and intercept by Newton steps with a light ridge."""
    design = np.column_stack([x, np.ones(len(x))])
    beta, ridge = np.zeros(2), np.diag([1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge
        step = np.linalg.solve(hessian, design.T @ (y - p) - ridge @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max(initial=0) < 1e-8:
            break
    sign = np.where(y > 0, -1, 1) * (design @ beta)
    return float(np.logaddexp(0, sign).sum()), max(float(beta[0]), 0.0), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = FIT_TEXTS) -> ToxicityModel:
    """Learn from labelled documents: ``docs`` (doc_id, text), ``labels`` (doc_id, toxic 0/1).

    At most ``max_texts`` labelled documents are used, chosen by a hash of their id, which
    bounds the model on the driver.  Labels that are null, or that contradict each other for
    one id, are left out.  Without any usable label every text scores 0.5.
    """
    chosen = (labels.filter("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_most"))
              .filter("toxic = _most").select("doc_id", "toxic", F.xxhash64("doc_id").alias("_pick"))
              .orderBy("_pick").limit(max_texts))
    texts = (docs.select("doc_id", "text").filter("text is not null")
             .join(F.broadcast(chosen), "doc_id")  # at most max_texts rows of three numbers
             .select("text", (F.col("toxic") > 0).cast("long").alias("toxic"),
                     F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS)).alias("fold")))
    counts = (texts.mapInArrow(_count_sequences, "sequence long, side long, texts long")
              .groupBy("sequence", "side").agg(F.sum("texts").alias("texts")).toArrow())
    sequences, place = np.unique(np.asarray(counts["sequence"]).view(np.uint64),
                                 return_inverse=True)
    table = np.zeros((2 * FOLDS, len(sequences)))
    table[np.asarray(counts["side"]).astype(int), place] = np.asarray(counts["texts"])

    def model_without(fold: int) -> ToxicityModel:
        kept = [f for f in range(FOLDS) if f != fold]
        toxic, ordinary = (table[[2 * f + side for f in kept]].sum(axis=0) for side in (1, 0))
        known = toxic + ordinary > 0
        return ToxicityModel.from_counts(sequences[known], toxic[known], ordinary[known])

    model = model_without(-1)
    others = docs.sparkSession.sparkContext.broadcast([model_without(f) for f in range(FOLDS)])

    def weigh(batches):
        for batch in batches:
            folds = np.asarray(batch.column("fold"))
            for fold in np.unique(folds):
                part = batch.filter(pa.array(folds == fold))
                for start, end in text_slices(part.column("text"), BLOCK_BYTES):
                    evidence = others.value[fold].evidence(
                        part.column("text").slice(start, end - start), GATES)
                    yield pa.RecordBatch.from_pydict(
                        {"toxic": part.column("toxic").slice(start, end - start)}
                        | {f"gate{i}": x for i, x in enumerate(evidence)})

    schema = ", ".join(["toxic long", *(f"gate{i} double" for i in range(len(GATES)))])
    weighed = texts.mapInArrow(weigh, schema).toArrow()
    others.unpersist()  # workers drop these models before they score texts
    toxic = np.asarray(weighed["toxic"]).astype(float)
    curves = [_logistic(np.asarray(weighed[f"gate{i}"]), toxic) for i in range(len(GATES))]
    best = min(range(len(GATES)), key=lambda i: curves[i][0])
    model.gate, (_, model.slope, model.intercept) = GATES[best], curves[best]
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, output: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``output`` between 0 and 1, higher for likelier toxic texts.

    Every row is kept and scored on its whole text; null and empty texts have no evidence
    and score as low as a text can.  An existing column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(texts.slice(start, end - start))
                 for start, end in text_slices(texts, BLOCK_BYTES)]
        return pa.array(np.concatenate([*parts, np.zeros(0)]), pa.float64())

    return docs.withColumn(output, score("text"))

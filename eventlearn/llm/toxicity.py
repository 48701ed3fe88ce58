"""Toxicity by a subsequence string kernel, a support vector machine and Nyström landmarks.

Two words are alike when they share subsequences of three characters; a gap inside one is allowed and
counts less, so "id-iot" and "idiiot" stay close to "idiot".  The kernel against a few landmark words
gives each word a short vector (Nyström), on which a linear support vector machine is trained.  Labels
belong to documents, whose insults are few among many harmless words; so training alternates between
picking the worst word of each toxic document and fitting the machine on those against harmless words.

Kernel, projection and machine are linear in the subsequences of a word, so they fold into one table
of a weight for each subsequence, and scoring looks up a handful of numbers for each distinct word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.llm.storage import read_table
from eventlearn.llm.words import hashed_words, small_batches, utf8

#: Labelled documents that are read for training, at most: toxic and harmless ones.
TOXIC_ROWS, HARMLESS_ROWS = 1_000, 2_000
LANDMARKS, ROUNDS = 200, 4
#: Words of a document that its score rests on, and the score of a word that isn't there.
WORST, CALM = 4, -2.0
#: Bytes of a word that are looked at together; longer words are read in overlapping stretches.
SPAN = 24
#: Three or more single characters in a row with white space between them.
_CHARACTER = rb"(?:[!-\x7f]|[\xc0-\xff][\x80-\xbf]++)"
_SPACED = re.compile(rb"(?<!\S)(?:%b\s++){2,}%b(?!\S)" % (_CHARACTER, _CHARACTER))
#: Places of the second and third character after the first, with the weight of their gaps.
_SHAPES = [(1, 2, 1.0), (2, 3, 0.6), (1, 3, 0.6), (2, 4, 0.36), (3, 4, 0.36), (1, 4, 0.36)]
_TABLE_BITS = 18
#: Words, and bytes of text, that training looks at together; they bound its memory.
_WORDS_AT_ONCE, _BYTES_AT_ONCE = 20_000, 500_000


@dataclass
class Model:
    table: np.ndarray  # a weight for each hashed subsequence
    curve: np.ndarray  # weights of a document's worst words, and an offset


def with_spaced_words(text: bytes) -> bytes:
    """The text, followed by the words that it spells with white space between the letters."""
    return b" ".join([text, *(b"".join(run.split()) for run in _SPACED.findall(text))])


def stretches(word: bytes) -> list[bytes]:
    """The lower-cased word with a mark at its start, in overlapping parts of ``SPAN`` bytes."""
    word = b"^" + word.lower()
    return [word[at: at + SPAN] for at in range(0, max(len(word) - 5, 1), SPAN - 5)]


def letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of ``SPAN`` lower-cased bytes, 0 after the end, and which word each row is from."""
    rows, owner = [], []
    for i, w in enumerate(words):
        for part in stretches(w):
            rows.append(part.ljust(SPAN, b"\0"))
            owner.append(i)
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, SPAN), np.array(owner, np.int64)


def subsequences(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each place and shape: the hashed subsequence of every row, and its weight (0 past the end)."""
    wide = rows.astype(np.uint32)
    for j, k, gap in _SHAPES:
        for i in range(SPAN - k):
            code = (wide[:, i] * 65_599 + wide[:, i + j]) * 65_599 + wide[:, i + k]
            yield (code * np.uint32(2_654_435_761)) >> np.uint32(32 - _TABLE_BITS), gap * (rows[:, i + k] > 0)


def _lengths(rows: np.ndarray) -> np.ndarray:
    """The norm that makes long and short words comparable."""
    n = (rows > 0).sum(axis=1)
    return np.sqrt(np.maximum(sum(gap * gap * np.maximum(n - k, 0) for _, k, gap in _SHAPES), 1.0))


def _features(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse kernel features of ``stretches`` of words: row, subsequence, value."""
    rows = np.frombuffer(b"".join(p.ljust(SPAN, b"\0") for p in parts), np.uint8).reshape(-1, SPAN)
    norm, out = _lengths(rows), []
    for code, value in subsequences(rows):
        at = np.flatnonzero(value)
        out.append((at.astype(np.int32), code[at].astype(np.int32), (value[at] / norm[at]).astype(np.float32)))
    return tuple(np.concatenate(x) for x in zip(*out))


def _kernel(features: tuple, landmarks: list[bytes], n: int) -> np.ndarray:
    row, code, value = features
    out = np.empty((n, len(landmarks)))
    for j, word in enumerate(landmarks):
        _, own, weight = _features([word])
        table = np.bincount(own, weights=weight, minlength=1 << _TABLE_BITS)
        out[:, j] = np.bincount(row, weights=value * table[code], minlength=n)
    return out


def _word_scores(words: list[bytes], table: np.ndarray) -> np.ndarray:
    """The weights in ``table`` of each stretch of a word, summed."""
    out = [np.zeros(0)]
    for at in range(0, len(words), _WORDS_AT_ONCE):
        part = words[at: at + _WORDS_AT_ONCE]
        row, code, value = _features(part)
        out.append(np.bincount(row, weights=value * table[code], minlength=len(part)))
    return np.concatenate(out)


def _machine(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, both classes of equal weight; Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    cost = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)) * 2_000
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        active = y * (x @ w) < 1
        a = x[active] * cost[active, None]
        new = np.linalg.solve(ridge + a.T @ x[active], a.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w[:-1], float(w[-1])


def train(texts: list[bytes], toxic: list[int]) -> Model:
    """Fit the table of subsequence weights and the curve from a document's worst words to its score.

    Without documents of both classes every score is the same: near 1 if all are toxic, else near 0.
    """
    label = np.array(toxic, int)
    if len(set(toxic)) < 2:
        return Model(np.zeros(1 << _TABLE_BITS), np.array([0.0] * WORST + [9.0 if label.any() else -9.0]))
    bags = [sorted({part for w in set(with_spaced_words(t).lower().split()) for part in stretches(w)}) for t in texts]
    vocabulary = sorted(set().union(*bags))
    index = {w: i for i, w in enumerate(vocabulary)}
    bags = [np.array([index[w] for w in bag], int) for bag in bags]

    # first guess: words made of subsequences that toxic documents have more often
    seen = np.zeros((2, 1 << _TABLE_BITS))
    for bag, y in zip(bags, label):
        own = np.zeros(1 << _TABLE_BITS, bool)
        for at in range(0, len(bag), _WORDS_AT_ONCE):
            own[_features([vocabulary[i] for i in bag[at: at + _WORDS_AT_ONCE]])[1]] = True
        seen[y] += own
    n = np.bincount(label, minlength=2)
    expected = n[1] * (seen[0] + 0.5) / (n[0] + 1)
    excess = (seen[1] - expected) / np.sqrt(expected + 1)
    score = _word_scores(vocabulary, excess)

    # harmless documents hold a toxic word now and then, too
    often = [np.bincount(np.concatenate([b for b, y in zip(bags, label) if y == k]), minlength=len(vocabulary)) / n[k]
             for k in (0, 1)]
    harmless = (often[0] > 0) & (often[0] >= 0.2 * often[1])
    rng = np.random.default_rng(0)
    for _ in range(ROUNDS):
        worst = np.array([b[np.argmax(score[b])] for b, y in zip(bags, label) if y and len(b)], int)
        worst = worst[~harmless[worst]] if (~harmless[worst]).any() else worst
        calm = np.flatnonzero(harmless)
        hard = calm[np.argsort(-score[calm], kind="stable")[:3_000]]
        calm = np.concatenate([hard, rng.choice(calm, min(6_000, len(calm)), replace=False)])
        names, counts = np.unique(worst, return_counts=True)
        marks = np.concatenate([names[np.argsort(-counts, kind="stable")[: LANDMARKS // 2]],
                                rng.choice(calm, min(LANDMARKS // 2, len(calm)), replace=False)])
        landmarks = [vocabulary[i] for i in np.unique(marks)]
        values, vectors = np.linalg.eigh(_kernel(_features(landmarks), landmarks, len(landmarks)))
        root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
        rows = np.concatenate([worst, calm])
        kernel = _kernel(_features([vocabulary[i] for i in rows]), landmarks, len(rows))
        w, bias = _machine(kernel @ root, np.where(np.arange(len(rows)) < len(worst), 1.0, -1.0))
        table = np.zeros(1 << _TABLE_BITS)
        for word, a in zip(landmarks, root @ w):
            _, own, weight = _features([word])
            np.add.at(table, own, a * weight)
        score = _word_scores(vocabulary, table) + bias

    table = table.astype(np.float32)
    parts = np.cumsum([len(t) for t in texts]) // _BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(texts)]
    worst = np.concatenate([worst_words(texts[a:b], table) for a, b in zip(cuts[:-1], cuts[1:])])
    x = np.hstack([worst, np.ones((len(texts), 1))])
    return Model(table, _curve(x, label))


def _curve(x: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on a document's worst words; Newton steps."""
    w, ridge = np.zeros(x.shape[1]), np.diag([0.01] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (label - p) - ridge @ w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def worst_words(texts: list[bytes], table: np.ndarray) -> np.ndarray:
    """The ``WORST`` highest word scores of each text, each distinct word once; ``CALM`` where there are fewer."""
    texts = [with_spaced_words(t) for t in texts]
    hashes, bounds = hashed_words(texts, fold_case=True)
    _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
    words = b" ".join(texts).split()
    rows, owner = letters([words[i] for i in first])
    sums = np.zeros(len(rows))
    for code, value in subsequences(rows):
        sums += table[code] * value
    score = np.full(len(first), CALM)
    np.maximum.at(score, owner, sums / _lengths(rows))
    out = np.full((len(texts), WORST), CALM)
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        own = place[a:b]
        for k in range(WORST):
            if not len(own):
                break
            top = own[np.argmax(score[own])]
            out[i, k] = score[top]
            own = own[own != top]
    return out


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts have no bad words."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            worst = worst_words(utf8(batch.column("text")), model.table)
            chance = 1 / (1 + np.exp(-np.clip(worst @ model.curve[:-1] + model.curve[-1], -30, 30)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(chance)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on labelled documents, ``TOXIC_ROWS`` and ``HARMLESS_ROWS`` at most, picked by a hash."""
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
    picked = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
              for y, n in ((1, TOXIC_ROWS), (0, HARMLESS_ROWS))]
    rows = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
    return train([(r["text"] or "").encode() for r in rows], [r["toxic"] for r in rows])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, by a checksum of the id, is never trained on."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    return (toxicity_scores(docs, fit(docs, labels.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))

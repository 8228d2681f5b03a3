"""Quality rules with line labelling by a linear-chain conditional random field.

Every line of a document is content or boilerplate. The field scores a line by its features and by the label of the line
before it, and Viterbi decoding finds the best labelling of the whole document. A document stays if enough of its words
are content.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.common import chunks, documents
from fareline.operators.joins import bounded_broadcast

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
#: Words below which a document fails, and the percentage of words in repeated windows above which it does.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: Least share of words in content lines.
CONTENT_SHARE = 0.5

BOILERPLATE, CONTENT = 0, 1
_BLANKS = b" \t\n\v\f\r"
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MARKS = SYMBOLS + b"!=_~/"


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found at least twice in the text, the first time included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    runs = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    if len(number) == len(words):
        return 0
    # Number the runs of 2, 4 and 8 words by pairing the numbers of their halves.
    width = 1
    while width < window:
        step = min(width, window - width)
        pairs = runs[:len(runs) - step] * (runs.max() + 1) + runs[step:]
        _, runs = np.unique(pairs, return_inverse=True)
        width += step
    twice = np.bincount(runs)[runs] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += twice
    edges[window:] -= twice
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def measures(text: bytes) -> dict[str, int]:
    """Counts that the fixed rules use, over the whole text."""
    words = text.split()
    lines = Counter(line for line in text.split(b"\n") if line.strip(_BLANKS))
    return {
        "n_words": len(words), "word_chars": len(b"".join(words).decode()), "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": lines.total() - len(lines), "n_repeat_words": repeated_words(words)}


def line_features(line: bytes, seen: bool) -> list[float]:
    """What tells boilerplate from content in one line; every value lies between 0 and 1. ``seen``: it stood before."""
    words = line.split()
    n, size = len(words), len(line)
    upper = size - len(line.translate(None, _UPPER))
    marks = size - len(line.translate(None, _MARKS))
    return [
        1.0, min(1.0, 4 * marks / size), upper / size, float(upper > 0.4 * size),
        1 - len(set(words)) / n, sum(a == b for a, b in zip(words, words[1:])) / n, line.count(b"|") / n,
        float(words[-1][-1:] in b".?!"), min(1.0, n / 50), float(n < 4), float(seen), sum(len(w) > 24 for w in words) / n]


FEATURES = 12


def document_lines(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(features, number of words) of the lines that have a word."""
    seen: set[bytes] = set()
    rows, sizes = [], []
    for line in text.split(b"\n"):
        if line.strip(_BLANKS):
            rows.append(line_features(line, line in seen))
            sizes.append(len(line.split()))
            seen.add(line)
    return np.array(rows, float).reshape(-1, FEATURES), np.array(sizes, np.int64)


class LineField:
    """A linear-chain conditional random field over two labels: ``weights`` (feature, label), ``moves`` (label, next)."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    def labels(self, features: np.ndarray) -> np.ndarray:
        """The most probable labels of a document's lines, by Viterbi decoding."""
        scores = (features @ self.weights).tolist()
        (stay0, go1), (go0, stay1) = self.moves.tolist()
        low, high = scores[0]
        back = []
        for s0, s1 in scores[1:]:
            from0, from1 = low + stay0 >= high + go0, low + go1 > high + stay1
            back.append((0 if from0 else 1, 0 if from1 else 1))
            low, high = (low + stay0 if from0 else high + go0) + s0, (low + go1 if from1 else high + stay1) + s1
        path = [CONTENT if high >= low else BOILERPLATE]
        for step in reversed(back):
            path.append(step[path[-1]])
        return np.array(path[::-1])


def splice(sequences: list[tuple[np.ndarray, int]], seed: int = 1) -> list[tuple[np.ndarray, np.ndarray]]:
    """(features, label of each line) of all documents, and of as many mixtures of two documents.

    A mixture is a document with a run of lines from one of the other label put in, every second time a single line. Whole
    documents never change their label from line to line; mixtures show the field how that looks.
    """
    whole = [(f, np.full(len(f), g)) for f, g in sequences if len(f)]
    others = [[f for f, g in sequences if len(f) and g != label] for label in (BOILERPLATE, CONTENT)]
    rng, mixed = random.Random(seed), []
    for features, labels in whole:
        if donors := others[labels[0]]:
            donor = rng.choice(donors)
            size = 1 if rng.random() < 0.5 else rng.randint(1, min(len(donor), len(features)))
            first, at = rng.randint(0, len(donor) - size), rng.randint(0, len(features))
            mixed.append((np.concatenate([features[:at], donor[first:first + size], features[at:]]),
                          np.concatenate([labels[:at], np.full(size, 1 - labels[0]), labels[at:]])))
    return whole + mixed


def fit_field(sequences: list[tuple[np.ndarray, np.ndarray]], steps: int = 150, rate: float = 0.3, decay: float = 1e-3) -> LineField:
    """Fit the field to (features, label of each line) by gradient ascent on the mean log-likelihood of a line."""
    sequences = sorted((s for s in sequences if len(s[0])), key=lambda s: -len(s[0]))
    weights, moves = np.zeros((FEATURES, 2)), np.zeros((2, 2))
    if not sequences:
        weights[0, CONTENT] = 1.0
        return LineField(weights, moves)
    lengths, gold = np.array([len(f) for f, _ in sequences]), [g for _, g in sequences]
    # Lines are held place by place: all first lines, then all second ones. Longer documents come first, so the documents
    # that reach a place are always the first few.
    active = [int(np.count_nonzero(lengths > t)) for t in range(lengths[0])]
    places = np.cumsum([0, *active])
    lines = np.concatenate([np.stack([f[t] for f, _ in sequences[:n]]) for t, n in enumerate(active)])
    # Both labels weigh the same, however many lines each has.
    share = np.bincount(np.concatenate(gold), minlength=2)
    cost = np.array([(len(lines) / (2 * share[g])).mean() for g in gold])
    line_gold = np.concatenate([[g[t] for g in gold[:n]] for t, n in enumerate(active)])
    line_cost = np.concatenate([cost[:n] for n in active])
    wanted_w = lines.T @ (np.eye(2)[line_gold] * line_cost[:, None])
    wanted_m = sum(c * np.bincount(2 * g[:-1] + g[1:], minlength=4) for c, g in zip(cost, gold)).reshape(2, 2)
    speed = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    for _ in range(steps):
        emit, jump = np.exp(np.clip(lines @ weights, -30, 30)), np.exp(moves)
        forward, backward, scale = np.empty_like(emit), np.ones_like(emit), np.empty((len(lines), 1))
        for t, n in enumerate(active):
            at = slice(places[t], places[t + 1])
            here = emit[at] * (forward[places[t - 1]:places[t - 1] + n] @ jump if t else 1.0)
            scale[at] = here.sum(axis=1, keepdims=True)
            forward[at] = here / scale[at]
        got_m = np.zeros_like(moves)
        for t in range(len(active) - 2, -1, -1):
            n, at = active[t + 1], slice(places[t + 1], places[t + 2])
            before = slice(places[t], places[t] + n)
            ahead = emit[at] * backward[at] / scale[at]
            got_m += (forward[before] * cost[:n, None]).T @ ahead * jump
            backward[before] = ahead @ jump.T
        got_w = lines.T @ (forward * backward * line_cost[:, None])
        for value, wanted, got, s in ((weights, wanted_w, got_w, speed[0]), (moves, wanted_m, got_m, speed[1])):
            slope = (wanted - got) / len(lines) - decay * value
            s += slope ** 2
            value += rate * slope / np.sqrt(s)
    return LineField(weights, moves)


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000, most_lines: int = 500) -> LineField:
    """Fit the field on about ``sample`` labelled documents of at most ``most_lines`` lines, chosen by a hash of the id.

    ``labels`` has doc_id and quality (0 or 1). A line's label is taken from its document: lines of good documents are
    content, those of bad ones boilerplate; mixtures of documents are added (see :func:`splice`). Only the features of the sample's lines reach the driver.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            rows = [document_lines(t or b"")[0] for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index("quality")).cast(pa.int32()), pa.array(
                [r.astype("<f4").tobytes() if len(r) <= most_lines else b"" for r in rows], pa.binary())], ["quality", "lines"])

    rows = docs.join(bounded_broadcast(chosen), "doc_id").mapInArrow(features, "quality int, lines binary").collect()
    rows.sort(key=lambda r: (r.quality, bytes(r.lines)))
    return fit_field(splice([(np.frombuffer(r.lines, "<f4").reshape(-1, FEATURES).astype(float), int(r.quality > 0)) for r in rows]))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", content_share: float = CONTENT_SHARE) -> DataFrame:
    """One row per document: doc_id, the counts of :func:`measures`, base_failed, kept, content_words.

    A document fails the fixed rules with fewer than ``LEAST_WORDS`` words or more than ``MOST_REPEATED`` percent of its
    words in repeated windows; the others are kept if at least ``content_share`` of their words stand in content lines.
    A NULL text has no words. Without any labelled document all lines count as content.
    """
    rows = documents(docs, id_col=id_col, text_col=text_col)
    field = train(rows, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            out = []
            for text in texts:
                m = measures(text or b"")
                features, sizes = document_lines(text or b"")
                content = int(sizes[field.labels(features) == CONTENT].sum()) if len(sizes) else 0
                failed = m["n_words"] < LEAST_WORDS or 100 * m["n_repeat_words"] > MOST_REPEATED * m["n_words"]
                out.append({**m, "base_failed": failed, "kept": not failed and content >= content_share * m["n_words"], "content_words": content})
            table = pa.Table.from_pylist(out).add_column(0, "doc_id", batch.column(0))
            yield from table.to_batches()

    return rows.mapInArrow(run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                "n_repeat_words long, base_failed boolean, kept boolean, content_words long")

"""Language identification with interpolated Kneser-Ney character models.

One model per language predicts the letters of a word from the three before them. Spark computes the probabilities of all
n-grams and writes them, sorted by their 64-bit keys, to flat files, which tasks map into memory. A document gets the language whose model codes its letters in the fewest bits; a limit that is calibrated on the
training documents rejects those that no model codes well.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.common import chunks, documents, stored
from fareline.llm.token_files import filesystem, flat_file
from fareline.session import new_folder

ORDER = 4
#: Bits of a key that hold one character; the few characters beyond them share keys.
CHAR_BITS = 16
#: Words whose scores one worker keeps; when they are more, it starts anew.
CACHED_WORDS = 500_000
#: Shortest text, in letters and word ends, that is long enough to reject.
LEAST_LETTERS = 40
#: A document is rejected if it takes this many times the bits a letter of the worst 1 in 1,000 of its language.
REJECT_FACTOR = 1.5

_word_characters = re.compile(r"[^\W\d_]+").findall


def words_of(text: str) -> list[str]:
    r"""Runs of letters. ``\w`` also takes fractions, Roman numerals and the like, at which such rare runs are cut again."""
    words = _word_characters(text)
    if all(map(str.isalpha, words)):
        return words
    return [part for w in words for part in "".join(c if c.isalpha() else " " for c in w).split()]


def _characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words set between blanks, and each character's distance from the blank before it."""
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64) & np.uint64(0xFFFF)
    places = np.arange(len(codes))
    blank = np.maximum.accumulate(np.where(codes == 32, places, 0))
    return codes, places - np.concatenate(([0], blank[:-1]))


def _keys(codes: np.ndarray, n: int) -> np.ndarray:
    """The n-gram that ends at each character, its last character in the low bits."""
    keys = codes.copy()
    for back in range(1, n):
        keys[back:] |= codes[:-back] << np.uint64(CHAR_BITS * back)
    return keys


def _ngram_counts(counts: Counter) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(order, keys, counts) of the n-grams within words; a blank stands for a word's start and end."""
    codes, since = _characters(list(counts))
    times = np.concatenate(([0], np.repeat(np.fromiter(counts.values(), np.int64), [len(w.encode("utf-32-le")) // 4 + 1 for w in counts])))
    for n in range(1, ORDER + 1):
        inside = (since >= n - 1) & (times > 0)
        sums = pd.Series(times[inside]).groupby(_keys(codes, n)[inside]).sum()
        yield n, sums.index.to_numpy(np.uint64), sums.to_numpy()


def count_ngrams(docs: DataFrame) -> DataFrame:
    """lang, n, key, count of all character n-grams of ``docs`` (lang, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = {}

        def flush(lang: str) -> Iterator[pa.RecordBatch]:
            for n, keys, counts in _ngram_counts(seen.pop(lang)):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(np.full(len(keys), n, np.int32)),
                                                  pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "n", "key", "count"])

        for batch, texts in chunks(batches):
            for lang, text in zip(batch.column(batch.schema.get_field_index("lang")).to_pylist(), texts):
                if words := words_of((text or b"").decode().lower()):
                    seen.setdefault(lang, Counter()).update(words)
            for lang in [k for k, c in seen.items() if len(c) > CACHED_WORDS]:
                yield from flush(lang)
        for lang in list(seen):
            yield from flush(lang)

    return docs.mapInArrow(count, "lang string, n int, key long, count long").groupBy("lang", "n", "key").agg(F.sum("count").alias("count"))


def _mask(n: int) -> int:
    """Bits of a key that hold its last ``n`` characters."""
    return (1 << CHAR_BITS * n) - 1


def probabilities(counts: DataFrame) -> DataFrame:
    """lang, n, context, key, value: interpolated Kneser-Ney models of n-gram counts (lang, n, key, count).

    Rows with ``context`` false hold the probability of an n-gram's last character after those before it, the others the weight
    that a context leaves to shorter ones. The row of order 0 holds what remains for a character never seen.
    """
    orders = {n: counts.where(F.col("n") == n).select("lang", "key", "count") for n in range(1, ORDER + 1)}
    lower = stored(orders[1].groupBy("lang").agg((1 / (F.count(F.lit(1)) + 1)).alias("lower")), "unseen")
    parts = [lower.select("lang", F.lit(0).alias("n"), F.lit(False).alias("context"), F.lit(0).cast("long").alias("key"), F.col("lower").alias("value"))]
    lower = lower.withColumn("rest", F.lit(0).cast("long"))
    for n, own in orders.items():
        weight = F.col("count")
        if n < ORDER:
            # Below the top order a gram counts by the characters that precede it; those at a word's start have none.
            before = orders[n + 1].groupBy("lang", F.col("key").bitwiseAND(_mask(n)).alias("key")).agg(F.count(F.lit(1)).alias("kinds"))
            own = own.join(before, ["lang", "key"], "left")
            at_start = F.shiftrightunsigned("key", CHAR_BITS * (n - 1)) == 32 if n > 1 else F.lit(False)
            weight = F.when(F.col("kinds").isNotNull() & ~at_start, F.col("kinds")).otherwise(weight if n > 1 else F.lit(1))
        own = stored(own.select("lang", "key", F.shiftrightunsigned("key", CHAR_BITS).alias("head"), weight.alias("weight")), "ngram-weights")
        once, twice = F.count_if(F.col("weight") == 1), F.count_if(F.col("weight") == 2)
        discounts = own.groupBy("lang").agg(F.when((once > 0) & (twice > 0), once / (once + 2 * twice)).otherwise(0.5).alias("discount"))
        heads = own.groupBy("lang", "head").agg(F.sum("weight").alias("total"), F.count(F.lit(1)).alias("kinds")).join(F.broadcast(discounts), "lang").select(
            "lang", "head", "total", "discount", (F.col("discount") * F.col("kinds") / F.col("total")).alias("back"))
        heads = stored(heads, "ngram-contexts")
        value = F.greatest(F.col("weight") - F.col("discount"), F.lit(0.0)) / F.col("total") + F.col("back") * F.col("lower")
        grams = own.join(heads, ["lang", "head"]).withColumn("rest", F.col("key").bitwiseAND(_mask(n - 1))).join(lower, ["lang", "rest"])
        grams = stored(grams.select("lang", "key", value.alias("value")), "ngram-probabilities")
        parts += [grams.select("lang", F.lit(n).alias("n"), F.lit(False).alias("context"), "key", "value"),
                  heads.select("lang", F.lit(n).alias("n"), F.lit(True).alias("context"), F.col("head").alias("key"), F.col("back").alias("value"))]
        lower = grams.select("lang", F.col("key").alias("rest"), F.col("value").alias("lower"))
    return reduce(DataFrame.union, parts)


def write_models(values: DataFrame, folder: str) -> DataFrame:
    """Write the rows of :func:`probabilities` as sorted flat files; lang, n, context, name of each pair of files.

    A task names its files anew, so that those of a failed attempt are never listed. Rows pass through it in a stream.
    """
    fs, path = filesystem(folder)
    fs.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = filesystem(folder)
        rows = ((group, part) for batch in batches for group, part in _runs(batch))
        for (lang, n, context), parts in groupby(rows, key=lambda r: r[0]):
            name = uuid.uuid4().hex
            with fs.open_output_stream(f"{path}/{name}.keys") as keys, fs.open_output_stream(f"{path}/{name}.values") as values:
                for _, part in parts:
                    keys.write(part["key"].to_numpy().tobytes())
                    values.write(part["value"].to_numpy().tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([n], pa.int32()), pa.array([context]), pa.array([name])], ["lang", "n", "context", "name"])

    group = ["lang", "n", "context"]
    # Keys are unsigned: those with the highest bit set come last.
    ordered = values.repartition(*group).sortWithinPartitions(*group, F.col("key") < 0, "key")
    return stored(ordered.mapInArrow(write, "lang string, n int, context boolean, name string"), "model-files")


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Slices of a sorted batch with one lang, n and context each."""
    groups = list(zip(*(batch[c].to_pylist() for c in ("lang", "n", "context"))))
    start = 0
    for group, run in groupby(groups):
        size = len(list(run))
        yield group, batch.slice(start, size)
        start += size


class CharacterModel:
    """One language's model: {(order, context): (sorted keys, values)} as :func:`probabilities` states them."""

    def __init__(self, tables: dict[tuple[int, bool], tuple[np.ndarray, np.ndarray]]):
        nothing = np.empty(0, np.uint64), np.empty(0)
        self.unseen = float(tables[0, False][1][0])
        self.grams, self.contexts = ([tables.get((n, c), nothing) for n in range(1, ORDER + 1)] for c in (False, True))

    def probability(self, keys: np.ndarray, orders: np.ndarray) -> np.ndarray:
        """Probability of each key's last character after those before it; ``orders`` is how many characters count."""
        result, weight, rest = np.empty(len(keys)), np.ones(len(keys)), np.arange(len(keys))
        for n in range(len(self.grams), 0, -1):
            here = orders[rest] >= n
            at, later = rest[here], rest[~here]
            wanted = keys[at] & np.uint64((1 << CHAR_BITS * n) - 1)
            found, value = _look_up(*self.grams[n - 1], wanted)
            result[at[found]] = weight[at[found]] * value[found]
            missed = at[~found]
            known, back = _look_up(*self.contexts[n - 1], wanted[~found] >> np.uint64(CHAR_BITS))
            weight[missed] *= np.where(known, back, 1.0)
            rest = np.concatenate((later, missed))
        result[rest] = weight[rest] * self.unseen
        return result


def open_models(folder: str, files: list[tuple]) -> dict[str, CharacterModel]:
    """The models that :func:`write_models` wrote, mapped into memory where the folder is local; ``files`` are its rows."""
    fs, path = filesystem(folder)
    tables: dict[str, dict] = {}
    for lang, n, context, name in files:
        tables.setdefault(lang, {})[n, context] = flat_file(fs, f"{path}/{name}.keys", "<u8"), flat_file(fs, f"{path}/{name}.values", "<f8")
    return {lang: CharacterModel(own) for lang, own in tables.items()}


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, values[at]


class Scorer:
    """Bits that each language's model needs for a text's letters. It keeps the scores of words it has met."""

    def __init__(self, models: dict[str, CharacterModel]):
        self.languages = sorted(models)
        self.models = [models[k] for k in self.languages]
        self.known: dict[str, int] = {}
        self.bits = np.empty((0, len(models)))

    def learn(self, words: set[str]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known, self.bits = {}, np.empty((0, len(self.models)))
        new = [w for w in words if w not in self.known]
        if not new:
            return
        codes, since = _characters(new)
        ends = np.flatnonzero(codes == 32)[:-1] + 1
        keys, orders = _keys(codes, ORDER), np.minimum(since + 1, ORDER)
        bits = np.stack([np.add.reduceat(-np.log2(m.probability(keys, orders)), ends) for m in self.models], axis=1)
        self.known.update(zip(new, range(len(self.bits), len(self.bits) + len(new))))
        self.bits = np.concatenate((self.bits, bits))

    def score(self, texts: list[bytes | None]) -> list[tuple[int, np.ndarray | None]]:
        """(letters and word ends, bits by language) of each text; (0, None) without letters."""
        split = [words_of((t or b"").decode().lower()) for t in texts]
        self.learn(set().union(*split))
        return [(sum(map(len, w)) + len(w), self.bits[list(map(self.known.__getitem__, w))].sum(axis=0)) if w else (0, None) for w in split]


def train(docs: DataFrame) -> tuple[str, list[tuple]]:
    """Fit a model for each ``lang`` of ``docs`` (lang, text) on all n-grams of their texts; rows without a language are left out.

    Returns the folder of the models and its files, from which :func:`open_models` reads them.
    """
    counts = stored(count_ngrams(docs.where("lang IS NOT NULL").select("lang", "text")), "ngrams")
    folder = new_folder(docs.sparkSession, "language-models")
    return folder, [tuple(r) for r in write_models(probabilities(counts), folder).collect()]


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents, by a checksum of the id, that models never learn from; also without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def identify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score, bits_per_letter, rejected.

    Models learn from the texts and languages of the documents that are not held out; a prediction sees only the text.
    ``lang_pred`` is the language of fewest bits (of equal ones the first by name), and ``score`` its share of the
    probability of the text under all models. A text that is NULL or has no letter is ``und`` with score 0, as is every
    text if there is nothing to learn from. ``rejected`` marks those, and texts of at least ``LEAST_LETTERS`` letters that
    take many more bits a letter than nearly all training documents of the predicted language.
    """
    rows = documents(docs, F.col(lang_col).alias("lang"), id_col=id_col, text_col=text_col)
    folder, files = train(rows.where(~held_out(F.col("doc_id"))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(open_models(folder, files)) if files else None
        for batch, texts in chunks(batches):
            out = []
            for letters, bits in scorer.score(texts) if scorer else [(0, None)] * len(texts):
                if bits is None:
                    out.append(("und", 0.0, None, 0))
                else:
                    best = int(bits.argmin())
                    out.append((scorer.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()), float(bits[best] / letters), letters))
            columns = zip(*out)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *(pa.array(c, t) for c, t in zip(columns, (
                pa.string(), pa.float64(), pa.float64(), pa.int64())))], ["doc_id", "lang", "lang_pred", "score", "bits_per_letter", "letters"])

    scored = stored(rows.mapInArrow(score, "doc_id long, lang string, lang_pred string, score double, bits_per_letter double, letters long"), "language-scores")
    usual = scored.where(~held_out(F.col("doc_id")) & (F.col("lang") == F.col("lang_pred")) & (F.col("letters") >= LEAST_LETTERS))
    limits = {r.lang: r.top * REJECT_FACTOR for r in usual.groupBy("lang").agg(F.percentile_approx("bits_per_letter", 0.999).alias("top")).collect()}
    limit = F.lit(None).cast("double")
    for lang, top in limits.items():
        limit = F.when(F.col("lang_pred") == lang, top).otherwise(limit)
    poor = (F.col("letters") >= LEAST_LETTERS) & (F.col("bits_per_letter") > limit)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "bits_per_letter",
                         ((F.col("lang_pred") == "und") | F.coalesce(poor, F.lit(False))).alias("rejected"))

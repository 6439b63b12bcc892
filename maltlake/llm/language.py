"""Languages of texts, and of the passages within a mixed text.

The scripts a word is written in narrow its candidate languages.  Each
candidate scores the word by its byte n-grams.  Viterbi's algorithm then labels
the words so that scores are highest with a penalty for every change
of language, which makes spans of neighbouring words agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.llm.common import slices
from maltlake.llm.word_hashes import mix, text_bytes

UNKNOWN = "und"
GRAM = 4
SLOTS = 1 << 17
#: Log-likelihood that a change of language costs: about three words of clear evidence.
SWITCH = 12.0
#: Texts of each language that the model is fitted on at most.
SAMPLE = 3000

# First and last lead byte, in UTF-8, of the characters of a script.
SCRIPT_RANGES = {
    "latin": ((0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xC9)), "greek": ((0xCE, 0xCF),), "cyrillic": ((0xD0, 0xD4),),
    "hebrew": ((0xD6, 0xD7),), "arabic": ((0xD8, 0xDB),), "indic": ((0xE0, 0xE0),), "kana": ((0xE3, 0xE3),),
    "han": ((0xE4, 0xE9),), "hangul": ((0xEA, 0xED),),
}
_SCRIPT = np.zeros(256, np.uint16)
for _i, _ranges in enumerate(SCRIPT_RANGES.values()):
    for _lo, _hi in _ranges:
        _SCRIPT[_lo:_hi + 1] = 1 << _i
_GAP = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
# Marks and joiners belong to the letter before them; after anything else they are part of a symbol.
_MARK = r"[\p{M}\x{200C}\x{200D}]"
_SYMBOLS = rf"[^\x00-\x7F\p{{L}}\p{{M}}\x{{200C}}\x{{200D}}]{_MARK}*|[\x00-@\[-`{{-\x7F]{_MARK}+|^{_MARK}+"


@dataclass
class LanguageModel:
    """``chances``: log-probability of each n-gram slot by language; ``scripts``: each language's scripts as bits."""

    languages: list[str]
    chances: np.ndarray
    scripts: np.ndarray


def word_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(slot of every n-gram, starts of words among them, text of every word, scripts of every word).

    A word is a run of letters of any script; its n-grams start one byte before it and may end in the gap after it.
    """
    letters = pc.replace_substring_regex(pc.fill_null(texts, ""), _SYMBOLS, " ")
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(letters), " " * GRAM, "")
    data, offsets = text_bytes(padded)
    gap = _GAP[data]
    plain = np.where(gap, np.uint8(32), data)
    first = np.flatnonzero(~gap[1:] & gap[:-1])  # the gap before each word
    last = np.flatnonzero(gap[1:] & ~gap[:-1])  # the last byte of each word
    code = np.zeros(len(data), np.uint64)
    for i in range(GRAM):
        code[:len(data) - i] = (code[:len(data) - i] << np.uint64(8)) | plain[i:]
    n = last - first
    starts = np.cumsum(n) - n
    at = np.arange(n.sum()) - np.repeat(starts, n) + np.repeat(first, n)
    slot = (mix(code[at]) % np.uint64(SLOTS)).astype(np.int64)
    scripts = np.bitwise_or.reduceat(_SCRIPT[data[at + 1]], starts) if len(starts) else np.zeros(0, np.uint16)
    return slot, starts, np.searchsorted(offsets, first, side="right") - 1, scripts


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Fit on ``sample`` texts of each language or a few more, picked by a hash of their key.

    Counts of n-grams are summed on the executors; the driver gets one row per
    language and slot.  Without labelled texts the model knows no language.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32), np.zeros(0, np.uint16))
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, 1.1 * sample / sizes[k]))]), F.col(lang))
    picked = known.where(F.pmod(F.xxhash64(key, F.lit("language sample")), F.lit(1 << 20)) < share * (1 << 20))
    number = {k: i for i, k in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            slot, starts, text_of, scripts = word_grams(part.column("text"))
            of_text = np.array([number[x] for x in part.column("lang").to_pylist()], np.int64)
            n = np.diff(np.append(starts, len(slot)))
            cells, times = np.unique(np.repeat(of_text[text_of], n) * SLOTS + slot, return_counts=True)
            used, words = np.unique(of_text[text_of] * 65536 + scripts, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(cells, -1 - used)), pa.array(np.append(times, words))], ["cell", "n"])

    sums = picked.select(F.col(text).alias("text"), F.col(lang).alias("lang")).mapInArrow(count, "cell long, n long").groupBy(
        "cell").agg(F.sum("n").alias("n")).toArrow()
    cell, n = (sums.column(c).to_numpy() for c in ("cell", "n"))
    counts = np.zeros(SLOTS * len(languages))
    counts[cell[cell >= 0]] = n[cell >= 0]
    counts = counts.reshape(len(languages), SLOTS).T + 0.1
    scripts = np.zeros(len(languages), np.uint16)
    used, words = -1 - cell[cell < 0], n[cell < 0]
    for i in range(len(languages)):
        mine = used // 65536 == i
        for bit in range(len(SCRIPT_RANGES)):  # a script counts if one word in a hundred is written in it
            if (words[mine] * ((used[mine] >> bit) & 1)).sum() * 100 >= words[mine].sum() > 0:
                scripts[i] |= 1 << bit
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), scripts)


def viterbi(score: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """The best language of every word (rows of ``score``), texts side by side, one word of each at a time."""
    count = np.bincount(text, minlength=texts)
    order = np.argsort(-count, kind="stable")
    first = (np.cumsum(count) - count)[order]
    steps = count.max(initial=0)
    active = np.searchsorted(-count[order], -np.arange(steps), side="left")  # texts with more than t words
    back = np.zeros(score.shape, np.int16)
    total = np.zeros((texts, score.shape[1]), np.float64)
    for t in range(steps):
        live = total[:active[t]]
        if t:
            top = live.argmax(axis=1)
            changed = live.max(axis=1, keepdims=True) - SWITCH
            stay = live >= changed
            back[first[:active[t]] + t] = np.where(stay, np.arange(score.shape[1]), top[:, None])
            np.maximum(live, changed, out=live)
        live += score[first[:active[t]] + t]
    label = np.zeros(len(score), np.int16)
    at = np.zeros(texts, np.int64)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        ended = count[order[:n]] == t + 1
        at[:n][ended] = total[:n][ended].argmax(axis=1)
        label[first[:n] + t] = at[:n]
        at[:n] = back[first[:n] + t, at[:n]] if t else at[:n]
    return label


def label_words(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, language number, bytes) of every word."""
    slot, starts, text, scripts = word_grams(texts)
    if not len(starts) or not model.languages:
        return np.zeros(0, np.int64), np.zeros(0, np.int16), np.zeros(0, np.int64)
    score = np.add.reduceat(model.chances[slot], starts, axis=0)
    candidate = (scripts[:, None] & model.scripts) == scripts[:, None]
    score = np.where(candidate | ~candidate.any(axis=1, keepdims=True), score, score.min(axis=1, keepdims=True) - 2 * SWITCH)
    return text, viterbi(score, text, len(texts)), np.diff(np.append(starts, len(slot)))


def _label(model):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*model.value.languages, UNKNOWN]
        for part in slices(batches, "text", 4 << 20):
            n, kinds = part.num_rows, len(names) - 1
            text, lang, size = label_words(part.column("text"), model.value)
            held = np.bincount(text * kinds + lang, size, n * kinds).reshape(n, kinds) if kinds else np.zeros((n, 1))
            total = held.sum(axis=1)
            best = np.where(total > 0, held.argmax(axis=1), kinds)
            new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (lang[1:] != lang[:-1]))) if len(text) else np.zeros(0, np.int64)
            spans = pa.StructArray.from_arrays(
                [pa.array([names[i] for i in lang[new]], pa.string()), pa.array(np.diff(np.append(new, len(text))), pa.int64())], ["lang", "words"])
            per_text = np.searchsorted(text[new], np.arange(n + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([names[i] for i in best], pa.string()), pa.array(held.max(axis=1) / np.maximum(total, 1)),
                 pa.ListArray.from_arrays(pa.array(per_text), spans)], ["id", "lang_pred", "score", "spans"])
    return label


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` and ``spans`` of every row.

    ``lang_pred`` is the language of most letters, ``und`` if the text is NULL
    or has no letter; ``score`` is its share of the letters.  ``spans`` lists the
    passages in order, each with its language and number of words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(_label(shared), "id long, lang_pred string, score double, spans array<struct<lang: string, words: long>>"
                           ).withColumnRenamed("id", key)

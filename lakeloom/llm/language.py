"""Languages of a document as a mixture, found by expectation-maximisation.

Each language is a distribution over byte trigrams within words, counted over all labelled documents. A
document's words are drawn from an unknown mixture of languages: expectation-maximisation estimates the
proportions from the words' likelihoods. Of the sets formed by its one, two, ... strongest languages the
one with the best penalised likelihood is selected, so a stray word adds no language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.words import CHUNK_BYTES, WORD_BYTES, mix, row_slices, text_bytes

TRIGRAM_ROWS = 1 << 14
UNKNOWN = "und"
_LETTERS = WORD_BYTES.copy()
_LETTERS[0x30:0x3A] = 0


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table row of the trigram around each letter byte, first trigram of each word, words per text."""
    data, offsets = text_bytes(column)
    letters = _LETTERS[data]
    inside = letters != 0
    before, after = np.zeros_like(letters), np.zeros_like(letters)
    before[1:], after[:-1] = letters[:-1], letters[1:]
    edges = offsets[1:-1]
    before[edges[edges < len(data)]] = 0
    after[edges[edges > 0] - 1] = 0
    starts = np.flatnonzero(inside & (before == 0))
    packed = (before.astype(np.uint64) << np.uint64(16)) | (letters.astype(np.uint64) << np.uint64(8)) | after
    rows = (mix(packed[inside]) % np.uint64(TRIGRAM_ROWS)).astype(np.int64)
    first = np.flatnonzero((before == 0)[inside])
    return rows, first, np.diff(np.searchsorted(starts, offsets))


def learn_languages(labelled: DataFrame, max_languages: int = 1000) -> tuple[list[str], np.ndarray]:
    """Language names and log probabilities (trigram rows x languages) from all rows of (text, lang)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in row_slices(batch, "text"):
                langs = part.column("lang").dictionary_encode()
                rows, first, words = trigrams(part.column("text"))
                lengths = np.diff(first, append=len(rows))
                code = np.repeat(np.repeat(langs.indices.to_numpy(), words), lengths).astype(np.int64)
                names = langs.dictionary.to_pylist()
                found = np.bincount(code * TRIGRAM_ROWS + rows, minlength=len(names) * TRIGRAM_ROWS)
                for name, counts in zip(names, found.reshape(len(names), TRIGRAM_ROWS)):
                    totals[name] = totals.get(name, 0) + counts
        for name, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(counts[used])],
                ["lang", "row", "n"])

    counts = labelled.mapInArrow(count, "lang string, row int, n long").groupBy("lang", "row").agg(
        F.sum("n").alias("n"))
    names = [r["lang"] for r in labelled.select("lang").distinct().orderBy("lang").limit(max_languages + 1).collect()]
    if len(names) > max_languages:
        raise ValueError(f"more than {max_languages} distinct languages; clean the labels first")
    found = counts.toPandas()
    table = np.full((TRIGRAM_ROWS, len(names)), 0.5)
    table[found["row"], found["lang"].map({name: i for i, name in enumerate(names)})] += found["n"]
    return names, np.log(table / table.sum(axis=0)).astype(np.float32) if names else table


def mixtures(likelihood: np.ndarray, words: np.ndarray, rounds: int = 8, penalty: float = 3.0) -> np.ndarray:
    """Selected language proportions (texts x languages) from the words' log likelihoods.

    ``words`` counts each text's words, one at least. A set of languages pays ``penalty`` times the
    logarithm of the number of words for each language after the first.
    """
    first, owner = np.cumsum(words) - words, np.repeat(np.arange(len(words)), words)
    chance = np.exp(likelihood - likelihood.max(axis=1, keepdims=True)) + np.float32(1e-12)
    share = np.full((len(words), chance.shape[1]), 1 / chance.shape[1], np.float32)
    for _ in range(rounds):
        part = chance * share[owner]
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, first, axis=0) / words[:, None]
    order = np.argsort(-share, axis=1, kind="stable")
    ranked = np.take_along_axis(share, order, axis=1)
    held = np.cumsum(np.take_along_axis(chance, order[owner], axis=1) * ranked[owner], axis=1)
    fit = np.add.reduceat(np.log(held + 1e-30), first, axis=0) - words[:, None] * np.log(np.cumsum(ranked, axis=1))
    fit -= penalty * np.log1p(words)[:, None] * np.arange(share.shape[1])
    ranked[np.arange(share.shape[1]) > fit.argmax(axis=1)[:, None]] = 0
    out = np.zeros_like(share)
    np.put_along_axis(out, order, ranked / ranked.sum(axis=1, keepdims=True), axis=1)
    return out


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """For each row of ``docs``: ``id``, ``lang``, ``score`` and ``languages`` (name to proportion).

    ``lang`` is the language with the largest proportion and ``score`` that proportion. Languages are
    learned from the rows of ``labelled`` with a language. A text that is null or has no letter is
    ``und`` with score 0, as is every text when nothing was learned. Rows that repeat an id are judged
    one by one; an empty table gives an empty result.
    """
    names, table = learn_languages(labelled.select(
        F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).filter("lang is not null"))
    rows = docs.select(F.col(id_col).alias("id"), F.when(
        F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, lang string, score double, languages map<string, double>"

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text", CHUNK_BYTES):
                grams, first, words = trigrams(part.column("text"))
                known = (words > 0) & bool(names)
                share = np.zeros((len(words), max(len(names), 1)))
                if known.any():
                    share[known] = mixtures(np.add.reduceat(table[grams], first, axis=0), words[known])
                best = share.argmax(axis=1)
                lang = [names[b] if k else UNKNOWN for b, k in zip(best, known)]
                mixed = [[(names[i], float(s[i])) for i in np.flatnonzero(s)] for s in share]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(lang, pa.string()), pa.array(share.max(axis=1), pa.float64()),
                     pa.array(mixed, pa.map_(pa.string(), pa.float64()))], ["id", "lang", "score", "languages"])

    return rows.mapInArrow(identify, schema)

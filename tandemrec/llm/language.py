"""Names the language of a text with error-correcting output codes.

Every language gets a codeword of plus and minus ones. For each place of the code a
binary classifier on character n-grams tells the languages with a plus from those with a minus. A
text goes to the language whose codeword has the least weighted loss, so a few
classifiers may be wrong; a text with two codewords about equally near is flagged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: N-grams of three bytes are counted in so many cells.
CELL_BITS = 14
CELLS = 1 << CELL_BITS
#: Bytes looked at at once, with their n-grams.
CHUNK = 1 << 20
#: N-grams that a text's evidence counts as at most, as neighbouring n-grams tell much the same.
EVIDENCE = 40
UNKNOWN = "und"
#: ASCII letters in lower case, other ASCII as a blank.
LETTERS = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], np.uint32)


def ngram_cells(text: bytes):
    """Cells of all n-grams of a text, in chunks."""
    for at in range(0, len(text), CHUNK):
        x = LETTERS[np.frombuffer(text, np.uint8, min(CHUNK + 2, len(text) - at), at)]
        x = np.concatenate([[np.uint32(32)], x, [np.uint32(32)]]) if len(text) <= CHUNK else x
        yield ((x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761)) >> np.uint32(32 - CELL_BITS)


def codewords(n: int) -> np.ndarray:
    """A row of plus and minus ones for each of ``n`` languages: every split of few languages, random ones of many."""
    if n < 2:
        return np.zeros((n, 0))
    if n <= 6:
        splits = [[1 if k >> i & 1 else -1 for i in range(n)] for k in range(1, 2 ** (n - 1))]
        return np.array(splits, float).reshape(-1, n).T
    code = np.random.default_rng(1).choice([-1.0, 1.0], (n, 15 * int(np.ceil(np.log2(n)))))
    return code[:, np.abs(code.sum(0)) < n]


@dataclass(frozen=True)
class LanguageModel:
    """``evidence[cell, place]`` speaks for a plus at that place; ``weights`` are the places' reliability."""
    languages: list[str]
    code: np.ndarray
    evidence: np.ndarray
    weights: np.ndarray

    def predict(self, text: bytes) -> tuple[str, float, bool]:
        """Language, its share of the belief, and whether another codeword is about as near."""
        total, n = np.zeros(self.code.shape[1]), 0
        for cells in ngram_cells(text):
            seen = np.bincount(cells, minlength=CELLS)
            used = np.flatnonzero(seen)
            total += seen[used] @ self.evidence[used]
            n += len(cells)
        margin = total / max(n, 1) * min(n, EVIDENCE)
        loss = np.logaddexp(0, -self.code * margin) @ self.weights
        belief = np.exp(loss.min() - loss)
        belief /= belief.sum()
        best = int(belief.argmax())
        return self.languages[best], float(belief[best]), bool(np.sort(belief)[-2:-1].sum() > 0.5 * belief[best])


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit on all rows ``(text, lang)``; n-grams are counted on the executors, each language by itself."""
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                total = totals.setdefault(lang, np.zeros(CELLS, np.int64))
                for cells in ngram_cells(text.as_py()):
                    total += np.bincount(cells, minlength=CELLS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(total[used])],
                                  ["lang", "cell", "n"])

    counts = (docs.select(F.col("text").cast("binary"), "lang").where("text is not null and lang is not null")
              .mapInArrow(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    share = np.full((len(languages), CELLS), 0.5)
    share[np.searchsorted(languages, counts["lang"].to_numpy(str)) if languages else [], counts["cell"].to_numpy(int)] += counts["n"].to_numpy(float)
    share /= share.sum(1, keepdims=True)
    code = codewords(len(languages))
    plus = ((code > 0).T @ share) / np.maximum((code > 0).sum(0), 1)[:, None]
    minus = ((code < 0).T @ share) / np.maximum((code < 0).sum(0), 1)[:, None]
    evidence = np.log(np.maximum(plus, 1e-12) / np.maximum(minus, 1e-12))
    weights = ((plus - minus) * evidence).sum(1)
    return LanguageModel(languages, code, evidence.T.copy(), weights / max(weights.sum(), 1e-12) * len(weights))


def predict_languages(docs: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                      lang_col: str = "lang") -> DataFrame:
    """``(doc_id, lang_pred, score, ambiguous)`` for every row of ``docs``.

    Learns from the rows with a text and a language that meet ``learn_from``; the
    language of a row has no part in its own prediction beyond that. A text that is null or without a
    letter gets ``und`` and score 0, as does every text if there is nothing to learn from.
    Other columns are ignored.
    """
    known = docs if learn_from is None else docs.where(learn_from)
    model = fit_languages(known.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        fitted = shared.value
        for batch in batches:
            found = [fitted.predict(text.as_py()) if has_letter and fitted.languages else (UNKNOWN, 0.0, False)
                     for text, has_letter in zip(batch.column(1), batch.column(2).to_pylist())]
            lang, score, ambiguous = zip(*found) if found else ((), (), ())
            yield pa.record_batch([batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(ambiguous, pa.bool_())],
                                  ["doc_id", "lang_pred", "score", "ambiguous"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
                       F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")

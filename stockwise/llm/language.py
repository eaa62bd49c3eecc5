"""Language identification by compression.

A text in a language compresses best with a dictionary of that language. Each
language has one dictionary of plain sample text, and the language of the
smallest compressed size is chosen. A long dictionary also shortens texts of
other languages, so each size is divided by what its dictionary leaves of those.
Long texts are compressed in parts, so that
what they repeat from themselves doesn't drown what they share with a
dictionary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame

from stockwise.llm.text import bounded_sample

#: Texts whose best language is ahead by less than this share of the next one's size are rejected, if they have
#: ENOUGH characters to tell. Texts in a language that wasn't learned are seldom ahead by more, others seldom by less.
NARROW = 0.08
ENOUGH = 40
_PART = 4096
_LEVEL = 12
#: Zstandard's shortest match; parts of words that mark a language are as short.
_SHORTEST = 3
#: Bytes and number of the passages of each language that show what other languages' dictionaries leave of them.
_PASSAGE = 500
_PASSAGES = 20

#: Language, sample text, and the share of other languages' compressed size that is left with this dictionary.
Dictionaries = tuple[tuple[str, bytes, float], ...]


def _plain(text: str) -> bytes:
    """Lower-case words between single spaces: case, digits and signs say little about a language."""
    return f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} ".encode("utf-8", "replace")


def learn_languages(docs: DataFrame, documents: int = 300, characters: int = 4000, size: int = 64 << 10) -> Dictionaries:
    """A sample dictionary for each non-NULL ``lang`` of docs (doc_id, text, lang).

    The sample is bounded: at most ``documents`` texts of a language, each of
    which gives a passage of ``characters``, fill up to ``size`` bytes. Without
    labelled texts nothing is learned, and every text is ``und``.
    """
    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL").selectExpr(
        "doc_id", "lang", f"substring(text, 1 + greatest(0, length(text) - {characters}) div 2, {characters}) AS text"
    )
    texts: dict[str, list[bytes]] = {}
    for row in bounded_sample(rows, "lang", documents):
        texts.setdefault(row["lang"], []).append(_plain(row["text"]))
    return _with_shares({lang: b" ".join(found)[:size] for lang, found in sorted(texts.items())})


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(_LEVEL, dict_size=len(content), source_size=_PART, min_match=_SHORTEST)
    raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=raw, compression_params=settings)


def _with_shares(samples: dict[str, bytes]) -> Dictionaries:
    """Add to each sample what it leaves, as a dictionary, of passages in the other languages; 1 if there are none."""
    passages = {
        lang: [content[i : i + _PASSAGE] for i in range(0, len(content), max(_PASSAGE, len(content) // _PASSAGES))]
        for lang, content in samples.items()
    }
    alone = _compressor(b" ")
    learned = []
    for lang, content in samples.items():
        others = [p for other, found in passages.items() if other != lang for p in found]
        compressor = _compressor(content)
        left = sum(len(compressor.compress(p)) for p in others) / sum(len(alone.compress(p)) for p in others) if others else 1.0
        learned.append((lang, content, left))
    return tuple(learned)


@lru_cache(maxsize=1)
def _compressors(learned: Dictionaries) -> list[tuple[str, zstandard.ZstdCompressor, float]]:
    return [(lang, _compressor(content), left) for lang, content, left in learned]


def identify(text: str | None, learned: Dictionaries) -> tuple[str, float]:
    """The language with the smallest compressed size and its lead over the next, as a share of that one's size."""
    if not text or not learned or not any(map(str.isalpha, text)):
        return "und", 0.0
    plain = _plain(text)
    parts = [plain[i : i + _PART] for i in range(0, len(plain), _PART)]
    sizes = sorted((sum(len(c.compress(p)) for p in parts) / left, lang) for lang, c, left in _compressors(learned))
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    return sizes[0][1], (sizes[1][0] - sizes[0][0]) / sizes[1][0]


def identify_languages(docs: DataFrame, learned: Dictionaries) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every whole text of docs (doc_id long, text string).

    Every row has a result of its own, also if it is repeated; other columns
    are ignored. score is the lead over the second language, from 0 to 1. NULL
    texts and texts without letters are ``und`` with score 0, and all texts are if
    no language was learned. They are rejected, and so
    are texts of at least ENOUGH characters with a lead under NARROW. Equal
    sizes go to the first language by name.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [identify(t, learned) for t in batch["text"]]
            narrow = [lead < NARROW and len(t or "") >= ENOUGH for t, (_, lead) in zip(batch["text"], found)]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pd.Series([lang for lang, _ in found], dtype=object),
                    "score": pd.Series([lead for _, lead in found], dtype=float),
                    "rejected": pd.Series([lang == "und" or close for (lang, _), close in zip(found, narrow)], dtype=bool),
                }
            )

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double, rejected boolean")

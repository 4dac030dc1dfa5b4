"""Identify languages by compression: a text packs smallest with a dictionary of its own language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTER = regex.compile(r"\p{L}")


def fit_dictionaries(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", samples: int = 512, sample_chars: int = 500) -> dict[str, bytes]:
    """Raw dictionary content per language, from up to ``samples`` texts of each.

    The texts are picked by a hash of their key, and each gives up to ``sample_chars`` characters
    from its middle; both bounds keep a dictionary small enough to ship to every task. Rows
    without a language or a text are not used.
    """
    usable = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    order = F.xxhash64(key)
    picked = (
        usable.groupBy(F.col(lang), F.pmod(order, F.lit(samples)).alias("_part"))
        .agg(F.min(F.struct(order.alias("order"), F.col(key).alias("key"))).alias("first"))
        .select(F.col("first.key").alias(key))
    )
    middle = F.greatest(F.lit(1), F.floor((F.length(text) - sample_chars) / 2)).cast("int")
    rows = (
        usable.join(picked, key, "left_semi")
        .select(F.col(lang).cast("string").alias("lang"), F.substr(text, middle, F.lit(sample_chars)).alias("part"))
        .collect()
    )
    parts: dict[str, list[str]] = {}
    for row in rows:
        parts.setdefault(row["lang"], []).append(row["part"])
    return {name: "\n".join(sorted(parts[name])).lower().encode("utf-8", "replace") for name in sorted(parts)}


class Packers:
    """One compressor per language."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 3, block: int = 4096):
        self.names = list(dictionaries)
        self.block = block
        self.packers = []
        for content in dictionaries.values():
            own = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(level=level)
            self.packers.append(zstandard.ZstdCompressor(dict_data=own, write_content_size=False))

    def sizes(self, text: str) -> np.ndarray:
        """Packed size of the whole text in lower case, per language.

        Blocks are packed on their own: later parts of a long text would otherwise lean on its
        beginning instead of the dictionary.
        """
        data = text.lower().encode("utf-8", "replace")
        blocks = [data[i : i + self.block] for i in range(0, len(data), self.block)]
        return np.array([sum([len(p.compress(b)) for b in blocks]) for p in self.packers], dtype=float)


def identify_language(text: Column, dictionaries: dict[str, bytes], min_margin: float = 0.01) -> Column:
    """Struct (lang, closest, score): the language, the closest language even if unsure, and confidence.

    ``lang`` is null when the runner-up packs the text less than ``min_margin`` worse. All ties go
    to the language first in the alphabet. A text that is null or has no letter has neither
    ``lang`` nor ``closest`` and scores 0, as does any text when no language was learned.
    """

    @F.pandas_udf("lang string, closest string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        packers = Packers(dictionaries)
        for texts in batches:
            found = []
            for t in texts:
                if not t or not packers.names or not LETTER.search(t):
                    found.append((None, None, 0.0))
                    continue
                sizes = packers.sizes(t)
                best = int(sizes.argmin())
                others = np.delete(sizes, best)
                sure = not len(others) or (others.min() - sizes[best]) / others.min() >= min_margin
                name = packers.names[best]
                # Four bytes saved count as one unit of log-odds.
                found.append((name if sure else None, name, float(1 / np.exp((sizes[best] - sizes) / 4).sum())))
            yield pd.DataFrame(found, columns=["lang", "closest", "score"])

    return identify(text)

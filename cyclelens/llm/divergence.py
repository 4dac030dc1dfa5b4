"""Audit how the sources of each language differ in their vocabulary.

Rare terms are left out by refining prefixes: a term can only be in enough documents if each of
its prefixes is, so prefixes are counted level by level, and the next level extends only those that
were kept. The terms that remain are counted per source, and sources are compared by exact
integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cyclelens.session import materialize

# Letters stay, A to Z in lower case, and so do all bytes of other alphabets; anything else parts terms.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
SCALE = 1_000_000_000  # shares are whole billionths
CHUNK_BYTES = 1 << 24  # text that a task counts at once
SENT_PREFIXES = 500_000  # most prefixes that are sent to every task
CELLS = 1 << 20  # sources times terms in one comparison
SOURCES = 256  # sources that one comparison sets against all others


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, pd.DataFrame]]:
    """Rows of one language each, with a bounded amount of text unless a single text is longer."""
    for batch in batches:
        batch["text"] = [t or b"" for t in batch["text"]]
        for lang, rows in batch.groupby("lang"):
            for _, part in rows.groupby(rows["text"].map(len).cumsum() // CHUNK_BYTES):
                yield lang, part


def _words(texts: pd.Series) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All texts in a row with terms parted by blanks, the start of every term, and the number of its text."""
    joined = b" ".join(texts).translate(LETTERS)
    letters = np.frombuffer(b" " + joined, np.uint8) != 32
    starts = np.flatnonzero(letters[1:] & ~letters[:-1])
    ends = np.cumsum([len(t) + 1 for t in texts])
    return joined, starts, np.searchsorted(ends, starts, side="right")


def _terms(joined: bytes) -> pa.LargeBinaryArray:
    """The terms of a text in which blanks part them, in order."""
    data = np.frombuffer(joined, np.uint8)
    letters = data != 32
    edges = np.diff(np.concatenate([[False], letters, [False]]).astype(np.int8))
    lengths = np.flatnonzero(edges < 0) - np.flatnonzero(edges > 0)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data[letters])])


def _first_bytes(joined: bytes, starts: np.ndarray, width: int) -> np.ndarray:
    """The first ``width`` bytes of every term, eight at most, as the high bytes of a number; shorter terms end in zeros."""
    data = np.frombuffer(joined + b" " * 8, np.uint8)
    number, inside = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    for i in range(width):
        own = data[starts + i]
        inside &= own != 32
        number |= (own * inside).astype(np.uint64) << np.uint64(56 - 8 * i)
    return number


def _tally(group: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every distinct group: one of its members, the documents with any, and the members. ``doc`` ascends."""
    if not len(group):
        return (np.empty(0, np.int64),) * 3
    order = np.argsort(group, kind="stable")
    group, doc = group[order], doc[order]
    other = np.concatenate([[True], group[1:] != group[:-1]])
    at = np.flatnonzero(other)
    docs = np.add.reduceat((other | np.concatenate([[True], doc[1:] != doc[:-1]])).astype(np.int64), at)
    return order[at], docs, np.diff(at, append=len(group))


def _counting(width: int | None, before: int, alive: Broadcast | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Counts the documents with each prefix of ``width`` bytes, or those with each whole term and its uses, by source.

    Terms count if their first ``before`` bytes are in ``alive``; all do if nothing was sent.
    ``shorter`` holds those bytes.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, rows in _chunks(batches):
            joined, starts, doc = _words(rows["text"])
            shorter = _first_bytes(joined, starts, before)
            stays = np.ones(len(starts), bool) if alive is None else np.isin(shorter, alive.value.get(lang, np.empty(0, np.uint64)))
            starts, doc, shorter = starts[stays], doc[stays], shorter[stays]
            if width is not None:
                prefix = _first_bytes(joined, starts, width)
                one, docs, _ = _tally(prefix, doc)
                yield pd.DataFrame({"lang": lang, "shorter": shorter[one].view(np.int64), "prefix": prefix[one].view(np.int64), "docs": docs})
                continue
            term = _terms(joined).filter(pa.array(stays)).dictionary_encode()
            number, known = term.indices.to_numpy().astype(np.int64), np.array([*term.dictionary.to_pylist(), None], object)
            source, names = pd.factorize(rows["source"])
            one, docs, uses = _tally(source[doc] * len(known) + number, doc)
            yield pd.DataFrame({
                "lang": lang, "shorter": shorter[one].view(np.int64), "source": names.to_numpy()[source[doc[one]]],
                "term": known[number[one]], "docs": docs, "uses": uses,
            })

    return count


def _texts(docs: DataFrame) -> DataFrame:
    named = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    return docs.select(named("lang"), named("source"), F.col("text").cast("binary").alias("text"))


def frequent_terms(docs: DataFrame, min_docs: int = 10, levels: tuple[int, ...] = (4, 8)) -> DataFrame:
    """(lang, source, term, uses): uses of the terms that ``min_docs`` documents of their language hold.

    ``levels`` are the prefix lengths in bytes, shortest first, eight at most. Prefixes that survive
    a level are sent to the tasks that count the next one, where they are few enough for that;
    otherwise the next level's counts are joined with them.
    """
    texts = _texts(docs)
    enough = F.col("docs") >= min_docs
    known, before = None, 0
    for width in [*levels, None]:
        few = known is not None and known.count() <= SENT_PREFIXES
        alive = None
        if few:
            found = known.toPandas().groupby("lang")["prefix"]
            alive = docs.sparkSession.sparkContext.broadcast({lang: part.to_numpy(np.int64).view(np.uint64) for lang, part in found})
        columns = "source string, term binary, docs bigint, uses bigint" if width is None else "prefix bigint, docs bigint"
        counts = texts.mapInPandas(_counting(width, before, alive), f"lang string, shorter bigint, {columns}")
        if known is not None and not few:
            counts = counts.join(known.select("lang", F.col("prefix").alias("shorter")), ["lang", "shorter"], "left_semi")
        if width is not None:
            known = materialize(counts.groupBy("lang", "prefix").agg(F.sum("docs").alias("docs")).where(enough).select("lang", "prefix"), "prefixes")
            before = width
    counts = materialize(counts.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses")), "terms")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(enough)
    return counts.join(kept.select("lang", "term"), ["lang", "term"], "left_semi").select("lang", "source", F.col("term").cast("string"), "uses")


def _share(uses: Column) -> Column:
    """A term's smoothed share of its group's uses, in billionths, rounded down, plus one."""
    wide = lambda c: c.cast("decimal(28,0)")
    return F.call_function("div", wide(uses + 2) * F.lit(SCALE).cast("decimal(10,0)"), F.greatest(wide(F.col("total") + 2 * F.col("n_terms")), wide(F.lit(1)))) + 1


def _distances(uses: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Distance of some sources to all sources of their language, over one block of terms."""
    place = {s: i for i, s in enumerate(groups["source"])}
    names = uses["term"].unique()
    column = {t: i for i, t in enumerate(names)}
    share = np.repeat(groups["absent"].to_numpy(np.int64)[:, None], len(names), axis=1)
    share[uses["source"].map(place).to_numpy(int), uses["term"].map(column).to_numpy(int)] = uses["share"]
    rows = []
    for i in np.flatnonzero(groups["asks"]):
        value = ((share[i] - share) ** 2 // (share[i] + share)).sum(1)
        rows.append(pd.DataFrame({"lang": groups["lang"], "source": groups["source"].iloc[i], "item": groups["source"], "value": value}).drop(groups.index[i]))
    return pd.concat(rows) if rows else pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets the sources of each language apart.

    Part ``pair`` gives each source its distance to every other source of the language, farthest
    first. Part ``term`` gives the ``top_terms`` terms that a source uses more than its language
    does, most telling first. With shares p and q in billionths, a term counts (p - q)² / (p + q),
    rounded down. Ties go by the item's bytes.

    ``docs`` has text, lang and source; a null counts as an empty string, every row as a document.
    Sources without frequent terms take part, with equal shares of all terms; where a language has
    no frequent term, all distances are 0.
    """
    uses = materialize(frequent_terms(docs, min_docs), "uses")
    whole = materialize(uses.groupBy("lang", "term").agg(F.sum("uses").alias("uses")), "vocabulary")
    groups = _texts(docs).select("lang", "source").distinct()
    groups = groups.join(uses.groupBy("lang", "source").agg(F.sum("uses").alias("total")), ["lang", "source"], "left").fillna(0, ["total"])
    sizes = whole.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("uses").alias("lang_total"))
    spread = groups.groupBy("lang").agg(F.count("*").alias("n_sources")).join(sizes, "lang", "left").fillna(0, ["n_terms", "lang_total"])
    blocks = F.greatest(F.ceil(F.col("n_terms") * F.col("n_sources") / CELLS), F.lit(1)).cast("int").alias("blocks")
    spread = spread.select("lang", "n_terms", "lang_total", blocks, F.ceil(F.col("n_sources") / SOURCES).cast("int").alias("slices"))
    groups = materialize(groups.join(spread, "lang").withColumn("absent", _share(F.lit(0))), "groups")

    shares = uses.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("uses")))
    shares = materialize(shares.select("lang", "source", "term", "share", "blocks", "slices"), "shares")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    slice_of = F.pmod(F.xxhash64("source"), F.col("slices"))
    asked = groups.withColumn("block", all_of("blocks")).withColumn("slice", all_of("slices")).withColumn("asks", slice_of == F.col("slice"))
    held = shares.withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int")).withColumn("slice", all_of("slices"))
    compared = (
        held.select("lang", "block", "slice", "source", "term", "share")
        .groupBy("lang", "block", "slice")
        .cogroup(asked.select("lang", "block", "slice", "source", "absent", "asks").groupBy("lang", "block", "slice"))
        .applyInPandas(_distances, "lang string, source string, item string, value bigint")
    )
    pairs = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    common = whole.join(spread.withColumnRenamed("lang_total", "total"), "lang").select("lang", "term", _share(F.col("uses")).alias("q"))
    p, q = F.col("share"), F.col("q")
    telling = shares.join(common, ["lang", "term"]).where(p > q)
    telling = telling.select("lang", "source", F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), p + q).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
    return ranked(pairs, "pair").union(ranked(telling, "term").where(F.col("rank") <= top_terms))

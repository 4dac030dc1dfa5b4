"""Remove boilerplate lines: lines that many different sites print around different text."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.session import materialize

LONG_LINE = 100
BLANKS = " \t\v\f\r"
SKETCH_ERROR = 0.1  # relative standard error of a sketch of sites


def _line_keys(text: Column) -> Column:
    """A hash of every line's trimmed text, in order."""
    return F.transform(F.split(text, "\n", -1), lambda line: F.xxhash64(F.trim(line)))


def _text_key(text: str) -> Column:
    return F.xxhash64(text, F.length(text))


def widely_printed(docs: DataFrame, text: str, site: str, min_sites: int) -> DataFrame:
    """(line, clear): lines, blank ones aside, that may be on ``min_sites`` sites; ``clear`` if they surely are.

    Each line has a HyperLogLog sketch of its sites, which the aggregation merges, so a line on every
    page costs no more than its sketch. Estimates are off by a tenth as a rule. A line is left out
    below half of ``min_sites`` and clear from twice as many: five times that error or more.
    """
    return (
        docs.where(F.col(site).isNotNull())
        .select(F.xxhash64(F.col(site).cast("string")).alias("site"), F.explode(F.split(F.col(text), "\n", -1)).alias("line"))
        .where(F.ltrim("line", F.lit(BLANKS)) != "")
        .select("site", F.xxhash64(F.trim("line")).alias("line"))
        .groupBy("line")
        .agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"))
        .where(F.col("sites") >= min_sites / 2)
        .select("line", (F.col("sites") >= 2 * min_sites).alias("clear"))
    )


def shared_lines_found(docs: DataFrame, text: str, site: str, min_sites: int) -> DataFrame:
    """(_text_key, _found): for each text, those of its lines that ``min_sites`` sites or more print.

    Lines whose sketch is near the threshold are decided by an exact count of their sites.
    """
    uses = (
        docs.where(F.col(text).isNotNull())
        .select(
            _text_key(text).alias("_text_key"),
            F.when(F.col(site).isNotNull(), F.xxhash64(F.col(site).cast("string"))).alias("site"),
            F.explode(F.array_distinct(_line_keys(F.col(text)))).alias("line"),
        )
        .join(widely_printed(docs, text, site, min_sites), "line")
    )
    uses = materialize(uses, "line-uses")
    counted = uses.where(~F.col("clear")).groupBy("line").agg(F.countDistinct("site").alias("sites"))
    too_few = counted.where(F.col("sites") < min_sites)
    return uses.join(too_few, "line", "left_anti").groupBy("_text_key").agg(F.collect_set("line").alias("_found"))


def _lines_found(docs: DataFrame, text: str, wanted: DataFrame) -> DataFrame:
    """(_text_key, _found): for each text with any of the ``wanted`` lines, those that it has."""
    return (
        docs.where(F.col(text).isNotNull())
        .select(_text_key(text).alias("_text_key"), F.explode(F.array_distinct(_line_keys(F.col(text)))).alias("line"))
        .join(wanted, "line", "left_semi")
        .groupBy("_text_key")
        .agg(F.collect_set("line").alias("_found"))
    )


def _likeness_key(line: str) -> str:
    """Equal for most edited copies of a long line: its longest word. A short line stands for itself."""
    return line if len(line) < LONG_LINE else max(line.split(), key=lambda word: (len(word), word))


def line_settings(text: str, keys: list[int], shared: set[int], min_own: float) -> dict[int, str]:
    """For each shared line of a text, what stands around it: the nearest lines that are not shared.

    ``keys`` holds the hash of every line. Where less than ``min_own`` of the text is its own, it is
    a copy of another text, and all its lines get one setting, which most such copies have in common.
    """
    lines = [(key, line.strip()) for key, line in zip(keys, text.split("\n")) if line.strip()]
    own = sum(len(line) for key, line in lines if key not in shared)
    if own == 0 or own < min_own * sum(len(line) for _, line in lines):
        return dict.fromkeys(shared, f"copy {min(shared)}")
    before: dict[int, str] = {}
    waiting: list[int] = []
    settings: dict[int, str] = {}
    last = ""
    for key, line in [*lines, (None, "")]:
        if key in shared:
            if key not in before:
                before[key] = last
                waiting.append(key)
            continue
        last = _likeness_key(line) if line else ""
        for key in waiting:
            settings[key] = f"{before[key]}\n{last}"
        waiting.clear()
    return settings


def boilerplate_lines(
    docs: DataFrame, text: str = "text", site: str = "source", min_sites: int = 8, min_variety: float = 0.5, min_own: float = 0.2
) -> DataFrame:
    """Hashes of lines found on ``min_sites`` sites or more, in as many different settings at least.

    A line's setting is the nearest text around it that is not itself shared by many sites, so all
    lines of a longer notice count alike. ``min_variety`` is the least share of settings among the
    different texts with the line. Copies of a text count once, and edited copies mostly have their
    setting in common: lines of copied documents are left to document deduplication.
    """

    @F.pandas_udf("array<struct<line:bigint,around:string>>")
    def settings(texts: pd.Series, keys: pd.Series, shared: pd.Series) -> pd.Series:
        found = (line_settings(t, k.tolist(), set(s.tolist()), min_own) for t, k, s in zip(texts, keys, shared))
        return pd.Series([[{"line": line, "around": around} for line, around in f.items()] for f in found])

    found = shared_lines_found(docs, text, site, min_sites)
    return (
        docs.select(F.col(text).alias("_text"), _text_key(text).alias("_text_key"))
        .join(found, "_text_key")
        .select("_text_key", F.explode(settings("_text", _line_keys(F.col("_text")), "_found")).alias("use"))
        .select("_text_key", "use.line", F.xxhash64("use.around").alias("around"))
        .distinct()
        .groupBy("line", "around")
        .count()
        .groupBy("line")
        .agg(F.sum("count").alias("texts"), F.count("*").alias("settings"))
        .where((F.col("settings") >= min_sites) & (F.col("settings") >= F.col("texts") * min_variety))
        .select("line")
    )


def drop_boilerplate_lines(docs: DataFrame, boilerplate: DataFrame, text: str = "text") -> DataFrame:
    """Every row with its boilerplate lines removed from ``text``, and their number in ``lines_removed``.

    The other lines keep their order and spelling. A null text stays null, and a text made of
    boilerplate only becomes empty; no row is dropped. Rows are matched by their text, so rows
    with equal or missing ids are handled alike. An input column named ``lines_removed`` is replaced.
    """
    found = _lines_found(docs, text, boilerplate)
    lines = F.split(F.col(text), "\n", -1)
    kept = F.filter(lines, lambda x: ~F.array_contains("_found", F.xxhash64(F.trim(x))))
    return (
        docs.withColumn("_text_key", _text_key(text))
        .join(found, "_text_key", "left")
        .withColumn("_kept", F.when(F.col("_found").isNotNull(), kept))
        .withColumn("lines_removed", F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).cast("int"))
        .withColumn(text, F.coalesce(F.array_join("_kept", "\n"), F.col(text)))
        .select(*[c for c in docs.columns if c.lower() != "lines_removed"], "lines_removed")
    )

"""Find secrets in texts: known forms by pattern, unknown ones by sliding-window entropy.

Everything is column expressions, so the scan runs inside Spark without Python workers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known forms of secrets: name, pattern, least length, and the group that length applies to.
KINDS = (
    ("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6, 2),
    ("access", r"(AKIA[A-Z0-9]+)", 20, 1),
    ("hex", r"((?<![0-9a-f])[0-9a-f]{24,})", 24, 1),
)
# Words of placeholders, and rows of the alphabet or digits: they end a run, and what stands beside them counts alone.
PLACEHOLDER = "(?i:example|placeholder|xxxx|abcdefgh|01234567)"
# Runs long enough to hold a key. An equals sign is padding at the end; elsewhere it parts a name from its value.
CANDIDATE = (
    rf"(?:(?<![A-Za-z0-9+/_-])|(?=[A-Za-z0-9+/_-]{{20}})(?<={PLACEHOLDER}))"
    rf"(?:(?!{PLACEHOLDER})[A-Za-z0-9+/_-]){{20,}}={{0,2}}"
)
WINDOW = 20
PIECE = 200  # windows that start in one piece of a run
# Bits per character a window must reach, by the characters its run is made of. Twenty random digits have about 3.
MIN_ENTROPY = (("^[0-9]+$", 2.8), ("^[0-9a-fA-F-]+$", 3.0), ("^[0-9a-z_-]+$|^[0-9A-Z_-]+$", 3.6), ("", 3.8))
# Runs that are harmless as a whole: UUIDs, dates and times, words joined by signs.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
    r"|^[0-9]{4}-[0-9]{2}-[0-9]{2}([T_-]?[0-9]{2}){0,3}([+-][0-9]{2,4}|[_-]?[0-9]{1,9})?Z?$"
    r"|^[/_+-]*([A-Z]?[a-z]+|[A-Z]+)([/_+-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4}))+[/_+-]*$"
)


def located(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches as (start, end, match), in code points, end exclusive.

    The pieces between the matches give their positions, so one running sum places them all.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    placed = F.aggregate(
        F.arrays_zip(found.alias("m"), F.slice(between, 1, F.size(found)).alias("gap")),
        F.struct(F.lit(0).alias("at"), none.alias("out")),
        lambda s, x: F.struct(
            (s["at"] + x["gap"] + F.length(x["m"])).alias("at"),
            F.array_append(
                s["out"],
                F.struct(
                    (s["at"] + x["gap"]).alias("start"),
                    (s["at"] + x["gap"] + F.length(x["m"])).alias("end"),
                    x["m"].alias("match"),
                ),
            ).alias("out"),
        ),
        lambda s: s["out"],
    )
    return F.when(F.regexp_like(text, F.lit(pattern)), placed).otherwise(none)


def _weight(n: Column) -> Column:
    """n log2 n, the part one character with n copies takes from a window's entropy."""
    return n * F.log2(F.greatest(n, F.lit(1)))


def hot_part(run: Column, least: Column, window: int = WINDOW) -> Column:
    """(first, last): offsets of the first and last window whose entropy reaches ``least``; nulls if none does.

    A long run is scanned in pieces, so time grows with its length. The window slides by one character. Only the counts of the character that leaves and the
    one that enters change, so each step updates the sum of n log2 n instead of counting anew.
    """

    def scan(pieces: Column, least: Column) -> Column:
        """Every piece with the start of the next one, so that each window lies whole in one of them."""
        beyond = lambda i: F.coalesce(F.substring(F.get(pieces, i + 1), 1, window - 1), F.lit(""))
        return F.transform(pieces, lambda piece, i: F.struct(
            (i * PIECE).alias("start"), _once(F.split(F.concat(piece, beyond(i)), ""), lambda chars: _hot_part(chars, least, window)).alias("hot")
        ))

    edge = lambda pick, found, name: pick(F.transform(found, lambda x: x["start"] + x["hot"][name])).alias(name)
    pieces = F.regexp_extract_all(run, F.lit(f"(.{{1,{PIECE}}})"), F.lit(1))
    scanned = _once(least, lambda bits: _once(pieces, lambda p: scan(p, bits)))
    return _once(scanned, lambda found: F.struct(edge(F.array_min, found, "first"), edge(F.array_max, found, "last")))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out a single time, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hot_part(chars: Column, least: Column, window: int) -> Column:
    copies = lambda part, c: F.size(F.filter(part, lambda x: x == c))
    first = F.slice(chars, 1, window)
    start = F.aggregate(F.array_distinct(first), F.lit(0.0), lambda s, c: s + _weight(copies(first, c)))
    is_hot = lambda s: F.log2(F.lit(window)) - s / window >= least
    none = F.lit(None).cast("int")

    def slide(state: Column, i: Column) -> Column:
        stays = F.slice(chars, i + 1, window - 1)
        out, into = copies(stays, F.get(chars, i - 1)), copies(stays, F.get(chars, i + window - 1))
        total = state["sum"] - _weight(out + 1) + _weight(out) + _weight(into + 1) - _weight(into)
        return F.struct(
            total.alias("sum"),
            F.coalesce(state["first"], F.when(is_hot(total), i)).alias("first"),
            F.when(is_hot(total), i).otherwise(state["last"]).alias("last"),
        )

    steps = F.when(F.size(chars) > window, F.sequence(F.lit(1), F.size(chars) - window)).otherwise(
        F.array().cast("array<int>")
    )
    opening = F.when((F.size(chars) >= window) & is_hot(start), F.lit(0)).otherwise(none)
    return F.aggregate(
        steps,
        F.struct(start.alias("sum"), opening.alias("first"), opening.alias("last")),
        slide,
    )


def _entropy_spans(text: Column) -> Column:
    """Parts of long runs that look random and are not on the allow list, as (start, order, end, kind)."""
    least = lambda run: F.coalesce(*[F.when(run.rlike(form), F.lit(bits)) for form, bits in MIN_ENTROPY])
    runs = F.filter(located(text, CANDIDATE), lambda x: ~x["match"].rlike(ALLOWED))
    parts = F.transform(runs, lambda x: F.struct(x["start"].alias("start"), hot_part(x["match"], least(x["match"])).alias("hot")))
    return F.transform(
        F.filter(parts, lambda x: x["hot"]["first"].isNotNull()),
        lambda x: F.struct(
            (x["start"] + x["hot"]["first"]).alias("start"),
            F.lit(len(KINDS)).alias("order"),
            (x["start"] + x["hot"]["last"] + WINDOW).alias("end"),
            F.lit("entropy").alias("kind"),
        ),
    )


def _known_spans(text: Column, order: int) -> Column:
    kind, pattern, least, group = KINDS[order]
    long_enough = lambda x: F.length(F.regexp_extract(x["match"], pattern, group)) >= least
    return F.transform(
        F.filter(located(text, pattern), long_enough),
        lambda x: F.struct(x["start"].alias("start"), F.lit(order).alias("order"), x["end"].alias("end"), F.lit(kind).alias("kind")),
    )


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets`` to every row: array of (start, order, end, kind), by start and then kind.

    Kinds are ``assign`` (a named credential and its value), ``access`` (cloud access keys),
    ``hex`` (long hexadecimal runs) and ``entropy`` (the random-looking part of any other long
    run). Entropy spans that overlap a known form are left out; the known form stands for them.
    A null or empty text has no secrets. Repeated rows stay, each with its own spans. Other
    columns are kept; an existing column named ``secrets`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    known = docs.withColumn("secrets", F.concat(*[_known_spans(whole, k) for k in range(len(KINDS))]))
    clear = lambda x: ~F.exists(F.col("secrets"), lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    return known.withColumn("secrets", F.array_sort(F.concat("secrets", F.filter(_entropy_spans(whole), clear))))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ","
    )

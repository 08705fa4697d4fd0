"""Finding secrets: patterns of known forms, and character models for random-looking strings.

Three patterns find values that are named as secrets, access keys and long hex strings. Beyond them,
two first-order Markov models of characters are trained from labelled samples, one on random strings
and one on ordinary identifiers. A candidate string is reported when the log-likelihood ratio of the
two models is above a margin.

Positions are code points, the end exclusive. A NULL text is empty and holds no secrets. Rows are
scanned one by one, so repeated rows and identifiers get equal results. Texts are scanned whole, whatever their
length. An empty table gives an empty result, and a column with the name of the result is replaced.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.llm.text import whole_text

#: Kinds of secrets of a known form. An assigned value counts from :data:`SHORTEST_ASSIGNED` on.
PATTERNS = {
    "assign": r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
SHORTEST_ASSIGNED = 6
#: Strings that the character models judge: long enough, with letters and digits mixed.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Least log-likelihood ratio (natural) per character transition, and in total, of a reported string.
MARGIN_PER_CHARACTER, MARGIN = 0.3, 8.0
#: Marks around matches; a text's own marks are read as another control character.
OPEN, OTHER = "\x01", "\x02"


#: Kinds in the order in which spans with one start are listed.
KINDS = [*PATTERNS, "random"]
_MATCHES = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def counts(kind: str) -> Callable[[Column], Column]:
    """Tells whether a match of :data:`PATTERNS` counts: an assigned value has to be long enough."""
    if kind != "assign":
        return lambda value: F.lit(True)
    return lambda value: F.length(F.regexp_extract(value, PATTERNS["assign"], 1)) >= SHORTEST_ASSIGNED


def parts(text: Column, pattern: str) -> Column:
    """The text cut at the leftmost non-overlapping matches: every second part is a match."""
    own = F.translate(text, OPEN, OTHER)
    return F.split(F.regexp_replace(own, f"({pattern})", f"{OPEN}$1{OPEN}"), OPEN, -1)


def pattern_matches(text: Column, kind: str, pattern: str) -> Column:
    """Array of (start, rank, end, kind, value) of the matches.

    The place of a match follows from the lengths of the parts before it. They are added up in short runs of
    parts first, so that the time doesn't grow with the square of the number of matches.
    """
    none = F.array().cast(_MATCHES)

    def located(run: Column, at: Column) -> Column:
        start = F.struct(at.alias("at"), F.lit(False).alias("inside"), none.alias("found"))

        def add(s: Column, part: Column) -> Column:
            end = s["at"] + F.length(part)
            match = F.struct(s["at"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                             F.lit(kind).alias("kind"), part.alias("value"))
            found = F.when(s["inside"], F.concat(s["found"], F.array(match).cast(_MATCHES))).otherwise(s["found"])
            return F.struct(end.alias("at"), (~s["inside"]).alias("inside"), found.alias("found"))

        return F.aggregate(run, start, add, lambda s: s["found"])

    def in_runs(cut: Column) -> Column:
        length = (2 * F.ceil(F.cbrt(F.size(cut)) / 2)).cast("int")  # even, so that a run starts outside a match
        runs = F.transform(F.sequence(F.lit(1), F.size(cut), length), lambda i: F.slice(cut, i, length))
        return bound(runs, lambda r: F.flatten(F.zip_with(
            r, F.aggregate(r, F.array(F.lit(0)), lambda at, run: F.concat(
                at, F.array(F.element_at(at, -1) + F.length(F.array_join(run, ""))))),
            lambda run, at: F.when(run.isNotNull(), located(run, at)).otherwise(none))))

    return F.when(F.regexp_like(text, F.lit(pattern)), bound(parts(text, pattern), in_runs)).otherwise(none)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def replaced(text: Column, pattern: str, chosen: Callable[[Column], Column], mark: Callable[[Column], Column]) -> Column:
    """``text`` with the chosen matches of ``pattern`` replaced by their ``mark``."""
    def changed(text: Column) -> Column:
        return F.array_join(F.transform(parts(text, pattern), lambda part, i: F.when(
            (i % 2 == 1) & chosen(part), mark(part)).otherwise(part)), "")

    return bound(text, lambda t: F.when(F.regexp_like(t, F.lit(pattern)), changed(t)).otherwise(t))


def known_secrets(text: Column) -> Column:
    """Matches of :data:`PATTERNS`, by start and then in the order of kinds."""
    def found(kind: str) -> Column:
        return F.filter(pattern_matches(text, kind, PATTERNS[kind]), lambda m: counts(kind)(m["value"]))

    return F.sort_array(F.concat(*map(found, PATTERNS)))


def labelled_strings(docs: DataFrame, text: str, most_docs: int = 20_000) -> DataFrame:
    """(value, random): samples for :func:`fit_character_models` from about ``most_docs`` texts.

    Access keys, hex strings and assigned values with digits are samples of random strings; the other
    words of at least six characters are ordinary identifiers.
    """
    share = min(1.0, most_docs / max(1, docs.count()))
    texts = (docs.select(whole_text(F.col(text)).alias("text"))
             .where(F.xxhash64("text").cast("double") <= (2 * share - 1) * 2.0 ** 63))
    secrets = (texts.select(F.explode_outer(known_secrets(F.col("text"))).alias("m"))
               .select(F.when(F.col("m.kind") == "assign", F.regexp_extract("m.value", PATTERNS["assign"], 1))
                       .otherwise(F.col("m.value")).alias("value"))
               .where(F.regexp_like("value", F.lit("[0-9]"))).withColumn("random", F.lit(True)))
    words = (texts.select(F.explode_outer(F.split("text", r"[^A-Za-z0-9+/_-]+")).alias("value"))
             .where((F.length("value") >= 6) & ~F.regexp_like("value", F.lit("[0-9].*[A-Za-z]|[A-Za-z].*[0-9]")))
             .withColumn("random", F.lit(False)))
    return secrets.unionByName(words)


def fit_character_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character transition, random strings against identifiers.

    ``samples`` has the columns value and random. The result is a square matrix over
    :data:`ALPHABET` in one list, row by row; its size does not depend on the samples.
    """
    n = len(ALPHABET)
    place = F.sequence(F.lit(1), F.length("value") - 1)
    pairs = F.when(F.length("value") > 1, F.transform(place, lambda i: F.substring("value", i, F.lit(2))))
    counts = {(r.random, r.pair): r.n for r in (
        samples.select("random", F.explode_outer(pairs).alias("pair"))
        .where(F.regexp_like("pair", F.lit("^[A-Za-z0-9+/_-]{2}$")))
        .groupBy("random", "pair").agg(F.count("*").alias("n")).collect())}
    ratios = []
    for a in ALPHABET:
        rows = [[counts.get((random, a + b), 0) + 0.5 for b in ALPHABET] for random in (True, False)]
        totals = [sum(row) for row in rows]
        ratios += [math.log(rows[0][j] / totals[0]) - math.log(rows[1][j] / totals[1]) for j in range(n)]
    return ratios


def log_likelihood_ratio(value: Column, ratios: list[float]) -> Column:
    """Sum of the transition ratios over the characters of ``value``, all of the alphabet."""
    table, n = F.lit(ratios), len(ALPHABET)
    places = F.transform(F.array_remove(F.split(value, ""), ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return bound(places, lambda p: F.aggregate(
        F.sequence(F.lit(2), F.size(p)), F.lit(0.0),
        lambda s, i: s + F.element_at(table, (F.element_at(p, i - 1) - 1) * n + F.element_at(p, i))))


def is_random(value: Column, ratios: list[float]) -> Column:
    return log_likelihood_ratio(value, ratios) > F.greatest(F.lit(MARGIN), F.length(value) * MARGIN_PER_CHARACTER)


def find_secrets(docs: DataFrame, text: str, ratios: list[float], out: str = "secrets") -> DataFrame:
    """``docs`` with ``out``: the sorted array of (start, rank, end, kind, value) of all secrets.

    Strings found by the character models have the kind ``random``. They are sought in what the known secrets
    leave of the text, so no two kinds report the same characters for it.
    """
    whole = rest = whole_text(F.col(text))
    for kind, pattern in PATTERNS.items():
        rest = replaced(rest, pattern, counts(kind), lambda v: F.repeat(F.lit(OTHER), F.length(v)))
    df = docs.withColumn("_known", known_secrets(whole)).withColumn("_rest", rest).withColumn(
        "_candidates", pattern_matches(F.col("_rest"), "random", CANDIDATE))
    return df.withColumn(out, F.sort_array(F.concat("_known", F.filter(
        "_candidates", lambda m: is_random(m["value"], ratios))))).drop("_known", "_rest", "_candidates")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")


def redact(text: Column, ratios: list[float], mark: str = "[secret]") -> Column:
    """``text`` with every secret replaced by ``mark``; a text without secrets stays as it is."""
    for kind, pattern in PATTERNS.items():
        text = replaced(text, pattern, counts(kind), lambda v: F.lit(mark))
    return replaced(text, CANDIDATE, lambda v: is_random(v, ratios), lambda v: F.lit(mark))

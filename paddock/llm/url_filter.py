"""Allow or block web addresses: by rules where one fits, else by how the address is spelt.

Two character models learn how allowed and blocked addresses are spelt from those
that a rule decides. The chance of a character depends on up to three characters
before it. Every context seen counts, however rare, and every longer context is
smoothed with the next shorter one. An undecided address is judged by the
difference of both models' log-likelihood per character.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import stored

#: (verdict, host and path): a rule fits its host, all subdomains, and every path that starts like its own.
RULES = (
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
)
ORDER = 3
LETTERS = "abcdefghijklmnopqrstuvwxyz0123456789.-_/~$"
SMOOTHING = 4.0
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty for a null or an address without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _CAPITALS, _CAPITALS.lower()), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``verdict`` and ``rule`` of the longest rule that fits, or null."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = rule.partition("/")
        here = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        fits.append(F.when(here, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits)


def _grams(spelt: Column) -> Column:
    """Each character with the three before it."""
    padded = F.concat(F.lit("^" * ORDER), spelt, F.lit("$"))
    return F.explode(F.transform(F.sequence(F.lit(1), F.length(padded) - ORDER), lambda i: F.substring(padded, i, F.lit(ORDER + 1))))


def log_ratios(taught: DataFrame) -> DataFrame:
    """How much likelier a character is after a context in allowed than in blocked addresses: ``gram``, ``ratio``.

    ``taught`` has ``spelt`` and ``allowed``. The last character of ``gram`` follows
    the others. The table has every context seen, each with every character, and
    grows with the input.
    """
    counts = stored(
        taught.select("allowed", _grams(F.col("spelt")).alias("gram")).groupBy("gram")
        .agg(F.sum(F.col("allowed").cast("long")).alias("yes"), F.sum(1 - F.col("allowed").cast("long")).alias("no")),
        "grams",
    )
    letters = F.explode(F.split(F.lit(LETTERS), "")).alias("letter")
    shorter = None
    levels = []
    for size in range(ORDER + 1):
        seen = counts.groupBy(F.substring("gram", ORDER + 1 - size, size + 1).alias("gram")).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        context = F.substring("gram", 1, size).alias("context")
        held = seen.groupBy(context).agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
        level = held.select("*", letters).withColumn("gram", F.concat("context", "letter")).join(seen, "gram", "left")
        if shorter is None:
            level = level.withColumns({"p_yes": F.lit(1.0 / len(LETTERS)), "p_no": F.lit(1.0 / len(LETTERS))})
        else:
            level = level.withColumn("tail", F.substring("gram", 2, size)).join(shorter, "tail")
        chance = {
            f"p_{k}": (F.coalesce(k, F.lit(0)) + SMOOTHING * F.col(f"p_{k}")) / (F.col(f"all_{k}") + SMOOTHING) for k in ("yes", "no")
        }
        level = stored(level.select("gram", *[c.alias(k) for k, c in chance.items()]), "level")
        levels.append(level)
        shorter = level.withColumnRenamed("gram", "tail")
    return reduce(DataFrame.unionByName, levels).select("gram", (F.log("p_yes") - F.log("p_no")).alias("ratio"))


def spelling_scores(texts: DataFrame, ratios: DataFrame) -> DataFrame:
    """The mean log-ratio over the characters of each different ``spelt`` text.

    The longest known context of each different gram is looked up once, so the
    characters of all texts are joined only once.
    """
    numbered = stored(texts.select("spelt").distinct().withColumn("text", F.monotonically_increasing_id()), "spelt")
    grams = numbered.select("text", _grams(F.col("spelt")).alias("full"))
    found = grams.select("full").distinct()
    for size in range(ORDER + 1, 0, -1):
        part = ratios.select(F.col("gram").alias(f"g{size}"), F.col("ratio").alias(f"r{size}"))
        found = found.join(part, F.substring("full", ORDER + 2 - size, size) == F.col(f"g{size}"), "left")
    best = F.coalesce(*[f"r{size}" for size in range(ORDER + 1, 0, -1)], F.lit(0.0))
    scores = grams.join(stored(found.select("full", best.alias("ratio")), "ratios"), "full").groupBy("text").agg(F.avg("ratio").alias("score"))
    return numbered.join(scores, "text").select("spelt", "score")


def calibrate(judged: DataFrame) -> float:
    """The score from which on to allow: where the errors on allowed and on blocked addresses add up to the least.

    ``judged`` has ``score`` and ``allowed``. Scores are counted in steps of 0.01
    between -5 and 5, so at most a thousand rows are looked at.
    """
    step = F.round(F.least(F.greatest("score", F.lit(-5.0)), F.lit(5.0)) * 100).cast("int").alias("step")
    rows = judged.groupBy(step).agg(F.sum(F.col("allowed").cast("long")).alias("yes"), F.count("*").alias("n")).orderBy("step").collect()
    yes, no = sum(r["yes"] for r in rows), sum(r["n"] - r["yes"] for r in rows)
    if not yes or not no:
        return 0.0
    lost, passed, best, at, last = 0, no, 1.0, rows[0]["step"], rows[0]["step"]
    for r in rows:
        if lost / yes + passed / no < best:
            best, at = lost / yes + passed / no, (last + r["step"]) / 2
        last = r["step"]
        lost, passed = lost + r["yes"], passed - (r["n"] - r["yes"])
    return at / 100


def filter_urls(pages: DataFrame, url_col: str = "url", rules: Sequence[tuple[str, str]] = RULES, keep: Sequence[str] | None = None) -> DataFrame:
    """Judge every address: the struct ``row``, ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block).

    ``row`` holds the columns in ``keep``, all by default. The longest rule that
    fits decides, and ``rule`` names it; it is null where the spelling decides.
    Without rules that allow some and block other addresses nothing can be
    learned, and every undecided address is allowed.
    """
    host, path = host_and_path(F.col(f"`{url_col}`").cast("string"))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in (pages.columns if keep is None else keep)]).alias("row"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    other = f"[^{LETTERS[:-2].replace('-', '')}-]"
    rows = stored(rows.withColumn("spelt", F.regexp_replace(F.lower(F.concat("host", "path")), other, "~")), "addresses")
    taught = rows.where("found is not null").select("spelt", (F.col("found.verdict") == "allow").alias("allowed"))
    scores = stored(spelling_scores(rows, log_ratios(taught)), "scores")
    least = calibrate(taught.join(scores, "spelt"))
    judged = F.coalesce("found.verdict", F.when(F.col("score") >= least, "allow").otherwise("block"))
    return rows.join(scores, "spelt").select("row", "host", "path", F.col("found.rule").alias("rule"), "score", judged.alias("verdict"))

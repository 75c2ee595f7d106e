"""Accept or reject web addresses by rules, and by a character model where no rule fits.

Two variable-order Markov models predict each character of an address from those before
it: one learnt from the addresses that rules allow, one from those they block. An address
is accepted if the first model explains it better, per character, by a calibrated margin.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.llm.graph import saved
from tickstack.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host and start of path, and the verdict for addresses below them.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://`` or for null."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)", 1), F.lit(""))
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """Longest rule whose host is ``host`` or a parent domain of it and whose path starts
    ``path``; null if none."""
    fits = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def _positions(rows: DataFrame, keep: list[str], order: int) -> DataFrame:
    """For each character of ``address`` the ``gram`` of ``order`` + 1 characters that ends with it.
    The start is padded, so that the first characters have contexts too."""
    padded = F.concat(F.lit("\n" * order), "address")
    at = rows.where("address != ''").select(*keep, padded.alias("padded"), F.explode(F.sequence(F.lit(1), F.length("address"))).alias("at"))
    return at.select(*keep, F.substring("padded", F.col("at"), F.lit(order + 1)).alias("gram"))


def _endings(order: int) -> Column:
    """The last characters of ``gram``, 1 to ``order`` + 1 of them."""
    return F.explode(F.array(*[F.expr(f"right(gram, {n + 1})") for n in range(order + 1)]))


def fit(rows: DataFrame, order: int = 4, weight: float = 4.0) -> DataFrame:
    """Model from ``rows`` with the columns ``address`` and ``accepted``: columns ``gram`` and
    ``gain``, the change in the log-likelihood ratio of the gram's last character that
    knowing the gram's first character brings.

    An address's ratio is thus the sum over all its grams that the model has. A context's
    estimate is smoothed towards that of the next shorter one, which counts as ``weight``
    observations. The model has every gram, however rare, so it grows with the addresses.
    """
    longest = _positions(rows, ["accepted"], order).groupBy("gram").agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    counts = longest.select(_endings(order).alias("gram"), "yes", "no").groupBy("gram").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    counts = saved(counts)
    total = counts.where(F.length("gram") == 1).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")).first()
    if not total["yes"] or not total["no"]:
        return counts.select("gram", F.lit(0.0).alias("gain")).limit(0)
    # Contexts are counted by the grams that continue them.
    contexts = counts.groupBy(F.expr("left(gram, length(gram) - 1)").alias("context")).agg(
        F.sum("yes").alias("context_yes"), F.sum("no").alias("context_no")
    )
    counts = saved(counts.withColumn("context", F.expr("left(gram, length(gram) - 1)")).join(contexts, "context"))
    one_of = F.lit(1 / 256)
    model = None
    for length in range(1, order + 2):
        level = counts.where(F.length("gram") == length).withColumn("shorter", F.expr("substring(gram, 2)"))
        if model is None:
            level = level.withColumns({"p_yes": one_of, "p_no": one_of, "ratio": F.lit(0.0)})
        else:
            known = model[-1].select(F.col("gram").alias("shorter"), F.col("yes_p").alias("p_yes"), F.col("no_p").alias("p_no"), F.col("new_ratio").alias("ratio"))
            level = level.join(known, "shorter")
        level = level.select(
            "gram",
            ((F.col("yes") + weight * F.col("p_yes")) / (F.col("context_yes") + weight)).alias("yes_p"),
            ((F.col("no") + weight * F.col("p_no")) / (F.col("context_no") + weight)).alias("no_p"),
            "ratio",
        ).withColumn("new_ratio", F.log(F.col("yes_p") / F.col("no_p")))
        model = [*(model or []), saved(level)]
    return reduce(DataFrame.union, model).select("gram", (F.col("new_ratio") - F.col("ratio")).alias("gain"))


def score(rows: DataFrame, key: str, model: DataFrame, order: int = 4) -> DataFrame:
    """``key``, address and ``score``: the log-likelihood ratio of ``address`` per character.

    Each distinct gram is looked up once, however many addresses have it. Addresses without any
    character that the model knows are left out."""
    positions = _positions(rows, [key, "address"], order)
    endings = positions.select("gram").distinct().select(F.col("gram").alias("longest"), _endings(order).alias("gram"))
    ratios = endings.join(model, "gram").groupBy("longest").agg(F.sum("gain").alias("ratio")).withColumnRenamed("longest", "gram")
    return positions.join(ratios, "gram").groupBy(key, "address").agg((F.sum("ratio") / F.first(F.length("address"))).alias("score"))


def threshold(scores: DataFrame) -> float:
    """Score that best tells ``accepted`` addresses from others, both kinds weighing the same.

    Scores are counted in steps of 0.01, so the driver sees a small table."""
    steps = scores.groupBy(F.round("score", 2).alias("step")).agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")
    ).orderBy("step").collect()
    yes, no = sum(row["yes"] for row in steps) or 1, sum(row["no"] for row in steps) or 1
    best, at, balance = 0.0, 0.0, 0.0
    for here, after in zip(steps, [*steps[1:], None]):
        balance += here["no"] / no - here["yes"] / yes
        if after and balance > best:
            best, at = balance, (here["step"] + after["step"]) / 2
    return at


def judge(df: DataFrame, key: str, url: str, rules: dict[str, str]) -> DataFrame:
    """``key``, host, path, rule and verdict (``allow`` or ``block``) of every row of ``df``.

    Rules decide where one fits. They also give the model its examples: four fifths of the
    distinct addresses to learn from, the rest to calibrate the threshold. Without examples
    of both kinds, addresses that no rule covers are allowed; so are null and empty ones.
    """
    host, path = host_and_path(F.col(url))
    parsed = df.select(F.col(key), host.alias("host"), path.alias("path"))
    rule = matching_rule(F.col("host"), F.col("path"), list(rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    ruled = parsed.withColumn("rule", rule).withColumn("verdict", verdicts[F.col("rule")])
    addresses = saved(
        ruled.select(F.concat("host", "path").alias("address"), (F.col("verdict") == "allow").alias("accepted")).where("address != ''").distinct()
    )
    held_out = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    model = saved(fit(addresses.where(F.col("accepted").isNotNull() & ~held_out)))
    scored = saved(score(addresses.where(F.col("accepted").isNull() | held_out), "accepted", model))
    limit = threshold(scored.where(F.col("accepted").isNotNull()))
    rejected = scored.where(F.col("accepted").isNull() & (F.col("score") < limit)).select("address", F.lit(True).alias("rejected"))
    # Only rows without a rule are looked up; the others would share one empty key.
    open_rows = ruled.where("verdict IS NULL").withColumn("address", F.concat("host", "path")).join(rejected, "address", "left")
    judged = open_rows.withColumn("verdict", F.when(F.col("rejected"), "block").otherwise("allow"))
    columns = [key, "host", "path", "rule", "verdict"]
    return ruled.where("verdict IS NOT NULL").select(*columns).union(judged.select(*columns))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the address of every page: page_id, host, path, rule and verdict."""
    return judge(spark.read.parquet(table_path(tables_dir, "pages")), "page_id", "url", URL_RULES)

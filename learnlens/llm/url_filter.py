"""Verdicts on page addresses: host and path rules, and gradient-boosted trees for the rest.

The trees see the form of the address: its length, depth, share of digits,
character entropy and number of parameters. They also see how often labelled
addresses with the same suffix of the path (such as ``.html``) were blocked. How often
a domain was blocked is no feature: the labels come from rules for parts of domains,
and such a count would carry each rule over to the whole domain.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["_url_chars", "_host_chars", "_depth", "_host_labels", "_digit_ratio", "_entropy", "_n_parameters", "_suffix_blocked"]
#: A labelled address is described by the suffix statistic of the other folds, so that its own label isn't part of it.
FOLDS = 5
#: Imagined addresses at the overall rate, which keep rare suffixes near it.
PRIOR_URLS = 10


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add host (A-Z in lower case) and path; both are empty for a null address or one without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return pages.withColumn("host", F.translate(part(1), UPPER, LOWER)).withColumn("path", part(2))


def matching_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits host and path, and its verdict; null where none fits.

    A rule such as ``example.net/en/`` fits the host and all its subdomains if the
    path starts with the rule's. ``rules`` maps each to ``allow`` or ``block``.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # the last that fits decides
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        name = F.when(fits, F.lit(rule)).otherwise(name)
        verdict = F.when(fits, F.lit(rules[rule])).otherwise(verdict)
    return name, verdict


def with_lexical_features(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add the features that need only the address itself, and the suffix of its path: a file extension, ``/`` or nothing."""
    text = F.coalesce(F.col(url), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    count = lambda what: F.length(F.regexp_replace(text, what, ""))
    # Entropy over the distinct characters, each counted by what is left without it.
    entropy = F.expr(f"""aggregate(array_distinct(split(coalesce(`{url}`, ''), '')), 0D, (sum, c) ->
        sum - CASE WHEN c = '' THEN 0D ELSE (length(`{url}`) - length(replace(`{url}`, c, ''))) / length(`{url}`)
            * log2((length(`{url}`) - length(replace(`{url}`, c, ''))) / length(`{url}`)) END)""")
    return (pages.withColumn("_url_chars", F.length(text).cast("double"))
            .withColumn("_host_chars", F.length("host").cast("double"))
            .withColumn("_depth", F.length(F.regexp_replace("path", "[^/]", "")).cast("double"))
            .withColumn("_host_labels", F.size(F.split("host", r"\.")).cast("double"))
            .withColumn("_digit_ratio", count("[^0-9]") / size)
            .withColumn("_entropy", entropy)
            .withColumn("_n_parameters", count("[^=]").cast("double"))
            .withColumn("_suffix", F.lower(F.regexp_extract("path", r"(/|\.[A-Za-z0-9]{1,8})$", 1))))


def with_suffix_statistic(pages: DataFrame, labelled: DataFrame, prior: float) -> DataFrame:
    """Add the share of blocked addresses among the ``labelled`` ones with the same suffix, for labelled ones among those of other folds."""
    folds = labelled.groupBy("_suffix", "_fold").agg(F.sum("label").alias("_blocked"), F.count("label").alias("_n"))
    whole = folds.groupBy("_suffix").agg(F.sum("_blocked").alias("_all_blocked"), F.sum("_n").alias("_all"))
    share = lambda blocked, n: ((blocked + PRIOR_URLS * prior) / (n + PRIOR_URLS)).alias("_suffix_blocked")
    others = folds.join(whole, "_suffix").select(
        "_suffix", "_fold", share(F.col("_all_blocked") - F.col("_blocked"), F.col("_all") - F.col("_n")))
    every = whole.select("_suffix", F.lit(-1).alias("_fold"), share(F.col("_all_blocked"), F.col("_all")))
    return pages.join(others.unionByName(every), ["_suffix", "_fold"], "left").fillna(prior, ["_suffix_blocked"])


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", max_training_urls: int = 100_000,
               trees: int = 12, depth: int = 4) -> DataFrame:
    """Add host, path, rule, verdict (allow or block) and block_score.

    Addresses that a rule decides are the labelled ones. The suffix statistic covers all of them. The trees are trained on at
    most about ``max_training_urls``, chosen by hash, and judge every address that no rule fits. If the labelled addresses
    don't hold both verdicts, there is nothing to learn and the rest gets the one
    they hold, or allow. Null and malformed addresses have an empty host and path
    and are judged like any other; repeated rows get the same verdict. Earlier
    columns with the names of added ones are replaced.
    """
    known = with_host_and_path(pages, url)
    name, verdict = matching_rule(rules)
    judged = with_lexical_features(known.withColumn("rule", name).withColumn("_given", verdict), url)
    fold = F.pmod(F.xxhash64(F.lit("fold"), F.col(url)), F.lit(FOLDS)).cast("int")
    judged = judged.withColumn("_fold", F.when(F.col("_given").isNull(), F.lit(-1)).otherwise(fold))
    labelled = judged.where(F.col("_given").isNotNull()).withColumn("label", (F.col("_given") == "block").cast("double"))
    totals = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}  # two rows
    if len(totals) < 2:
        only = F.lit("block" if 1.0 in totals else "allow")
        return (judged.withColumn("verdict", F.coalesce("_given", only))
                .withColumn("block_score", (F.col("verdict") == "block").cast("double"))
                .drop("_given", "_suffix", "_fold", *FEATURES))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    full = lambda rows: assembler.transform(with_suffix_statistic(rows, labelled, totals[1.0] / sum(totals.values())))
    rate = min(1.0, max_training_urls / sum(totals.values()))
    chosen = labelled.where(F.pmod(F.xxhash64(url), F.lit(1 << 20)) < rate * (1 << 20))
    model = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=trees, maxDepth=depth, seed=7,
                          predictionCol="_prediction").setRawPredictionCol("_raw").setProbabilityCol("_probability"
                          ).fit(full(chosen).select("_features", "label"))
    score = vector_to_array("_probability")[1]
    out = (model.transform(full(judged)).withColumn("block_score", score)
           .withColumn("verdict", F.coalesce("_given", F.when(F.col("_prediction") == 1, "block").otherwise("allow"))))
    return out.drop("_given", "_suffix", "_fold", "_features", "_raw", "_probability", "_prediction", *FEATURES)

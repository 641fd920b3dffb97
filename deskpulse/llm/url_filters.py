"""Allow or block pages by their address.

Fixed rules decide the addresses that they fit. For all others, a tree of path
templates per host learns from labelled addresses. Path segments that few
addresses share become wildcards, branches whose labels are spread alike are
merged, and a template is rejected if most of its labelled addresses are bad.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.batches import add_columns
from deskpulse.session import run_folder

# (verdict, host, path): fits the host with its subdomains and paths that begin so.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"),
         ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))

# A segment stays as it is if at least two addresses and this share of its
# siblings have it, so no branching has more than 20 such segments.
MIN_SHARE = 0.05
# Templates tell this many segments apart; what follows belongs together.
MAX_DEPTH = 6
# Largest chi-square distance of branches to merge: chance explains half of such.
MAX_DISTANCE = 1.4
# A template counts as if it had one more good and one more bad address.
MIN_PURITY = 0.8


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in small letters) and path of an address; empty if it has none."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase,
                       string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def rule_for(rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct with its
    ``rule`` and ``verdict``; null if none fits. Of equally long ones the
    longer host wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = (((F.col("host") == host) | F.col("host").endswith("." + host))
                & F.col("path").startswith(path))
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def merge_branches(branches: list[dict]) -> list[str]:
    """A common name for branches of one parent whose addresses are labelled alike.

    Each branch joins the nearest group found so far, largest branches first,
    or opens a group of its own.
    """
    counts = np.array([[b["bad"], b["good"], b["unlabelled"]] for b in branches], float)
    groups: list[list[int]] = []
    for i in sorted(range(len(branches)), key=lambda i: (-counts[i].sum(), branches[i]["segment"])):
        distances = []
        for group in groups:
            both = np.stack([counts[group].sum(0), counts[i]])
            expected = both.sum(1, keepdims=True) * both.sum(0) / both.sum()
            distances.append(((both - expected) ** 2 / np.maximum(expected, 1e-9)).sum())
        if distances and min(distances) <= MAX_DISTANCE:
            groups[int(np.argmin(distances))].append(i)
        else:
            groups.append([i])
    names = [""] * len(branches)
    for group in groups:
        name = "|".join(sorted(branches[i]["segment"] for i in group))
        for i in group:
            names[i] = name
    return names


def _branches(at: DataFrame) -> DataFrame:
    """``host, template, segment, branch`` for the segments that aren't wildcards,
    and the wildcard's own branch under the segment ``*``."""
    parent = ["host", "template"]
    values = at.groupBy(*parent, "segment").agg(
        F.count("*").alias("paths"), *[F.sum(c).alias(c) for c in ("bad", "good", "unlabelled")])
    totals = values.groupBy(*parent).agg(F.sum("paths").alias("all"))
    common = (F.col("paths") > 1) & (F.col("paths") >= MIN_SHARE * F.col("all"))
    # Ended paths have no segment; they are a branch that never turns into a wildcard.
    named = F.when(F.col("segment") == "", "").when(common, F.col("segment")).otherwise("*")
    siblings = (values.join(totals, parent).groupBy(*parent, named.alias("segment"))
                .agg(*[F.sum(c).alias(c) for c in ("bad", "good", "unlabelled")])
                .groupBy(*parent)
                .agg(F.array_sort(F.collect_list(F.struct("segment", "bad", "good", "unlabelled")))
                     .alias("siblings")))

    def start():
        return lambda column: ([merge_branches(s) for s in column.to_pylist()],)

    return (add_columns(siblings, ["siblings"], "branches array<string>", start)
            .select(*parent, F.inline(F.arrays_zip(F.col("siblings.segment").alias("segment"),
                                                   F.col("branches").alias("branch")))))


def path_templates(spark: SparkSession, labelled: DataFrame) -> DataFrame:
    """``host, path, template`` with ``purity`` and ``rejected`` of each template.

    ``labelled`` has one row per address with ``host``, ``path`` and ``bad``
    (null where unknown). Every level of the tree is one pass over the distinct
    paths, stored in the shared work folder, so a host with very many pages is
    spread over all tasks.
    """
    folder = run_folder(spark, "path_templates")
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    (labelled.groupBy("host", "path")
     .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"),
          F.count_if(F.col("bad").isNull()).alias("unlabelled"))
     .select("*", segments.alias("segments"), F.lit("").alias("template"))
     .write.parquet(f"{folder}/0"))
    paths = spark.read.parquet(f"{folder}/0")
    deepest = paths.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(1, min(deepest, MAX_DEPTH) + 1):
        segment = F.coalesce(F.try_element_at("segments", F.lit(level)), F.lit(""))
        at = paths.withColumn("segment", segment)
        _branches(at).write.parquet(f"{folder}/{level}-branches")
        branches = spark.read.parquet(f"{folder}/{level}-branches")
        own = branches.where("segment != '*'")
        wild = branches.where("segment = '*'").select("host", "template",
                                                      F.col("branch").alias("wildcard"))
        (at.join(own, ["host", "template", "segment"], "left")
         .join(wild, ["host", "template"], "left")
         .withColumn("template", F.concat("template", F.lit("/"),
                                          F.coalesce("branch", "wildcard", "segment")))
         .select(*paths.columns).write.parquet(f"{folder}/{level}"))
        paths = spark.read.parquet(f"{folder}/{level}")
    purity = (F.sum("bad") + 1) / (F.sum("bad") + F.sum("good") + 2)
    judged = (paths.groupBy("host", "template").agg(purity.alias("purity"))
              .withColumn("rejected", F.col("purity") >= MIN_PURITY))
    return paths.select("host", "path", "template").join(judged, ["host", "template"])


def filter_pages(spark: SparkSession, pages: DataFrame,
                 rules: Sequence[tuple[str, str, str]] = RULES,
                 labels: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the ``template`` for every page.

    The verdict is that of the longest fitting ``rule``. Pages that no rule
    fits are blocked if their path template is rejected. Templates learn from
    the addresses that rules decide, and from ``labels`` (``page_id`` and
    whether it is ``bad``, one row per page) where given. A null url or one
    without ``://`` has an empty host and path. Repeated rows are judged each.
    """
    host, path = address_parts(F.col("url"))
    read = (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("found", rule_for(rules))
            .select("page_id", "host", "path", "found.rule", "found.verdict"))
    known = F.col("verdict") == "block"
    if labels is None:
        labelled = read.select("host", "path", known.alias("bad"))
    else:
        labelled = (read.join(labels.select("page_id", F.col("bad").alias("label")), "page_id", "left")
                    .select("host", "path", F.coalesce(known, "label").alias("bad")))
    templates = path_templates(spark, labelled).select("host", "path", "template", "rejected")
    return (read.join(templates, ["host", "path"], "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", F.when(F.col("rejected"), "block").otherwise("allow"))
                    .alias("verdict"), "template"))

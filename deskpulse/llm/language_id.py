"""Language of web pages by Bayesian fusion of four kinds of evidence.

The posterior of a language is proportional to the likelihood of the page's
text, of its declared markup language and of its address suffix, times the
prior of its host. How far declarations and suffixes can be trusted, and which
languages a host publishes in, is counted from the text evidence of all pages.
Host counts are smoothed by those of their domain, and these by all pages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.batches import add_columns, utf8
from deskpulse.llm.learning import labelled_sample
from deskpulse.session import run_folder

BUCKETS = 2048
# Neighbouring trigrams are far from independent, so each counts for one of these shares.
TRIGRAM_SHARES = (1.0, 0.5, 0.2, 0.1, 0.05, 0.02, 0.01)
# Pages' worth of belief in the level above: all pages for a domain, the domain for a host.
PRIOR_PAGES = 4.0


@dataclass(frozen=True)
class TrigramModel:
    """Log-probabilities of hashed character trigrams, one row per language,
    scaled by what one trigram counts for."""

    languages: tuple[str, ...]
    table: np.ndarray


def trigrams(text: bytes) -> np.ndarray:
    """Counts of hashed trigrams of the lower-cased text."""
    raw = np.frombuffer(text.lower(), np.uint8).astype(np.int64)
    if len(raw) < 3:
        return np.zeros(BUCKETS, np.int64)
    return np.bincount((raw[:-2] * 7919 + raw[1:-1] * 271 + raw[2:]) % BUCKETS,
                       minlength=BUCKETS)


def fit(documents: DataFrame, max_rows: int = 4000) -> TrigramModel:
    """Count trigrams in at most ``max_rows`` documents with a known ``lang``.

    Half of the sample tells which share of a trigram's evidence makes the
    other half's languages likeliest. Without any known language the model has none.
    """
    def start():
        return lambda texts: ([trigrams(t).astype("<i4").tobytes() for t in utf8(texts)],)

    known = documents.select("doc_id", "lang")
    got = add_columns(labelled_sample(documents, known, "lang", max_rows), ["text"],
                      "grams binary", start, keep=["doc_id", "label"]).toPandas().sort_values("doc_id")
    languages = tuple(sorted(set(got["label"])))
    if not languages:
        return TrigramModel((), np.zeros((0, BUCKETS)))
    of = np.searchsorted(languages, got["label"])
    grams = np.frombuffer(b"".join(got["grams"]), "<i4").reshape(-1, BUCKETS)

    def table(rows):
        counts = np.full((len(languages), BUCKETS), 0.5)
        np.add.at(counts, of[rows], grams[rows])
        return np.log(counts / counts.sum(1, keepdims=True))

    # Half of each text's trigrams would be too alike to the other half: whole texts are held back.
    rows = np.arange(len(got))
    scores = grams[rows % 2 == 1] @ table(rows[rows % 2 == 0]).T
    scores -= scores.max(1, keepdims=True, initial=-np.inf)
    own = scores[np.arange(len(scores)), of[rows % 2 == 1]]

    def fit_of(share):
        return (share * own - np.log(np.exp(share * scores).sum(1))).sum()

    return TrigramModel(languages, table(rows) * max(TRIGRAM_SHARES, key=fit_of))


def visible_text(html: Column) -> Column:
    """The page's words: without head, scripts, styles, navigation, comments and tags."""
    hidden = (r"(?is)<!--.*?-->|<(script|style)\b.*?(?:</\1\s*>|\z)"
              r"|<(head|nav|footer|noscript)\b.*?</\2\s*>")
    plain = F.regexp_replace(F.regexp_replace(html, hidden, " "), r"<[^>]*>|&#?\w+;", " ")
    return F.trim(F.regexp_replace(plain, r"\s+", " "))


def address_parts(pages: DataFrame) -> DataFrame:
    """Add ``host``, ``domain`` (its last two labels), ``suffix`` and ``declared``."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")),
                                    r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/:?#\s]+)", 1))
    declared = F.regexp_extract(F.coalesce("html", F.lit("")),
                                r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})\b""", 1)
    return pages.withColumns({
        "host": host, "domain": F.regexp_extract(host, r"([^.]+\.[^.]+|[^.]+)\.?$", 1),
        "suffix": F.regexp_extract(host, r"\.([a-z]+)\.?$", 1), "declared": F.lower(declared)})


def identify_languages(spark: SparkSession, pages: DataFrame, model: TrigramModel) -> DataFrame:
    """The likeliest language of every page, with its probability and the evidence.

    Returns ``page_id``, ``host``, ``declared`` (null where the markup has no
    language), ``text_language`` (by the text alone, null without text),
    ``language`` and ``probability``. A page without text is judged by the
    other evidence; of equally likely languages the first by name wins. A
    page's own text doesn't count towards its host's prior. Repeated pages are
    judged each, and no pages give no rows. A model without languages leaves
    only what the markup declares, without a probability.
    """
    if not model.languages:
        declared = F.nullif("declared", F.lit(""))
        return address_parts(pages.select("page_id", "url", "html")).select(
            "page_id", "host", declared.alias("declared"),
            F.lit(None).cast("string").alias("text_language"), declared.alias("language"),
            F.lit(None).cast("double").alias("probability"))
    names, folder = model.languages, run_folder(spark, "language-id")
    count = range(len(names))

    def start():
        def compute(texts):
            return (list(np.array([trigrams(t) for t in utf8(texts)]) @ model.table.T),)
        return compute

    def softmax(scores: list[Column]) -> list[Column]:
        top = F.greatest(*scores, F.lit(float("-inf")))
        parts = [F.exp(s - top) for s in scores]
        total = sum(parts[1:], parts[0])
        return [p / total for p in parts]

    def likeliest(scores: list[Column]) -> Column:
        return F.array_max(F.array(*[
            F.struct(s.alias("p"), F.lit(-i).alias("order"), F.lit(names[i]).alias("language"))
            for i, s in enumerate(scores)]))

    read = address_parts(pages.select("page_id", "url", "html")).withColumn(
        "text", visible_text(F.coalesce("html", F.lit(""))))
    add_columns(read, ["text"], "scores array<double>", start,
                keep=["page_id", "host", "domain", "suffix", "declared"]
                ).write.parquet(f"{folder}/evidence")
    evidence = spark.read.parquet(f"{folder}/evidence")
    # A text without trigrams has zero scores, which is an even belief.
    belief = softmax([F.col("scores")[i] for i in count])
    evidence = evidence.withColumns({f"own_{i}": belief[i] for i in count})

    def counted(by: str, like: str, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*by.split()).agg(
            *[F.sum(f"{like}_{i}").alias(f"{by.split()[0]}_{i}") for i in count])

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    hosts = stored(counted("host domain", "own", evidence), "hosts")
    domains = counted("domain", "host", hosts)
    addresses = stored(hosts.join(domains, "domain").drop("domain"), "addresses")
    declarations = stored(counted("declared", "own", evidence), "declarations")
    suffixes = stored(counted("suffix", "own", evidence), "suffixes")
    totals = declarations.agg(*[F.sum(f"declared_{i}") for i in count]).first()
    total = [float(t or 0) for t in totals]
    share = [(t + 1) / (sum(total) + len(names)) for t in total]

    def likelihood(level: str, i: int) -> Column:
        """Share of the language's pages with this value, smoothed by the value's overall share."""
        seen = sum((F.col(f"{level}_{k}") for k in count), F.lit(0.0))
        return (F.col(f"{level}_{i}") + seen / max(sum(total), 1.0)) / (total[i] + 1)

    def prior(i: int) -> Column:
        def level(name: str, above: Column) -> Column:
            others = sum((F.col(f"{name}_{k}") for k in count), F.lit(-1.0))
            seen = F.greatest(F.col(f"{name}_{i}") - F.col(f"own_{i}"), F.lit(0.0))
            return (seen + PRIOR_PAGES * above) / (F.greatest(others, F.lit(0.0)) + PRIOR_PAGES)
        return level("host", level("domain", F.lit(share[i])))

    fused = softmax([F.col("scores")[i] + F.log(likelihood("declared", i))
                     + F.log(likelihood("suffix", i)) + F.log(prior(i)) for i in count])
    has_text = F.exists("scores", lambda s: s != 0)
    return (evidence.join(addresses, "host").join(declarations, "declared").join(suffixes, "suffix")
            .withColumns({"best": likeliest(fused),
                          "by_text": likeliest([F.col(f"own_{i}") for i in count])})
            .select("page_id", "host", F.nullif("declared", F.lit("")).alias("declared"),
                    F.when(has_text, F.col("by_text.language")).alias("text_language"),
                    F.col("best.language").alias("language"),
                    F.col("best.p").alias("probability")))

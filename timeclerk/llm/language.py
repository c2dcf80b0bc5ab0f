"""Language of web pages, from several pieces of evidence by Bayes' rule.

The text speaks through the frequencies of its letter triples in each language. The
page's declared language counts by how often it is right. The prior is the mix of
languages on the page's host, smoothed by that of its domain, that by its address suffix
and that by the whole crawl, so hosts with few pages borrow from those like them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclerk.llm.html_text import ATTRIBUTES, attributes_of, html_to_text
from timeclerk.llm.tables import read, saved

#: Letter triples are counted in so many classes.
CLASSES = 1 << 13
#: Triples overlap, so each tells less than it would alone.
TRIPLE_WEIGHT = 0.3
#: Pages that a wider group counts for in a smaller one's mix of languages.
SMOOTHING = 4.0
#: The html tag, or a comment or raw text, in which such a tag doesn't count.
HTML_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea)\b.*?(?:</\1\b|\Z)"
    rf"|<html(?=[\s/])(?P<attributes>{ATTRIBUTES})(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
#: Under an address suffix of a country these name a kind of owner, not the owner.
OWNER_KINDS = {"ac", "co", "com", "edu", "go", "gob", "gov", "gouv", "ne", "net", "or", "org"}
LANGUAGE = re.compile(r"\s*([a-zA-Z]{2,3})\b")


def triple_counts(text: str | None) -> np.ndarray:
    """How often each class of letter triples occurs in a text, without case or digits."""
    letters = re.sub(r"[\W\d_]+", " ", f" {(text or '').lower()} ")
    codes = np.frombuffer(letters.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    if len(codes) < 3:
        return np.zeros(CLASSES, np.int64)
    mixed = (codes[:-2] * np.uint64(1 << 42) + codes[1:-1] * np.uint64(1 << 21) + codes[2:]) * np.uint64(0x9E3779B97F4A7C15)
    return np.bincount((mixed >> np.uint64(51)).astype(np.int64), minlength=CLASSES)


def _count_triples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            totals[lang] = totals.get(lang, 0) + triple_counts(text)
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "triple": seen, "n": counts[seen]})


def learn_languages(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``texts`` (``lang``, ``text``), and log frequencies of triples in each.

    There are at most as many rows to gather as languages times ``CLASSES``. Rows without
    a language don't count.
    """
    counted = texts.filter("lang IS NOT NULL").select("lang", "text").mapInPandas(_count_triples, "lang string, triple int, n long")
    table = counted.groupBy("lang", "triple").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.full((len(languages), CLASSES), 0.5)
    counts[[languages.index(lang) for lang in table["lang"]], table["triple"].astype(int)] += table["n"]
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def address(url: str | None) -> tuple[str, str, str]:
    """Host, domain and suffix of an address; empty if it has none."""
    try:
        host = (urlsplit(url or "").hostname or "").rstrip(".")
    except ValueError:
        host = ""
    parts = host.split(".")
    of_kind = len(parts) > 2 and len(parts[-1]) == 2 and parts[-2] in OWNER_KINDS
    return host, ".".join(parts[-3:] if of_kind else parts[-2:]), parts[-1]


def declared_language(html: str | None) -> str:
    """The language that a page's html tag declares, wherever the tag stands; empty without one."""
    for tag in HTML_TAG.finditer(html or ""):
        if declared := LANGUAGE.match(attributes_of(tag["attributes"] or "").get("lang", "")):
            return declared[1].lower()
    return ""


def _evidence(frequencies: np.ndarray):
    def evidence(pages: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for urls, htmls in pages:
            rows = []
            for url, html in zip(urls, htmls):
                scores = TRIPLE_WEIGHT * (frequencies @ triple_counts(html_to_text(html)))
                rows.append((*address(url), declared_language(html), scores - scores.max()))
            yield pd.DataFrame(rows, columns=["host", "domain", "suffix", "declared", "scores"])

    return F.pandas_udf(evidence, "host string, domain string, suffix string, declared string, scores array<double>")


def mix_of(rows: DataFrame, group: str, n: int) -> DataFrame:
    """Pages of each language by ``group``, as an array."""
    counts = F.array(*[F.sum((F.col("best") == i).cast("double")) for i in range(n)])
    return rows.groupBy(group).agg(counts.alias(f"{group}_pages"))


def smoothed(pages: Column, wider: Column) -> Column:
    """The languages' shares of ``pages``, with ``SMOOTHING`` pages more that are like ``wider``."""
    total = F.aggregate(pages, F.lit(SMOOTHING), lambda a, x: a + x)
    return F.zip_with(pages, wider, lambda own, share: (own + SMOOTHING * share) / total)


def identify_languages(pages: DataFrame, languages: list[str], frequencies: np.ndarray) -> DataFrame:
    """``pages`` as a struct ``row`` without ``html``, with ``lang`` and its ``probability``.

    A page without text or markup gets the likeliest language of its host. Equal pages get
    equal answers; without any languages the answer is null.
    """
    row = F.struct(*[pages[name] for name in pages.columns if name != "html"]).alias("row")
    if not languages:
        return pages.select(
            row, F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability")
        )
    n = len(languages)
    best = lambda scores: F.array_position(scores, F.array_max(scores)).cast("int") - 1
    found = pages.select(row, _evidence(frequencies)("url", "html").alias("found"))
    found = saved(found.select("row", "found.*").withColumn("best", best(F.col("scores"))), "page-evidence")
    everywhere = F.array(*[F.lit(1.0 / n)] * n)
    hosts = (
        found.select("host", "domain", "suffix").distinct()
        .join(mix_of(found, "host", n), "host")
        .join(mix_of(found, "domain", n), "domain")
        .join(mix_of(found, "suffix", n), "suffix")
        .withColumn("suffix_share", smoothed(F.col("suffix_pages"), everywhere))
        .withColumn("domain_share", smoothed(F.col("domain_pages"), F.col("suffix_share")))
        .select("host", smoothed(F.col("host_pages"), F.col("domain_share")).alias("prior"))
    )
    totals = found.agg(*[F.sum((F.col("best") == i).cast("double")).alias(str(i)) for i in range(n)]).first()
    of_language = F.array(*[F.lit((totals[i] or 0.0) + SMOOTHING) for i in range(n)])
    declared = mix_of(found, "declared", n).select(
        "declared", F.zip_with("declared_pages", of_language, lambda own, all_: (own + 0.1) / all_).alias("agrees")
    )
    likelihood = F.zip_with("scores", F.zip_with("prior", "agrees", lambda a, b: F.log(a * b)), lambda a, b: a + b)
    posterior = found.join(hosts, "host").join(declared, "declared").select("row", likelihood.alias("scores"))
    top = F.array_max("scores")
    return posterior.select(
        "row",
        F.element_at(F.array(*map(F.lit, languages)), best(F.col("scores")) + 1).alias("lang"),
        (1 / F.aggregate("scores", F.lit(0.0), lambda total, x: total + F.exp(x - top))).alias("probability"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page with its language, learned from the documents' languages."""
    languages, frequencies = learn_languages(read(spark, data_dir, "documents"))
    pages = read(spark, data_dir, "pages")
    return identify_languages(pages, languages, frequencies).select("row.page_id", "row.url", "lang", "probability")

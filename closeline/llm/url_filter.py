"""Block pages by their url: site rules first, then weighted terms.

An Aho-Corasick automaton finds every term in a url in one pass, after percent signs are
decoded. A term counts where no letter touches it and no digit stands before it, so that
``casino777`` counts and ``casinos`` only if it is a term of its own. One strict term blocks the page, and so do several distinct
soft ones. A site rule, if one fits, decides before any term.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeline.llm.texts import read_texts

SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# The vocabulary used unless another one is given.
TERMS_FILE = Path(__file__).with_name("url_terms.txt")
SOFT_HITS = 2


def read_terms(path: str | Path = TERMS_FILE) -> dict[str, list[str]]:
    """The ``strict`` and ``soft`` terms of a file with lines such as ``soft: free win``."""
    terms: dict[str, list[str]] = {"strict": [], "soft": []}
    for line in Path(path).read_text(encoding="utf-8").splitlines():
        kind, colon, words = line.partition(":")
        if colon and not line.startswith("#"):
            terms[kind.strip()] += words.lower().split()
    return terms


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The url's host with A-Z lower-cased, and its path. Both are empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def site_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for this host or a parent domain whose path starts the url's path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda text: (len(text), text)):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | F.endswith(host, F.lit(f".{site}"))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def count_terms(urls: DataFrame, strict: Iterable[str], soft: Iterable[str]) -> DataFrame:
    """The columns of ``urls`` with ``strict_hits`` and ``soft_hits``, the numbers of distinct
    terms that ``url`` holds as words. A null url holds none."""
    kinds = {**dict.fromkeys(soft, 1), **dict.fromkeys(strict, 0)}

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for term, kind in kinds.items():
            automaton.add_word(term, (term, kind))
        automaton.make_automaton()
        for batch in batches:
            hits: tuple[list[int], list[int]] = ([], [])
            for url in batch.column("url").to_pylist():
                text = unquote(url or "").lower()
                terms = {found for end, found in automaton.iter(text)
                         if not text[end + 1:end + 2].isalpha()
                         and not (end >= len(found[0]) and text[end - len(found[0])].isalnum())}
                soft_found = sum(kind for _, kind in terms)
                hits[0].append(len(terms) - soft_found)
                hits[1].append(soft_found)
            arrays = [*batch.columns, *(pa.array(x, pa.int32()) for x in hits)]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names, "strict_hits", "soft_hits"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema.fields)
    return urls.mapInArrow(counted, f"{schema}, strict_hits int, soft_hits int")


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, strict: Iterable[str] | None = None,
               soft: Iterable[str] | None = None, soft_hits: int = SOFT_HITS) -> DataFrame:
    """(page_id, host, path, rule, verdict, strict_hits, soft_hits) of every page.

    Each row is judged by itself, so repeated rows and null ids keep their place. A null url,
    or one without ``://``, has an empty host and path and is judged by its terms. Terms that are
    not given come from ``TERMS_FILE``.
    """
    terms = read_terms()
    strict, soft = terms["strict"] if strict is None else strict, terms["soft"] if soft is None else soft
    host, path = host_and_path(F.col("url"))
    found = count_terms(pages.select("page_id", F.col("url").cast("string").alias("url")), strict, soft)
    found = found.select("page_id", host.alias("host"), path.alias("path"), "strict_hits", "soft_hits")
    rules = SITE_RULES if rules is None else rules
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map()
    blocked = (F.col("strict_hits") > 0) | (F.col("soft_hits") >= soft_hits)
    verdict = F.when(F.col("rule").isNotNull(), by_rule[F.col("rule")] if rules else None).otherwise(
        F.when(blocked, "block").otherwise("allow"))
    found = found.withColumn("rule", site_rule(F.col("host"), F.col("path"), rules))
    return found.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "strict_hits", "soft_hits")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page's url."""
    return judge_urls(read_texts(spark, folder, "pages"))

"""Extract the main text of web pages using per-host wrapper induction.

One representative page serves as each host's model. Every page's DOM tree is aligned to that model by simple tree
matching, which assigns each text block to a slot. Text that appears in the same slot on nearly all pages is template
text. The rest is variable, and the container with the most variable text is the host's content slot.

Pages are aligned independently and only counts are aggregated, so the input can be arbitrarily skewed by host.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from scoremill.llm import article, dom
from scoremill.llm.columns import null_to_empty
from scoremill.llm.workers import map_records
from scoremill.operators.joins import join_lookup
from scoremill.scratch import materialize, temporary_steps

HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
LAYOUT_TAG = r"<(article|aside|div|footer|h1|header|main|nav|section|table)\b"
_FILLED_SLOTS_SCHEMA = "host string, page bigint, texts array<struct<slot bigint, digest bigint, holder bigint, chars bigint>>"


def induce_wrappers(
    pages: DataFrame, min_pages: int = 3, min_fraction: float = 0.8
) -> DataFrame:
    """Learn the ``model`` tree, ``template`` texts and ``content_slot`` of each ``host`` from all its pages.

    A text is constant if it appears on at least ``min_pages`` pages and ``min_fraction`` of the host's pages. Pages that
    differ only in boilerplate count once. ``min_fraction`` also bounds the template size, to slightly more texts than
    the host's average page.
    """
    host_pages = (
        _with_host(pages)
        .filter((col("host") != "") & (col("html") != ""))
        .select("host", "html")
    )
    with temporary_steps(pages.sparkSession) as steps:
        model_pages = host_pages.join(
            steps.store(_select_representative_pages(host_pages)),
            xxhash64("host", "html") == col("chosen"),
        )
        models = steps.store(
            map_records(
                model_pages.dropDuplicates(["host"]),
                _build_models,
                "host string, model string",
            )
        )
        aligned = map_records(
            host_pages.join(models, "host"), _extract_filled_slots, _FILLED_SLOTS_SCHEMA
        )
        distinct_pages = steps.store(
            aligned.groupBy("host", "page").agg(F.min("texts").alias("texts"))
        )

        texts = distinct_pages.select("host", inline("texts"))
        text_counts = texts.groupBy("host", "slot", "digest").agg(
            count("*").alias("n"),
            F.min("holder").alias("holder"),
            F.sum("chars").alias("chars"),
        )
        page_counts = distinct_pages.groupBy("host").agg(count("*").alias("n_pages"))
        repeated_texts = join_lookup(
            text_counts.filter(col("n") >= min_pages), page_counts, ["host"]
        )
        constants = steps.store(
            repeated_texts.filter(col("n") >= min_fraction * col("n_pages"))
        )
        template = sort_array(collect_list(array("slot", "digest"))).alias("template")

        char_deltas = texts.select("host", "holder", "chars").union(
            constants.select("host", "holder", -col("chars"))
        )
        slot_chars = char_deltas.groupBy("host", "holder").agg(
            F.sum("chars").alias("chars")
        )
        content_slots = slot_chars.groupBy("host").agg(
            F.max(struct("chars", "holder"))["holder"].alias("content_slot")
        )
        with_template = models.join(
            constants.groupBy("host").agg(template), "host", "left"
        )
        return materialize(with_template.join(content_slots, "host", "left"))


def extract_articles(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return the ``page_id``, ``url``, article ``text`` and ``n_chars`` for each row of ``pages``.

    Text blocks are separated by a blank line. Null or empty ``html`` yields empty text, and there is no limit on page
    length or depth. Pages with no ``url`` or no wrapper for their host are extracted using only their own markup. IDs
    may be null, duplicate rows are preserved, extra columns are ignored, and empty input returns no rows.
    """
    with_wrappers = _with_host(pages).join(
        wrappers.withColumn("template", to_json("template")), "host", "left"
    )
    extracted = map_records(
        with_wrappers.drop("host"), _extract, "page_id bigint, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def _with_host(pages: DataFrame) -> DataFrame:
    host = regexp_extract(lower(null_to_empty("url")), HOST, 1)
    return pages.select(
        col("page_id").cast("bigint"),
        "url",
        host.alias("host"),
        null_to_empty("html").alias("html"),
    )


def _select_representative_pages(host_pages: DataFrame) -> DataFrame:
    """Return the hash of the shortest page with each host's most common layout.

    That page contains the full template and little other content.
    """
    layout = xxhash64(
        array_distinct(regexp_extract_all("html", lit(f"(?i){LAYOUT_TAG}"), 1))
    )
    page = struct(
        octet_length("html").alias("bytes"), xxhash64("host", "html").alias("hash")
    )
    fingerprints = host_pages.select("host", layout.alias("layout"), page.alias("page"))
    layouts = fingerprints.groupBy("host", "layout").agg(
        count("*").alias("n"), F.min("page").alias("page")
    )
    return (
        layouts.groupBy("host")
        .agg(F.max(struct("n", "page"))["page"]["hash"].alias("chosen"))
        .select("chosen")
    )


def _build_models(pages: Iterable[dict]) -> Iterator[dict]:
    return (
        {"host": page["host"], "model": dom.to_model(dom.parse(page["html"]))}
        for page in pages
    )


def _aligned_tree(page: dict) -> dom.Node:
    tree = dom.parse(page["html"])
    if page["model"]:
        dom.align(tree, dom.from_model(page["model"]))
    article.remove_boilerplate(tree)
    return tree


def _extract_filled_slots(pages: Iterable[dict]) -> Iterator[dict]:
    for page in pages:
        texts = {
            (text.slot, text.digest): (container.slot, len(text.text) - text.link_chars)
            for text, container in article.iter_text_containers(_aligned_tree(page))
        }
        content_hash = dom.hash_text(str([digest for _, digest in texts]))
        yield {
            "host": page["host"],
            "page": content_hash,
            "texts": [key + value for key, value in texts.items()],
        }


@lru_cache(maxsize=1024)
def _parse_template_constants(template: str | None) -> frozenset[tuple[int, int]]:
    return frozenset(map(tuple, json.loads(template or "[]")))


def _extract(pages: Iterable[dict]) -> Iterator[dict]:
    for page in pages:
        text = article.extract_article_text(
            _aligned_tree(page),
            _parse_template_constants(page["template"]),
            page["content_slot"],
        )
        yield {"page_id": page["page_id"], "url": page["url"], "text": text}

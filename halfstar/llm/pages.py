"""Extract the main text of web pages using wrapper induction.

Pages on the same host share a template, which is detected by aligning their DOM trees
(``kernels.wrappers``). Each distinct page is reduced to an outline: its layout plus the hashes and
lengths of its text blocks. A host's layouts are merged into one wrapper in bounded groups (cohorts),
and the content of each wrapper slot is counted across the host. A second pass over the pages then
extracts the selected blocks.
"""

from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.common.steps import (
    store,
    materialize_and_clean_up,
    materialize_lookup,
)
from halfstar.llm.common.tasks import ColumnBatch, map_batches, map_groups
from halfstar.llm.kernels.layouts import (
    extract_layout,
    find_slots,
    fingerprint,
    merge_layouts,
)
from halfstar.llm.kernels.page_trees import parse_page
from halfstar.llm.kernels.wrappers import (
    TEMPLATE_BLOCK_RATIO,
    MINOR_CONTENT_RATIO,
    TextRun,
    extract_article_text,
    iter_text_runs,
    get_signature_and_blocks,
)
from halfstar.operators.joins import Lookup, attach, union_by_name

COHORT_PAGES = 64
COHORT_BYTES = 8 << 20

# Approximate memory usage per node during alignment.
_NODE_BYTES = 256

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)"

_PATH_GROUPS_TYPE = "array<struct<path bigint, depth int, places array<int>>>"
_OUTLINE_SCHEMA = f"""page binary, host string, branches {_PATH_GROUPS_TYPE}, sign bigint, n_chars bigint,
    texts array<struct<block bigint, weight bigint>>,
    runs array<struct<place int, holder int, blocks array<bigint>, lengths array<int>,
        link_chars bigint, is_declared boolean>>"""


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return ``page_id``, ``url``, article ``text`` (one line per block) and ``n_chars`` per row.

    The full ``html`` is parsed, even if it is very long or malformed. The text is empty if the HTML
    is null or contains no article. Template detection uses all pages of a host; ``cohort_pages``
    only controls how many layouts are merged at a time. Extraction relies on a page's own markup if
    it is the only page on its host, or if its ``url`` is null or has no host. Duplicate pages on a
    host count once and all get the same text. Ties between candidate sections go to the first one.
    Empty input gives an empty result, and other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    # Pages without a host get a synthetic one. Real hosts never contain a slash, so cannot collide.
    host = F.coalesce(
        F.nullif(_extract_host(), F.lit("")), F.concat(F.lit("/"), F.sha2(html, 256))
    )
    keyed_pages = pages.select(
        F.col("page_id").cast("bigint"), "url", html.alias("html"), host.alias("host")
    ).withColumn("page", _host_scoped_digest(F.col("html")))

    def build_signals() -> DataFrame:
        parsed = map_batches(
            keyed_pages.select("page", "host", "html"), _outline_batch, _OUTLINE_SCHEMA
        )
        layout_digest = _host_scoped_digest(F.to_json("branches"))
        outlines = store(
            parsed.dropDuplicates(["page"]).withColumn("layout", layout_digest)
        )
        with_slots = attach(
            outlines.select("page", "layout", "runs"),
            _build_slot_lookup(outlines, cohort_pages),
        )
        return _compute_content_signals(
            store(
                with_slots.join(
                    _drop_near_duplicate_pages(outlines), "page", "left"
                ).drop("layout")
            )
        )

    signal_lookup = Lookup.of_stored(
        materialize_and_clean_up(pages.sparkSession, build_signals), "page"
    )
    with_signals = attach(keyed_pages.drop("host"), signal_lookup)
    texts = map_batches(
        with_signals, _extract_text_batch, "page_id bigint, url string, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def _extract_host() -> Column:
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1))


def _host_scoped_digest(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(F.concat_ws("/", "host", text), 256), 1, 32))


def _build_slot_lookup(outlines: DataFrame, cohort_pages: int) -> Lookup:
    """Build a lookup from each ``layout`` to its nodes' ``slots``, which are consistent per host."""
    layouts = outlines.select("host", "layout", "branches").dropDuplicates(["layout"])
    branches = store(layouts.select("host", "layout", F.inline("branches")))
    branches_agg = F.collect_list(F.struct("path", "depth", "places")).alias("branches")
    # Prune paths that occur in only one layout: they match nothing and would bloat the wrapper.
    shared_paths = (
        branches.groupBy("path", "depth").count().filter("count > 1 OR depth = 0")
    )
    pruned = attach(
        branches, materialize_lookup(shared_paths.select("path"), "path"), how="semi"
    )
    wrappers = _induce_wrappers(
        store(pruned.groupBy("host", "layout").agg(branches_agg)), cohort_pages
    )
    wrapper_branches = wrappers.select(F.inline("branches")).select(
        "path", F.struct("*").alias("offer")
    )
    by_layout = attach(branches, materialize_lookup(wrapper_branches, "path")).groupBy(
        "host", "layout"
    )
    with_wrapper = by_layout.agg(branches_agg, F.collect_list("offer").alias("wrapper"))
    return materialize_lookup(
        map_batches(
            with_wrapper, _match_slots_batch, "layout binary, slots array<bigint>"
        ),
        "layout",
    )


def _induce_wrappers(layouts: DataFrame, cohort_pages: int) -> DataFrame:
    """Recursively merge cohorts of materialized layouts until each host has one wrapper."""
    n_nodes = F.sum(F.size(F.flatten("branches.places")))
    target_cohorts = F.greatest(
        F.count("*") / cohort_pages, n_nodes * _NODE_BYTES / COHORT_BYTES
    )
    n_cohorts = F.ceil(F.least(target_cohorts, F.count("*") / 2)).alias("n_cohorts")
    large_hosts = materialize_lookup(
        layouts.groupBy("host").agg(n_cohorts).filter("n_cohorts > 1"), "host"
    )
    cohort_key = F.xxhash64("host", F.pmod(F.xxhash64("layout"), F.col("n_cohorts")))
    with_cohort = attach(
        layouts.select("host", "layout", "branches"), large_hosts
    ).withColumn("cohort", cohort_key)
    schema = (
        f"host string, layout binary, branches {_PATH_GROUPS_TYPE}, n_cohorts bigint"
    )
    merged = store(map_groups(with_cohort, "cohort", _merge_layouts_batch, schema))
    if not large_hosts.n_rows:
        return merged
    partial_wrappers = merged.filter("n_cohorts IS NOT NULL")
    return union_by_name(
        merged.filter("n_cohorts IS NULL"),
        _induce_wrappers(partial_wrappers, cohort_pages),
    )


def _drop_near_duplicate_pages(outlines: DataFrame) -> DataFrame:
    """Return the pages that are not near-duplicates of earlier pages in digest order."""
    first_per_signature = outlines.groupBy("sign").agg(F.min("page").alias("page"))
    blocks = outlines.select("page", "n_chars", F.inline("texts"))
    first_per_block = blocks.groupBy("block").agg(
        F.min(F.struct("page", "n_chars", "weight")).alias("first")
    )
    new_chars = (
        first_per_block.select("first.*")
        .groupBy("page", "n_chars")
        .agg(F.sum("weight").alias("n_new"))
    )
    with_new_text = new_chars.filter(
        F.col("n_new") > MINOR_CONTENT_RATIO * F.col("n_chars")
    )
    originals = union_by_name(
        first_per_signature.select("page"), with_new_text.select("page")
    )
    return originals.distinct().withColumn("is_original", F.lit(True))


def _build_template_lookup(runs: DataFrame) -> Lookup:
    """Build a lookup of block ``counts``, ``n_pages`` and ``n_chars`` per slot with template blocks."""
    n_chars = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    slot_stats = runs.groupBy("slot").agg(
        F.count("*").alias("n_pages"), F.sum(n_chars).alias("n_chars")
    )
    blocks = runs.select("slot", F.explode(F.array_distinct("blocks")).alias("block"))
    repeated_blocks = blocks.groupBy("slot", "block").count().filter("count > 1")
    template_blocks = (
        attach(
            repeated_blocks,
            materialize_lookup(slot_stats.filter("n_pages > 1"), "slot"),
        )
        .filter(F.col("count") >= TEMPLATE_BLOCK_RATIO * F.col("n_pages"))
        .groupBy("slot", "n_pages", "n_chars")
        .agg(F.collect_list(F.array("block", "count")).alias("counts"))
    )
    return materialize_lookup(template_blocks, "slot")


def _compute_content_signals(outlines: DataFrame) -> DataFrame:
    """Return each page's non-template ``spans`` and its containers' content scores (``masses``)."""
    slots = F.col("slots")
    runs = (
        outlines.select("page", "is_original", "slots", F.inline("runs"))
        .withColumns(
            {"slot": F.get(slots, "place"), "holder_slot": F.get(slots, "holder")}
        )
        .drop("slots")
    )
    with_template = attach(runs, _build_template_lookup(runs.filter("is_original")))
    schema = "page binary, place int, start int, stop int, slot bigint, mass bigint"
    spans = store(map_batches(with_template, _classify_runs_batch, schema))
    nodes = outlines.select("page", F.posexplode(slots).alias("place", "slot"))
    spans_and_nodes = spans.select("slot", "mass").unionByName(
        nodes, allowMissingColumns=True
    )
    slot_means = spans_and_nodes.groupBy("slot").agg(
        (F.sum("mass") / F.count("place")).alias("mass")
    )
    node_scores = attach(
        nodes, materialize_lookup(slot_means.filter("mass > 0"), "slot"), how="inner"
    )
    is_span = F.isnull("mass")
    return (
        spans.drop("mass")
        .unionByName(node_scores, allowMissingColumns=True)
        .groupBy("page")
        .agg(
            F.collect_list(F.when(is_span, F.struct("place", "start", "stop"))).alias(
                "spans"
            ),
            F.collect_list(F.when(~is_span, F.struct("place", "mass"))).alias("masses"),
        )
    )


def _outline_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
    def build_outline(page: bytes, host: str, html: str) -> dict:
        tree = parse_page(html)
        hash_text = cache(lambda text: fingerprint(host, text))
        signature, blocks = get_signature_and_blocks(tree)
        return {
            "page": page,
            "host": host,
            "branches": extract_layout(host, tree),
            "sign": hash_text(signature),
            "n_chars": sum(map(len, blocks)),
            "texts": [
                (hash_text(block), n * len(block))
                for block, n in Counter(blocks).items()
            ],
            "runs": [
                run._replace(blocks=list(map(hash_text, run.blocks)))
                for run in iter_text_runs(tree)
            ],
        }

    unique_pages = {row["page"]: row for row in batch.to_pylist()}
    yield _rows_to_columns([build_outline(**row) for row in unique_pages.values()])


def _merge_layouts_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
    # Alignment is order-dependent, so sort the layouts to keep the result deterministic.
    rows = sorted(batch.to_pylist(), key=itemgetter("cohort", "host", "layout"))
    wrappers = []
    for _, (first, *rest) in groupby(rows, key=itemgetter("cohort", "host")):
        branches = merge_layouts(row["branches"] for row in (first, *rest))
        wrappers.append(first | {"branches": branches})
    if wrappers:
        yield _rows_to_columns(wrappers)


def _match_slots_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
    def match_slots(
        host: str, layout: bytes, branches: list, wrapper: list
    ) -> list[int]:
        return [
            fingerprint(
                host, f"{layout.hex()} {node_index}" if slot is None else str(slot)
            )
            for node_index, slot in enumerate(find_slots(wrapper, branches))
        ]

    yield {
        "layout": batch["layout"],
        "slots": [match_slots(**row) for row in batch.to_pylist()],
    }


def _classify_runs_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
    def classify_run(row: dict) -> dict:
        run = TextRun(*(row[name] for name in TextRun._fields))
        counts = Counter(dict(row["counts"] or ()))
        span = run.varying(counts, row["n_pages"] or 0, row["n_chars"] or 0)
        return {"start": span.start, "stop": span.stop, "mass": run.mass(span)}

    keys = {
        "page": batch["page"],
        "place": batch["place"],
        "slot": batch["holder_slot"],
    }
    yield keys | _rows_to_columns([classify_run(row) for row in batch.to_pylist()])


def _extract_text_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
    def extract_text(row: dict) -> str:
        nodes = list(parse_page(row["html"]).walk())
        content_spans = {
            nodes[s["place"]]: slice(s["start"], s["stop"]) for s in row["spans"] or ()
        }
        node_scores = {nodes[m["place"]]: m["mass"] for m in row["masses"] or ()}
        return extract_article_text(nodes[0], content_spans, node_scores)

    rows = batch.select(["page", "html", "spans", "masses"]).to_pylist()
    text_by_page = {
        page: extract_text(row)
        for page, row in {row["page"]: row for row in rows}.items()
    }
    texts = [text_by_page[row["page"]] for row in rows]
    yield {"page_id": batch["page_id"], "url": batch["url"], "text": texts}


def _rows_to_columns(rows: list[dict]) -> ColumnBatch:
    return {name: [row[name] for row in rows] for name in rows[0]}

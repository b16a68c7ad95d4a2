"""Extract the main text of web pages by removing the lines each page shares with the page at the nearest URL.

When pages are sorted by host and path, the page with the longest common path prefix is adjacent. The sorted pages
are range-partitioned into even slices regardless of host size, and boundary pages are replicated to the adjacent
slice (flagged ``lent``), so pages are shuffled only once, as compressed lines. A run of duplicates counts as one page
and may span many slices, so each slice also receives the pages just outside its first and last runs. The result is
therefore independent of the slice boundaries.
"""

from __future__ import annotations

import json
import pickle
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter
from os.path import commonprefix
from tempfile import SpooledTemporaryFile

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    concat_ws,
    desc,
    last,
    lower,
    regexp_extract,
    spark_partition_id,
)

from staywise.llm.batches import BLOCK_BYTES, map_records
from staywise.llm.html_lines import (
    ARTICLE,
    FURNITURE,
    PROSE,
    UNMARKED,
    Line,
    extract_text_lines,
)
from staywise.session import shuffle_partitions

# Captures a URL's host (group 1) and its path with the query string (group 2).
_URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)([^#]*)"
# Absolute and relative limits on how much near-duplicates may differ: enough for a date line or a counter.
_NEAR_COPY_CHARACTERS = 80
_NEAR_COPY_SHARE = 0.1


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text, partner_id, n_shared, n_furniture`` for each row of ``page_id, url, html``.

    Each page is diffed against its partner, the page on the same host with the longest common path prefix (ties go to
    the earlier page), and the ``n_shared`` lines of the longest common subsequence are removed. Diffing cannot tell a
    quoted paragraph from a template, or detect ads and comments that vary between pages. Paragraphs marked up as
    article prose are therefore never removed, and another ``n_furniture`` boilerplate lines are dropped because the
    markup places them outside the article. The remaining lines are joined with blank lines.

    Adjacent duplicates and near-duplicates count as one page: their partner is the nearest page on the host before
    or after their run. A page with no host, or whose host has only duplicates of it, has no partner and is filtered
    by markup alone. Null HTML produces empty text. Pages are never truncated; other columns are ignored.
    """
    host = lower(regexp_extract("url", _URL, 1))
    html = col("html").cast("binary")
    keyed = pages.select(
        "page_id", "url", html, host.alias("host"), _sort_key(host).alias("key")
    )
    min_keys, max_keys = _get_slice_bounds(keyed.select("key"))

    def parse_and_assign_slices(rows: Iterator[dict]) -> Iterator[dict]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for row in rows:
            lines = extract_text_lines(
                (row.pop("html") or b"").decode(errors="replace")
            )
            row["lines"] = compress(json.dumps(lines, ensure_ascii=False).encode())
            slice_id = bisect_left(max_keys, row["key"])
            yield row | {"slice": slice_id, "lent": False}
            for bounds, adjacent_id in (
                (min_keys, slice_id - 1),
                (max_keys, slice_id + 1),
            ):
                if row["key"] == bounds[slice_id] and 0 <= adjacent_id < len(bounds):
                    yield row | {"slice": adjacent_id, "lent": True}

    id_type = keyed.schema["page_id"].dataType.simpleString()
    base_schema = f"page_id {id_type}, url string"
    parsed_schema = (
        f"{base_schema}, host string, key binary, lines binary, slice int, lent boolean"
    )
    output_schema = f"{base_schema}, text string, partner_id {id_type}, n_shared int, n_furniture int"
    parsed = map_records(keyed, parse_and_assign_slices, parsed_schema)
    partitioned = parsed.repartitionById(max(len(max_keys), 1), "slice")
    sort_cols = ("slice", "key", "lines")
    joined = partitioned.join(
        broadcast(_find_slice_neighbours(partitioned.sortWithinPartitions(*sort_cols))),
        ["slice", "key"],
        "left",
    )
    return map_records(
        joined.sortWithinPartitions(*sort_cols), _diff_pages, output_schema
    )


def longest_common_subsequence(left: Sequence[str], right: Sequence[str]) -> set[int]:
    """Return the indices in ``left`` of a longest common subsequence, using Hirschberg's linear-space algorithm."""
    codes = {text: code for code, text in enumerate(set(left) & set(right))}
    indices = [index for index, text in enumerate(left) if text in codes]
    a, b = ([codes[text] for text in texts if text in codes] for texts in (left, right))
    if a == b:
        return set(indices)
    shared = set()
    stack = [(0, np.array(a), np.array(b))]
    while stack:
        start, a, b = stack.pop()
        if np.array_equal(a, b) or (len(a) == 1 and a[0] in b):
            shared.update(indices[start : start + len(a)])
        elif len(a) > 1 and len(b):
            mid = len(a) // 2
            split = np.argmax(
                _lcs_prefix_lengths(a[:mid], b)
                + _lcs_prefix_lengths(a[mid:][::-1], b[::-1])[::-1]
            )
            stack += [(start, a[:mid], b[:split]), (start + mid, a[mid:], b[split:])]
    return shared


def _lcs_prefix_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``a`` and each prefix of ``b``."""
    lengths = np.zeros(len(b) + 1, np.int32)
    for code in a:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (b == code))
        )
    return lengths


def _sort_key(host: Column) -> Column:
    """Build a sort key from host, path and id. It is binary so that Spark and Python sort it identically."""
    return concat_ws(
        "\0", host, regexp_extract("url", _URL, 2), col("page_id").cast("string")
    ).cast("binary")


def _get_slice_bounds(keys: DataFrame) -> tuple[list[bytes], list[bytes]]:
    """Return the minimum and maximum key of each slice. There is at most one slice per shuffle partition."""
    partitioned = keys.repartitionByRange(shuffle_partitions(keys.sparkSession), "key")
    bounds = (
        partitioned.groupBy(spark_partition_id())
        .agg(F.min("key").alias("first"), F.max("key").alias("last"))
        .collect()
    )
    return sorted(bytes(row["first"]) for row in bounds), sorted(
        bytes(row["last"]) for row in bounds
    )


def _find_slice_neighbours(sorted_pages: DataFrame) -> DataFrame:
    """Return the pickled pages ``before`` each slice's first run and ``after`` its last run.

    Rows are keyed by ``slice`` and the slice's first ``key``.
    """
    boundaries = map_records(
        sorted_pages,
        _find_run_boundaries,
        "slice int, key binary, first_start binary, last_end binary",
    )
    preceding_window, following_window = (
        Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc("slice"), desc("slice"))
    )
    before = last("last_end", True).over(preceding_window)
    after = last("first_start", True).over(following_window)
    return boundaries.select(
        "slice", "key", before.alias("before"), after.alias("after")
    )


def _find_run_boundaries(rows: Iterator[dict]) -> Iterator[dict]:
    """Yield each slice's first page that starts a run and last page that ends one, if any, ignoring replicas."""
    for first_row, pages in _iter_slices(rows):
        start = end = None
        for page, next_page in pairwise(pages):
            if not _are_near_duplicates(page, next_page):
                start = start or (None if next_page["lent"] else next_page["packed"])
                end = end if page["lent"] else page["packed"]
        boundaries = {
            "first_start": start and pickle.dumps(start),
            "last_end": end and pickle.dumps(end),
        }
        yield {"slice": first_row["slice"], "key": first_row["key"]} | boundaries


def _iter_slices(rows: Iterator[dict]) -> Iterator[tuple[dict, Iterator[dict]]]:
    """Yield each slice's first row and an iterator over all of its unpacked pages."""
    for _, slice_rows in groupby(rows, itemgetter("slice")):
        first_row = next(slice_rows)
        yield first_row, map(_unpack_page, chain([first_row], slice_rows))


def _unpack_page(row: dict) -> dict:
    """Decompress a page's ``lines``, adding its non-boilerplate line counts (``content``) and its ``packed`` form."""
    packed = {
        name: row[name] for name in ("page_id", "url", "host", "key", "lines", "lent")
    }
    lines = [Line(*line) for line in json.loads(zstandard.decompress(row["lines"]))]
    content = Counter(line.text for line in lines if line.role != FURNITURE)
    return packed | {"lines": lines, "content": content, "packed": packed}


def _diff_pages(rows: Iterator[dict]) -> Iterator[dict]:
    for first_row, pages in _iter_slices(rows):
        before_run, after_slice = (
            first_row[side] and _unpack_page(pickle.loads(first_row[side]))
            for side in ("before", "after")
        )
        # Buffer each run of duplicates until the page after it is known. Long runs spill to disk.
        with SpooledTemporaryFile(BLOCK_BYTES) as buffer:
            n_buffered = 0
            for page, next_page in pairwise(chain(pages, [None])):
                if _are_near_duplicates(page, next_page):
                    pickle.dump(page["packed"], buffer)
                    n_buffered += 1
                    continue
                buffer.seek(0)
                neighbours = [
                    other
                    for other in (before_run, next_page or after_slice)
                    if _is_same_host(page, other)
                ]
                run = chain(
                    (_unpack_page(pickle.load(buffer)) for _ in range(n_buffered)),
                    [page],
                )
                yield from (
                    _extract_page_text(member, neighbours)
                    for member in run
                    if not member["lent"]
                )
                buffer.seek(0)
                before_run, n_buffered = page, 0


def _are_near_duplicates(page: dict, other: dict | None) -> bool:
    """Return whether two pages share a host and have identical or nearly identical text, ignoring boilerplate."""

    def is_within_threshold(counts: Counter, other_counts: Counter) -> bool:
        added_chars, total_chars = (
            sum(map(len, lines.elements())) for lines in (counts - other_counts, counts)
        )
        return added_chars <= min(_NEAR_COPY_CHARACTERS, _NEAR_COPY_SHARE * total_chars)

    ordered_pairs = ((page, other), (other, page))
    return _is_same_host(page, other) and all(
        is_within_threshold(a["content"], b["content"]) for a, b in ordered_pairs
    )


def _is_same_host(page: dict, other: dict | None) -> bool:
    return bool(other and page["host"] and page["host"] == other["host"])


def _extract_page_text(page: dict, neighbours: list[dict]) -> dict:
    lines = page["lines"]
    neighbours = sorted(
        neighbours, key=lambda other: -len(commonprefix([page["key"], other["key"]]))
    )
    template_indices = _find_template_lines(
        lines, [other["lines"] for other in neighbours]
    )
    candidates = [
        line for index, line in enumerate(lines) if index not in template_indices
    ]
    content_roles = (
        (ARTICLE, PROSE)
        if any(line.role in (ARTICLE, PROSE) for line in candidates)
        else (UNMARKED,)
    )
    content_lines = [line.text for line in candidates if line.role in content_roles]
    return {
        "page_id": page["page_id"],
        "url": page["url"],
        "text": "\n\n".join(content_lines),
        "partner_id": neighbours[0]["page_id"] if neighbours else None,
        "n_shared": len(template_indices),
        "n_furniture": len(candidates) - len(content_lines),
    }


def _find_template_lines(lines: list[Line], neighbours: list[list[Line]]) -> set[int]:
    """Return the indices of the lines to remove because they also appear on the nearest page.

    A partner that contains most of the page's text may be a duplicate, so in that case the lines must also appear on
    the other neighbour.
    """
    texts = [line.text for line in lines]
    sizes = [0 if line.role == FURNITURE else len(line.text) for line in lines]
    shared = {
        index for index, line in enumerate(lines) if neighbours and line.role != PROSE
    }
    for other in neighbours:
        shared &= longest_common_subsequence(texts, [line.text for line in other])
        if 2 * sum(sizes[index] for index in shared) <= sum(sizes):
            break
    is_duplicate = 0 < sum(sizes) == sum(sizes[index] for index in shared)
    return set() if is_duplicate else shared

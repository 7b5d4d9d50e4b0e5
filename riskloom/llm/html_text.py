"""Extract the main text of web pages by removing each site's template.

Each page is parsed once into text blocks and hashed element subtrees. Spark counts how many pages per host contain
each subtree, and the blocks inside frequent subtrees are removed. Every step is linear in the page size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from riskloom.functions.columns import column
from riskloom.llm.frames import salted_join, checkpoint_to_table, text_or_empty
from riskloom.llm.html_blocks import read_page
from riskloom.llm.url_filter import url_host
from riskloom.llm.words import GOLDEN_GAMMA, chunk_slices, lengths_to_offsets
from riskloom.session import ship_package
from riskloom.sources.folders import scratch_folder

_SUBTREE_TYPE = pa.struct(
    [
        ("digest", pa.int64()),
        ("first", pa.int32()),
        ("end", pa.int32()),
        ("is_box", pa.bool_()),
    ]
)
_PAGE_TYPE = pa.struct(
    [
        ("blocks", pa.list_(pa.string())),
        ("is_main", pa.list_(pa.bool_())),
        ("subtrees", pa.list_(_SUBTREE_TYPE)),
    ]
)


def _parse_pages(html: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            pa.array(map(read_page, html[chunk].to_pylist()), _PAGE_TYPE)
            for chunk in chunk_slices(html)
        ]
    )


def _flatten_subtrees_with_keys(
    subtrees: pa.ListArray,
) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """Flatten a batch's subtrees and return them with their page indices and (page, subtree) hash keys."""
    trees = subtrees.flatten()
    page_indices = np.repeat(
        np.arange(len(subtrees)), subtrees.value_lengths().fill_null(0).to_numpy()
    )
    salts = (
        2 * page_indices + trees.field("is_box").to_numpy(zero_copy_only=False)
    ).astype(np.uint64) * GOLDEN_GAMMA
    return trees, page_indices, trees.field("digest").to_numpy().view(np.uint64) + salts


def _template_block_mask(
    n_blocks: pa.Array, subtrees: pa.Array, templates: pa.Array
) -> pa.Array:
    """Return a boolean mask per page that marks the blocks inside template subtrees."""
    (trees, page_indices, keys), (_, _, template_keys) = _flatten_subtrees_with_keys(
        subtrees
    ), _flatten_subtrees_with_keys(templates)
    offsets = lengths_to_offsets(n_blocks.to_numpy())
    is_template = np.isin(keys, template_keys)
    start_counts, end_counts = (
        np.bincount(
            (offsets[page_indices] + trees.field(bound).to_numpy())[is_template],
            minlength=offsets[-1] + 1,
        )
        for bound in ("first", "end")
    )
    return pa.ListArray.from_arrays(
        offsets, np.cumsum(start_counts - end_counts)[:-1] > 0
    )


@dataclass(frozen=True)
class MainTextExtractor:
    """Remove template subtrees: those found on at least ``min_pages`` and ``min_share`` of a host's pages.

    Boxes (containers with at most half of a page's text) often rotate or are specific to one site section, so
    they use the lower thresholds ``min_box_pages`` and ``min_box_share``. Pages with the same main text are
    counted once, so that a duplicated article is not classified as template.

    Frequency counts miss the template of a host with very few pages, as well as comments and adverts that differ
    on every page. ``use_markup`` therefore also removes content that is outside the page's article or marked up
    as navigation, adverts, forms, comments or similar boilerplate.
    """

    min_pages: int = 5
    min_share: float = 0.8
    min_box_pages: int = 3
    min_box_share: float = 0.05
    use_markup: bool = True
    id_col: str = "page_id"
    url_col: str = "url"
    html_col: str = "html"

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return each row's id, URL, extracted ``text``, ``n_blocks`` (the total) and ``n_template_blocks``.

        Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
        newlines in page order. Pages are parsed in full regardless of length or depth. Null or empty HTML yields
        empty text. Pages without a host have no template. Ids may be null. Duplicate rows are preserved but
        counted once. Only the id, URL and HTML columns are read. Empty input produces empty output.
        """
        ship_package(pages.sparkSession)
        url = column(self.url_col).cast("string")
        page = F.arrow_udf(_parse_pages, from_arrow_type(_PAGE_TYPE))(
            F.make_valid_utf8(text_or_empty(self.html_col))
        )
        parsed = pages.select(column(self.id_col), url, url_host(url), page).toDF(
            "id", "url", "host", "page"
        )
        parsed = parsed.select("id", "url", "host", "page.*")
        main_blocks = F.filter("blocks", lambda _, index: F.col("is_main")[index])
        parsed = checkpoint_to_table(
            parsed.withColumn(
                "content", F.xxhash64(main_blocks if self.use_markup else "blocks")
            )
        )
        joined = salted_join(
            parsed, self._templates(parsed), "host", F.struct("id", "content")
        )

        template_mask = F.arrow_udf(_template_block_mask, "array<boolean>")(
            F.size("blocks"), "subtrees", "template"
        )
        joined = joined.withColumn("deleted", template_mask)

        def should_keep_block(_: Column, index: Column) -> Column:
            return ~F.col("deleted")[index] & (
                F.col("is_main")[index] | F.lit(not self.use_markup)
            )

        return joined.select(
            F.col("id").alias(self.id_col),
            F.col("url").alias(self.url_col),
            F.array_join(F.filter("blocks", should_keep_block), "\n").alias("text"),
            F.size("blocks").cast("long").alias("n_blocks"),
            F.size(F.array_remove("deleted", False))
            .cast("long")
            .alias("n_template_blocks"),
        )

    def _templates(self, parsed: DataFrame) -> DataFrame:
        """Compute ``n_rows`` and ``template`` for each host.

        Template size is bounded by the mean number of subtrees per page divided by the smaller share threshold,
        regardless of how many pages the host has.
        """
        with scratch_folder(parsed.sparkSession) as scratch_dir:
            count_exprs = F.count("*").alias("n_rows"), F.count_distinct(
                "content"
            ).alias("n_pages")
            host_counts = checkpoint_to_table(
                parsed.groupBy("host").agg(*count_exprs), scratch_dir
            )
            is_box, page_freq = F.col("is_box"), F.col("seen")
            frequent_subtrees = (
                parsed.where(F.col("host") != "")
                .select("host", "content", F.inline("subtrees"))
                .groupBy("host", "digest", "is_box")
                .agg(F.count_distinct("content").alias("seen"))
                .where(
                    page_freq
                    >= F.when(is_box, self.min_box_pages).otherwise(self.min_pages)
                )
            )
            templates = (
                salted_join(frequent_subtrees, host_counts, "host", F.col("digest"))
                .where(
                    page_freq / F.col("n_pages")
                    >= F.when(is_box, self.min_box_share).otherwise(self.min_share)
                )
                .groupBy("host")
                .agg(F.collect_list(F.struct("digest", "is_box")).alias("template"))
            )
            return checkpoint_to_table(
                host_counts.join(templates, "host", "left").select(
                    "host", "n_rows", "template"
                )
            )

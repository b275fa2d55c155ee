"""Extract the main text of web pages with a labeller that reads the whole page.

A page is cut into its text blocks in order, a recurrent network judges each in the
context of all others, and those that belong to the article are joined. The network learns
from pages of many layouts that are written by rule, the same on every run, so it knows no site
and no language in particular.

Defined results: a null or empty page, and one without main text, gives an empty text;
repeated pages give the same text; nothing is cut, however long a page is.
"""

from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.block_labeller import BlockLabeller
from spokewise.llm.page_blocks import page_blocks
from spokewise.llm.page_layouts import PageWriter
from spokewise.llm.stored import limit_batches

LAYOUTS = 1500


def written_pages(first: int, count: int) -> tuple[list, list]:
    """Blocks and labels of pages written by rule."""
    pages, labels = [], []
    for seed in range(first, first + count):
        html, main = PageWriter(seed).page()
        blocks = page_blocks(html)
        if len(blocks) == len(main):
            pages.append(blocks), labels.append(main)
    return pages, labels


@lru_cache(maxsize=1)
def trained_labeller(spark: SparkSession, layouts: int = LAYOUTS) -> BlockLabeller:
    """A labeller that has learned from so many written pages. One task does it, once per session."""

    def learn(batches):
        labeller = BlockLabeller()
        labeller.fit(*written_pages(0, layouts))
        yield pa.record_batch({"weights": pa.array([labeller.to_bytes()], pa.binary())})

    learned = spark.range(0, 1, 1, 1).mapInArrow(learn, "weights binary")
    return BlockLabeller.from_bytes(bytes(learned.first().weights))


def main_texts(pages: list[str | None], labeller: BlockLabeller) -> list[str]:
    """The main text of each page, its blocks set apart by an empty line."""
    blocks = [page_blocks(html or "") for html in pages]
    return ["\n\n".join(b.text for b, main in zip(page, judged) if main) for page, judged in zip(blocks, labeller.main_blocks(blocks))]


def extract(pages: DataFrame, labeller: BlockLabeller | None = None, html: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of the column ``html`` to pages."""
    labeller = labeller or trained_labeller(pages.sparkSession)

    @F.pandas_udf("string")
    def of(column: pd.Series) -> pd.Series:
        return pd.Series(main_texts(column.tolist(), labeller), dtype=object)

    limit_batches(pages.sparkSession)
    return pages.withColumn(into, of(F.col(html)))


def extract_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))

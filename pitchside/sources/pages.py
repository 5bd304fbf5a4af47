"""Parse stored HTML pages in the tasks that read them.

Jobs parse before they deduplicate or join. The extracted fields are a small fraction of the HTML,
so the HTML itself is never shuffled.
"""

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type

from pitchside.functions.columns import let
from pitchside.operators.reshape import ensure_parallelism
from pitchside.sources.layouts import Layout
from pitchside.sources.markup import parse_page

# Spark sends Python 10,000 rows per Arrow batch, so a batch holds about 5 MB of HTML regardless of page size.
CHUNK_BYTES = 512


def _split_into_chunks(pages: DataFrame) -> DataFrame:
    """Explode ``html`` into ordered ``_piece`` chunks, flagging the last with ``_ends_page``. Null is an empty page.

    A worker needs several times its batch size in memory. Spark's own batch size limit is a session-wide setting,
    which would have to stay overridden until the caller evaluates the result.
    """

    def build_chunks(content: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            is_last_chunk = start + CHUNK_BYTES > F.length(content)
            return F.struct(
                F.substring(content, start, CHUNK_BYTES).alias("_piece"),
                is_last_chunk.alias("_ends_page"),
            )

        return F.transform(
            F.sequence(
                F.lit(1), F.greatest(F.length(content), F.lit(1)), F.lit(CHUNK_BYTES)
            ),
            build_chunk,
        )

    return pages.select(
        "*",
        F.inline_outer(let(F.coalesce("html", F.lit("")).cast("binary"), build_chunks)),
    ).drop("html")


def _reassemble_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """For each batch of chunks, yield one row and the full HTML for every page that ends in that batch."""
    pending_chunks = []
    for batch in batches:
        last_chunk_mask = batch.column("_ends_page")
        contents = []
        for chunk, is_last_chunk in zip(
            batch.column("_piece").to_pylist(), last_chunk_mask.to_pylist()
        ):
            pending_chunks.append(chunk)
            if is_last_chunk:
                contents.append(b"".join(pending_chunks))
                pending_chunks.clear()
        if contents:
            yield batch.filter(last_chunk_mask), contents


def _apply_layouts(
    html: str, layouts: Iterable[Layout], layout_mask: Iterable[bool]
) -> list:
    page = parse_page(html)
    results = [
        layout.read(page) if is_enabled else None
        for layout, is_enabled in zip(layouts, layout_mask)
    ]
    page.release()
    return results


def parse_pages(
    pages: DataFrame, only_if: Mapping[str, Column] | None = None, **layouts: Layout
) -> DataFrame:
    """Replace ``html`` with one column per layout. Each page is parsed once, regardless of the number of layouts.

    A layout with a condition in ``only_if`` returns null where the condition is not met, and HTML that no layout
    applies to never leaves the JVM. Filter and select first: Spark pushes neither down through a Python UDF.
    A worker holds only a few megabytes of pages, or one larger page, at a time, regardless of partition size.
    """
    passthrough_schema = pages.drop("html").schema
    schema = StructType(
        [
            *passthrough_schema,
            *[StructField(name, layout.dtype) for name, layout in layouts.items()],
        ]
    )
    arrow_types = [to_arrow_type(layout.dtype) for layout in layouts.values()]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, contents in _reassemble_pages(batches):
            masks = batch.column("_wanted").to_pylist()
            results = [
                _apply_layouts(html.decode(), layouts.values(), mask)
                for html, mask in zip(contents, masks)
            ]
            batch = batch.select(passthrough_schema.names)
            for index, name in enumerate(layouts):
                batch = batch.append_column(
                    name,
                    pa.array([result[index] for result in results], arrow_types[index]),
                )
            yield batch

    layout_mask = F.array(*[(only_if or {}).get(name, F.lit(True)) for name in layouts])
    masked_df = pages.withColumns(
        {
            "_wanted": layout_mask,
            "html": F.when(F.array_contains(layout_mask, True), F.col("html")),
        }
    )
    return _split_into_chunks(ensure_parallelism(masked_df)).mapInArrow(
        parse_batches, schema
    )

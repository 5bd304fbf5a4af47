"""Hash texts that are split across rows because they may be too large for a single row."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

_DIGESTS_PER_BATCH = 1024


def concat_sha256(parts: DataFrame, key: Sequence[str], separator: str) -> DataFrame:
    """Return the hex ``sha256`` of each ``key``'s texts concatenated with ``separator``, skipping null texts.

    ``parts`` has a ``text``, its ``part`` number and the key's ``n_parts``. Single-part texts are hashed without a
    shuffle. SHA-256 cannot be parallelized, so multi-part texts are streamed through the hasher one part at a time.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha256")
    single_part_digests = parts.filter(F.col("n_parts") == 1).select(*key, digest)
    schema = to_arrow_schema(single_part_digests.schema)

    def hash_group(rows: Iterator[dict]) -> dict:
        hasher, prefix = hashlib.sha256(), b""
        for row in rows:
            if row["text"] is not None:
                hasher.update(prefix + row["text"])
                prefix = separator.encode()
        return {name: row[name] for name in key} | {"sha256": hasher.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(len(batch))
            for row in batch.slice(i, 1).to_pylist()
        )
        digests = (hash_group(group) for _, group in groupby(rows, itemgetter(*key)))
        yield from (
            pa.RecordBatch.from_pylist(chunk, schema)
            for chunk in batched(digests, _DIGESTS_PER_BATCH)
        )

    multi_part = parts.filter(F.col("n_parts") > 1).select(
        *key, "part", F.col("text").cast("binary")
    )
    sorted_parts = multi_part.repartition(*key).sortWithinPartitions(*key, "part")
    return single_part_digests.unionByName(
        sorted_parts.mapInArrow(hash_partition, single_part_digests.schema)
    )

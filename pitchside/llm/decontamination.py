"""Finding the documents that contain a benchmark item, word for word or after a few edits.

The benchmark is a stated set of queries. It is indexed in blocks of bounded size, each block is broadcast, and the
corpus is searched where it lies: every window of every text. A benchmark of one block takes one pass and no shuffle.
The findings of several blocks are stored one after another and joined back. ``cgk`` holds the method.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pitchside.functions.columns import let, unique_column_name
from pitchside.llm.cgk import UNKNOWN_TOKEN_ID, Sequences, build_index
from pitchside.llm.rows import join_row_results, row_key
from pitchside.llm.texts import sanitize_utf8, slices_by_size, word_count
from pitchside.operators.ordering import running_total
from pitchside.operators.reshape import evaluate_once, union_all
from pitchside.workspace import materialize, store

_SEARCH_BATCH_BYTES = 256 * 1024
_LEAKS_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "in_part": pa.bool_(), "edits": pa.int64()})
)
_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)
# No-break space, Latin-1 signs, and general punctuation such as typographic quotes and dashes.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{A9}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}]"


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-case words of all texts, without white space and punctuation, and the bounds of each text in them."""
    lowered = pc.utf8_lower(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " ")
    ).cast(pa.binary())
    spaced = pa.array(
        [text.translate(_PUNCTUATION_TO_SPACE) for text in lowered.to_pylist()],
        pa.binary(),
    )
    lists = pc.ascii_split_whitespace(spaced.view(pa.string()))
    words = lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_word),
        np.append(0, np.cumsum(is_word))[lists.offsets.to_numpy()],
    )


def _encode_tokens(
    words: pa.Array, bounds: np.ndarray, vocabulary: pa.Array
) -> Sequences:
    places = pc.index_in(words, value_set=vocabulary).fill_null(UNKNOWN_TOKEN_ID - 1)
    return Sequences(places.to_numpy().astype(np.int64) + 1, bounds)


def _search_passages(text: str, block: Broadcast) -> Column:
    """The passages of an indexed ``block`` that the text holds, each as ``item_id``, ``in_part`` and ``edits``."""

    @F.arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def search_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        origins, vocabulary, index = cloudpickle.loads(block.value)
        # Looking up words starts by hashing the vocabulary, so a large one is given more text at a time.
        at_once = max(_SEARCH_BATCH_BYTES, vocabulary.nbytes)
        for texts in batches:
            leaks = [[] for _ in range(len(texts))]
            for rows in slices_by_size(pc.binary_length(texts).to_numpy(), at_once):
                for (row, passage), edits in index.search(
                    _encode_tokens(*_tokenize(texts[rows]), vocabulary)
                ).items():
                    leaks[rows.start + row] += [
                        (*origin, edits) for origin in origins[passage]
                    ]
            yield pa.array(leaks, _LEAKS_TYPE)

    return search_texts(sanitize_utf8(text))


def _extract_passages(benchmark: DataFrame, min_line_words: int) -> DataFrame:
    """For each ``item_id``, every ``text`` to look for: the whole item, and ``in_part`` each of its long lines."""
    whole = sanitize_utf8("text")
    long_lines = F.filter(
        F.split(whole, "\n"), lambda line: word_count(line) >= min_line_words
    )
    texts = benchmark.select(
        F.col("item_id").cast("bigint"),
        F.posexplode(F.array_prepend(long_lines, whole)),
    )
    return texts.groupBy(F.col("col").alias("text"), "item_id").agg(
        (F.min("pos") > 0).alias("in_part")
    )


def _split_into_blocks(passages: DataFrame, block_bytes: int) -> list[DataFrame]:
    """The passages in blocks that exceed ``block_bytes`` by one of them at most."""
    sized = passages.withColumn("size", F.octet_length("text") + 16)
    in_order = running_total(sized, [], ["text", "item_id"], "size")
    dealt = materialize(
        in_order.withColumn("block", F.floor(F.col("before") / block_bytes))
    )
    numbers = sorted(dealt.agg(F.collect_set("block")).first()[0])
    return [
        dealt.filter(F.col("block") == number).select(*passages.columns)
        for number in numbers
    ]


def _broadcast_index(
    block: DataFrame, edit_share: float, recall: float, seed: int
) -> Broadcast:
    """A passage that several items share is indexed once, and stands for all of them."""
    shared_by = defaultdict(list)
    for passage in block.toArrow().sort_by("text").to_pylist():
        shared_by[passage["text"]].append((passage["item_id"], passage["in_part"]))
    words, bounds = _tokenize(pa.array(list(shared_by), pa.string()))
    vocabulary = words.unique()
    index = build_index(
        _encode_tokens(words, bounds, vocabulary), edit_share, recall, seed
    )
    origins = list(shared_by.values())
    # Pickled as tasks are, so that the index takes its classes along to executors that lack this package.
    return block.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps((origins, vocabulary, index))
    )


def _contamination_columns(found: Column) -> dict[str, Column]:
    """The result columns, from the passages that were ``found`` in a text. An item counts by its closest passage."""

    def first_of_each_item(leaks: Column) -> Column:
        def is_first(leak: Column, place: Column) -> Column:
            return (place == 0) | ~leak.item_id.eqNullSafe(
                F.get(leaks, place - 1).item_id
            )

        return F.filter(leaks, is_first)

    listed = F.coalesce(found.cast(from_arrow_type(_LEAKS_TYPE)), F.array())
    return {
        "leaks": let(F.sort_array(listed), first_of_each_item),
        "contaminated": F.size(listed) > 0,
    }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.1,
    recall: float = 0.97,
    *,
    min_line_words: int = 10,
    block_bytes: int = 8 * 1024 * 1024,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``docs`` with ``contaminated`` and their ``leaks``: ``item_id``, ``in_part`` and the number of ``edits``.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Words are compared without case and punctuation. An item
    has leaked if a stretch of the document is within ``edit_share`` of the item's words, rounded down, in insertions,
    deletions and substitutions. It has leaked in part if that holds only for one of its lines of ``min_line_words``
    or more, such as the question without its answers.

    No leak is reported falsely, and none without edits is missed. Of those with all allowed edits about the share
    ``recall`` is found, also if the edits are all of one kind and evenly spaced. ``block_bytes`` bounds what is
    collected and broadcast at once; the corpus is read once per block.

    Texts and items of any length are compared whole. One that is null or has no words matches nothing. Items that
    share their text or a leaked line are all reported. Every row is returned, whatever its id and also if repeated,
    and an empty table stays empty. Other columns pass through, but for those named like the two results.
    """
    if not 0 <= edit_share < 0.5:
        raise ValueError("Fewer than half of an item's words may be edited.")
    blocks = _split_into_blocks(
        _extract_passages(benchmark, min_line_words), block_bytes
    )
    if len(blocks) <= 1:
        name = unique_column_name(docs, "found")
        found = (
            _search_passages(
                text, _broadcast_index(blocks[0], edit_share, recall, seed)
            )
            if blocks
            else F.lit(None)
        )
        return (
            docs.withColumn(name, found)
            .withColumns(_contamination_columns(F.col(name)))
            .drop(name)
        )

    key, findings = row_key(doc_id, text), []
    texts = docs.select(key.alias("key"), F.col(text).alias("text"))
    for block in blocks:
        sent = _broadcast_index(block, edit_share, recall, seed)
        searched = evaluate_once(texts, {"found": _search_passages("text", sent)})
        findings.append(store(searched.select("key", F.explode("found").alias("leak"))))
        sent.destroy()
    gathered = (
        union_all(findings).groupBy("key").agg(F.collect_set("leak").alias("found"))
    )
    return join_row_results(
        docs, key, gathered, lambda finding: _contamination_columns(finding.found)
    )

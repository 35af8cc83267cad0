"""Look up each document's tokens in a word table without exploding the document into rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tagloom.functions.tokens import Tokens, TokenSource, count_pairs
from tagloom.plans.bounded import collect_if_small
from tagloom.plans.storage import checkpoint
from tagloom.session import with_small_arrow_batches

Kernel = Callable[[Tokens, pa.Table], pa.Array]

# A block holds up to 2,048 consecutive documents.
_BLOCK_BITS = 11


def broadcast_lookup(
    table: Broadcast, source: TokenSource, kernel: Kernel, result_type: str
) -> Column:
    """Apply `kernel(tokens, table)` to each Arrow batch, using a table that is already broadcast."""
    text, tokenize = source

    def look_up(texts: pa.Array) -> pa.Array:
        return kernel(tokenize(texts), table.value)

    return F.arrow_udf(look_up, result_type)(text)


class WordTable:
    """A lookup table with a `word` column, such as lemmas or word vectors.

    Spark has no hash lookup within a row, and exploding, joining and regrouping would shuffle every
    token in the corpus. Instead, a table of up to `max_broadcast_rows` rows is broadcast and probed per
    batch. A larger table is joined to the distinct words in each block of documents. Each word is then
    looked up once per block regardless of its frequency, and the block shares one copy of its row.

    `prepare` preprocesses the rows for the kernels, once per broadcast or once per block.
    """

    def __init__(
        self,
        df: DataFrame,
        max_broadcast_rows: int,
        prepare: Callable[[pa.Table], pa.Table] = lambda table: table,
    ):
        self.frame = df
        self.max_broadcast_rows = max_broadcast_rows
        self._prepare = prepare

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        table = collect_if_small(self.frame, self.max_broadcast_rows)
        return (
            None
            if table is None
            else self.frame.sparkSession.sparkContext.broadcast(self._prepare(table))
        )

    def look_up(
        self,
        docs_df: DataFrame,
        name: str,
        source: TokenSource,
        kernel: Kernel,
        result_type: str,
    ) -> DataFrame:
        """Add the column `name`, computed as `kernel(tokens, lookup_rows)`. The lookup rows may contain duplicates.

        This step and all downstream steps process the documents in small Arrow batches.
        """
        docs_df = with_small_arrow_batches(docs_df)
        if self._broadcast is not None:
            return docs_df.withColumn(
                name, broadcast_lookup(self._broadcast, source, kernel, result_type)
            )
        (text, tokenize), prepare = source, self._prepare
        schema = StructType([*docs_df.drop(name).schema.toNullable()]).add(
            name, DataType.fromDDL(result_type)
        )
        arrow_schema = to_arrow_schema(schema)

        def extract_distinct_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tokens = tokenize(batch["_text"])
                blocks = batch["_block"].dictionary_encode()
                words = tokens.words.dictionary_encode()
                block_codes, word_codes, _ = count_pairs(
                    blocks.indices.to_numpy()[tokens.documents],
                    words.indices.to_numpy(),
                )
                yield pa.record_batch(
                    {
                        "_block": blocks.dictionary.take(block_codes),
                        "word": words.dictionary.take(word_codes),
                    }
                )

        def look_up(block: pa.Table, lookup_rows: pa.Table) -> pa.Table:
            result = kernel(
                tokenize(block["_text"].combine_chunks()),
                prepare(lookup_rows.combine_chunks()),
            )
            return (
                block.append_column(name, result)
                .select(arrow_schema.names)
                .cast(arrow_schema)
            )

        # Checkpoint so that both reads below see the same block ids.
        block_id = F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS)
        blocks_df = checkpoint(
            docs_df.withColumns({"_text": text, "_block": block_id}).drop(name)
        )
        block_words_df = blocks_df.select("_block", "_text").mapInArrow(
            extract_distinct_words, "_block bigint, word string"
        )
        matched_df = block_words_df.join(self.frame, "word")
        return (
            blocks_df.groupBy("_block")
            .cogroup(matched_df.groupBy("_block"))
            .applyInArrow(look_up, schema)
        )

"""Test that Python tasks receive rows in batches of bounded size."""

from pyspark.sql import functions as F

from forecourt.llm.tasks import BLOCK_BYTES, map_batches, iter_text_blocks


def test_batch_and_block_sizes_are_bounded_for_long_texts(spark):
    def measure_sizes(batches):
        for batch in batches:
            blocks = list(iter_text_blocks([batch]))
            yield [
                [sum(map(len, blocks))],
                [batch.nbytes],
                [max(block.nbytes for block in blocks)],
            ]

    texts_df = spark.range(400, numPartitions=1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    sizes_df = map_batches(texts_df, measure_sizes, "rows long, batch long, block long")
    row_count, max_batch_bytes, max_block_bytes = sizes_df.agg(
        F.sum("rows"), F.max("batch"), F.max("block")
    ).first()
    assert row_count == 400
    assert max_batch_bytes < 9 * BLOCK_BYTES and max_block_bytes < 1.1 * BLOCK_BYTES

"""Read and write a tokenized corpus as ORC files sorted by document id.

``ids/`` has one row per document, in sorted files with disjoint ``doc_id`` ranges. Token ids are
stored as run-length encoded ORC integer streams. Each stripe can be read by a separate task, and row
indexes and Bloom filters let readers skip row groups without the requested documents. ``manifest/``
has one row per file, including its global token offset, and is written last.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    count,
    lit,
    octet_length,
    xxhash64,
)

from changelake.llm.arrays import to_list_array, flatten_lists
from changelake.llm.corpus import read_documents, read_tokenizer
from changelake.llm.memory import cache_per_worker, limit_arrow_batch_size
from changelake.llm.texts import chunk_batches
from changelake.llm.token_encoder import TokenEncoder
from changelake.workspace import materialize, new_workspace

DEFAULT_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

_ROW_SCHEMA = (
    "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids array<int>"
)
_MANIFEST_SCHEMA = "part int, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint, start bigint"
_MAX_BROADCAST_PARTS = 2**21


@dataclass(frozen=True)
class OrcLayout:
    """File sizing, stripe and index settings for the ORC output."""

    min_text_bytes: int = 2 * 2**20
    max_text_bytes: int = 128 * 2**20
    stripe_bytes: int = 32 * 2**20
    rows_per_index_entry: int = 1000
    bloom_error_rate: float = 0.01

    def file_count(self, docs: DataFrame) -> int:
        """Return a file count that is a multiple of the core count, unless that makes the files too small."""
        total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
        cores = docs.sparkSession.sparkContext.defaultParallelism
        return min(
            cores * math.ceil(total_bytes / (cores * self.max_text_bytes)),
            math.ceil(total_bytes / self.min_text_bytes),
        )

    def options(self) -> dict[str, str | int | float]:
        return {
            "compression": "zstd",
            # Format version 0.12 uses RLE v2, the adaptive run-length encoding for integers.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_error_rate,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: bytes,
    end_id: int = EOS_TOKEN_ID,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each ``text`` with ``tokenizer_json``, append ``end_id``, and write to the new directory ``path``.

    Every row is written. Null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort
    first, and ties on ``doc_id`` are broken by a hash of the text. Long texts are never truncated, empty
    input produces a readable empty dataset, and other columns are ignored.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(make_valid_utf8(text), '') AS text"
    )
    sort_keys = "doc_id", xxhash64("text")
    sorted_df = texts.repartitionByRange(
        layout.file_count(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    encode = partial(
        _encode_partition,
        encoder=cache_per_worker(partial(TokenEncoder, tokenizer_json)),
        end_id=end_id,
    )
    with limit_arrow_batch_size(docs.sparkSession):
        sorted_df.mapInArrow(encode, _ROW_SCHEMA).write.options(**layout.options()).orc(
            f"{path}/ids"
        )

    rows_by_part = _read_token_rows(docs.sparkSession, path).groupBy("part")
    preceding_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    rows_by_part.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    ).withColumn(
        "start", coalesce(F.sum("n_tokens").over(preceding_parts), lit(0))
    ).write.orc(
        f"{path}/manifest"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).orc(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for each stored document.

    Filters on ``doc_id`` are pushed down to the ORC statistics and Bloom filters.
    """
    part_offsets = read_manifest(spark, path).select("part", "start")
    if part_offsets.count() <= _MAX_BROADCAST_PARTS:
        part_offsets = broadcast(part_offsets)
    joined_df = _read_token_rows(spark, path).join(part_offsets, "part")
    return joined_df.selectExpr(
        "doc_id", "start + start_in_part AS start", "n_tokens", "ids"
    )


def write_token_files_and_report(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write the documents as token files and return each stored document's offset, token count and checksum."""
    path = path or new_workspace(spark, "token-files")
    tokenizer_json = read_tokenizer(spark, DEFAULT_TOKENIZER, tokenizer_dir)
    write_token_files(read_documents(spark, data_dir), path, tokenizer_json)
    checksum = arrow_udf(_compute_checksums, "bigint")("ids")
    report_df = read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )
    with limit_arrow_batch_size(spark):
        return materialize(report_df, new_workspace(spark, "token-digests"))


def _read_token_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_ROW_SCHEMA).orc(f"{path}/ids")


def _encode_partition(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], TokenEncoder], end_id: int
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in chunk_batches(batches, 2 * 2**20):
        ids, offsets = encoder().encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(len(batch), TaskContext.get().partitionId(), np.int32),
                "start_in_part": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_list_array(ids, offsets),
            }
        )
        tokens_written += len(ids)


def _compute_checksums(id_lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    little_endian_ids = ids.astype("<i4", copy=False)
    return pa.array(
        [zlib.crc32(little_endian_ids[start:end]) for start, end in pairwise(offsets)],
        pa.int64(),
    )

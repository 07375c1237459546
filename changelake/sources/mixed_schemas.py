"""Read bronze files whose schemas were inferred per file at write time.

These files may have missing or extra columns, inconsistent column name casing, timestamps stored as
numbers or strings, and IDs stored as ``{scale, value}``. A single scan can't merge different physical
types, so the executors read the footers and each group of same-schema files is scanned and cast separately.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, try_parse_json

from changelake import files
from changelake.functions.fields import IMAGE_TYPE, parse_row
from changelake.functions.times import from_epoch_micros, to_utc_ntz
from changelake.operators.frames import union_all
from changelake.sources.parquet import empty_dataframe
from changelake.tables import TIMESTAMP_TYPE, Table
from changelake.workspace import cached

# Pickle the task function by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}


def read_mixed_bronze(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Recursively read all Parquet files under ``path`` into one DataFrame with the declared bronze schema."""
    paths_by_schema = defaultdict(list)
    for uniform_path, schema_hash in find_uniform_schema_paths(spark, path):
        paths_by_schema[schema_hash].append(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uniform_path)
        )
    if not paths_by_schema:
        return empty_dataframe(spark, table.bronze_schema)
    return union_all(
        conform_to_schema(
            spark.read.options(**_RECURSIVE_READ_OPTIONS).parquet(*paths), table
        )
        for paths in paths_by_schema.values()
    )


def find_uniform_schema_paths(spark: SparkSession, path: str) -> list[Row]:
    """Return the fewest single-schema paths that cover all files under ``path``.

    Each path comes with its schema hash in ``layout``. Individual files are returned only for
    directories with mixed schemas.
    """
    root_depth = files.qualify_path(spark, path).count("/") + 1
    files_df = (
        spark.read.format("binaryFile").options(**_RECURSIVE_READ_OPTIONS).load(path)
    )
    schema_hashes_df = (
        files_df.select("path")
        .mapInArrow(_read_footers, "path string, schema string")
        .selectExpr(
            "path",
            "xxhash64(schema) AS layout",
            f"explode(sequence({root_depth}, size(split(path, '/')))) AS n",
        )
        .selectExpr(
            "substring_index(path, '/', n) AS found",
            "substring_index(path, '/', n - 1) AS parent",
            "layout",
        )
        .groupBy("found", "parent")
        .agg(F.min("layout").alias("layout"), F.max("layout").alias("last_layout"))
    )
    with cached(schema_hashes_df.filter("layout = last_layout")) as uniform_df:
        topmost_df = uniform_df.join(
            uniform_df.selectExpr("found AS parent"), "parent", "left_anti"
        )
        return topmost_df.select("found", "layout").collect()


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Return ``df`` with exactly the bronze columns and types of ``table``."""
    actual_types = {name.lower(): type_name for name, type_name in df.dtypes}
    columns, raw_fields = {}, []
    for field in table.bronze_fields:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            columns[field.name] = lit(None).cast(field.type)
        elif actual_type == field.type:
            columns[field.name] = col(field.name)
        elif field.type == TIMESTAMP_TYPE and actual_type in ("string", "timestamp"):
            columns[field.name] = to_utc_ntz(f"try_cast({field.name} AS timestamp)")
        elif field.type == TIMESTAMP_TYPE and actual_type == "bigint":
            columns[field.name] = from_epoch_micros(col(field.name))
        else:
            columns[field.name] = col("_as_sent")[field.name]
            raw_fields.append(field)
    if raw_fields:
        # These columns still hold raw message values, so parse them as payload fields.
        image = try_parse_json(
            to_json(
                struct(*[col(field.name).alias(field.name) for field in raw_fields])
            )
        )
        df = df.withColumn("_image", image.cast(IMAGE_TYPE)).withColumn(
            "_as_sent", parse_row("_image", raw_fields)
        )
    return df.select(*[column.alias(name) for name, column in columns.items()])


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schemas = []
        for path in batch["path"].to_pylist():
            filesystem, file_path = pyarrow.fs.FileSystem.from_uri(
                quote(path.replace("s3a://", "s3://", 1), safe=":/@")
            )
            schemas.append(
                repr(
                    [
                        (field.name, field.type)
                        for field in pq.read_schema(file_path, filesystem=filesystem)
                    ]
                )
            )
        yield batch.append_column("schema", pa.array(schemas, pa.string()))

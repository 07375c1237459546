"""Look up registered Avro schemas in a schema registry service or a Parquet table."""

from __future__ import annotations

import json
import logging
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changelake import files
from changelake.functions import wire
from changelake.sources.parquet import SourceUnavailable, scan
from changelake.tables import TOPIC_PREFIX

log = logging.getLogger(__name__)

REGISTRY_SCHEMA = (
    "schema_id bigint, subject string, schema_version int, schema_text string"
)
_TIMEOUT_SECONDS = 30
_PAGE_SCHEMAS = 500


class Registry(ABC):
    """Interface for looking up schemas by ID. Lookups raise ``SourceUnavailable`` during an outage."""

    @abstractmethod
    def schema(self, schema_id: int) -> str | None:
        """Return the schema text, or None if the ID isn't registered."""

    def schemas(self, ids: DataFrame) -> Iterator[tuple[int, str]]:
        """Yield ``(schema_id, schema_text)`` for each registered ID. Expects distinct ``ids``."""
        for (schema_id,) in ids.toLocalIterator():
            if (schema_text := self.schema(schema_id)) is not None:
                yield schema_id, schema_text


@dataclass(frozen=True)
class RegistryTable(Registry):
    """Registry backed by Parquet files with ``REGISTRY_SCHEMA``. New files may be added at any time."""

    spark: SparkSession
    path: str

    @property
    def rows(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            raise SourceUnavailable(self.path)
        return scan(self.spark, self.path, REGISTRY_SCHEMA)

    def schema(self, schema_id: int) -> str | None:
        row = self.rows.filter(col("schema_id") == schema_id).first()
        return row and row.schema_text

    def schemas(self, ids: DataFrame) -> Iterator[tuple[int, str]]:
        return iter(
            self.rows.join(ids, "schema_id", "left_semi")
            .select("schema_id", "schema_text")
            .collect()
        )


@dataclass(frozen=True)
class RegistryService(Registry):
    """HTTP client for a schema registry."""

    url: str

    def schema(self, schema_id: int) -> str | None:
        entry = self._get(f"schemas/ids/{schema_id}")
        return entry and entry["schema"]

    def listing(self) -> list[tuple]:
        """List all change topic schemas, including soft-deleted versions, which old messages still use."""
        rows_by_version: dict[tuple[str, int], tuple] = {}
        while True:
            offset = len(rows_by_version)
            page = self._get(
                f"schemas?subjectPrefix={TOPIC_PREFIX}&deleted=true&offset={offset}&limit={_PAGE_SCHEMAS}"
            )
            if page is None:
                raise SourceUnavailable(f"{self.url} offers no list of schemas")
            for entry in page:
                subject_version = entry["subject"], entry["version"]
                rows_by_version[subject_version] = (
                    entry["id"],
                    *subject_version,
                    entry["schema"],
                )
            if len(rows_by_version) == offset:
                return list({row[0]: row for row in rows_by_version.values()}.values())

    def _get(self, resource: str) -> dict | list | None:
        try:
            with urlopen(
                f"{self.url.rstrip('/')}/{resource}", timeout=_TIMEOUT_SECONDS
            ) as response:
                return json.load(response)
        except (OSError, HTTPException, json.JSONDecodeError) as error:
            if isinstance(error, HTTPError) and error.code == HTTPStatus.NOT_FOUND:
                return None
            raise SourceUnavailable(f"{self.url}: {error}") from error


class SchemaCache:
    """Cache each schema after its first successful lookup, since the schema for an ID is immutable.

    A registry outage doesn't affect JSON messages or Avro messages with cached schemas. Messages with
    uncached schemas are dead-lettered and can be recovered by a replay. If ``wait`` is set,
    ``SourceUnavailable`` is raised instead.
    """

    def __init__(self, registry: Registry, wait: bool = False):
        self.registry = registry
        self.wait = wait
        self.deliveries: Counter[int] = Counter()
        self._known: dict[int, str] = {}

    def for_messages(self, messages: DataFrame) -> dict[int, str]:
        """Fetch any uncached schemas referenced by ``messages`` and return all cached schemas by ID."""
        ids = messages.select(wire.extract_schema_id().alias("schema_id")).filter(
            "schema_id IS NOT NULL"
        )
        try:
            for schema_id, text in self.registry.schemas(
                ids.filter(~col("schema_id").isin(*self._known)).distinct()
            ):
                self._known[schema_id] = text
                self.deliveries[schema_id] += 1
        except SourceUnavailable as error:
            if self.wait:
                raise
            log.warning(
                "The registry is unavailable, so frames with new schemas are rejected: %s",
                error,
            )
        return dict(self._known)


def open_registry(spark: SparkSession, address: str) -> Registry:
    """Return a registry client for an ``http(s)://`` URL, or a Parquet registry for a path, which must exist."""
    if address.startswith(("http://", "https://")):
        return RegistryService(address)
    if not files.exists(spark, address):
        raise FileNotFoundError(f"There is no schema registry at {address}")
    return RegistryTable(spark, address)


def read_registry(spark: SparkSession, address: str) -> DataFrame:
    """Return all schemas at ``address`` as a DataFrame with ``REGISTRY_SCHEMA``."""
    registry = open_registry(spark, address)
    if isinstance(registry, RegistryService):
        return spark.createDataFrame(registry.listing(), REGISTRY_SCHEMA)
    return registry.rows

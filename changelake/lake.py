"""Directory layout of the data lake."""

from __future__ import annotations

from dataclasses import dataclass

from changelake.tables import Table


@dataclass(frozen=True)
class Lake:
    """A directory or bucket that holds job outputs and checkpoints."""

    root: str

    @property
    def bronze_root(self) -> str:
        return f"{self.root}/bronze"

    def bronze(self, table: Table) -> str:
        return f"{self.bronze_root}/{table.name}"

    @property
    def dead_letter_topics(self) -> str:
        """Path to the file-backed dead-letter topics used when there is no broker."""
        return f"{self.root}/topics/dlq"

    @property
    def unrecovered(self) -> str:
        """Path to the message files of dead letters that failed again on replay."""
        return f"{self.root}/topics/unrecovered"

    @property
    def repaired(self) -> str:
        """Path to the message files of repaired dead letters awaiting replay."""
        return f"{self.root}/topics/repaired"

    @property
    def archive_root(self) -> str:
        return f"{self.root}/dlq"

    @property
    def silver_root(self) -> str:
        return f"{self.root}/silver"

    def silver(self, table: Table) -> str:
        return f"{self.silver_root}/{table.silver_name}"

    def view(self, name: str) -> str:
        """Return the path to a materialized view's tables and progress state."""
        return f"{self.root}/views/{name}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def checkpoint(self, job: str) -> str:
        return f"{self.root}/checkpoints/{job}"

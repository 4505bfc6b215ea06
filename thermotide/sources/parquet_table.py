"""A Parquet table that supports streaming writes with concurrent readers.

Each write is a regular Spark write to a new, numbered subfolder (a part), and is committed once
Spark creates its ``_SUCCESS`` marker. Writes are therefore atomic, even on object stores, and no
file is ever overwritten:

    raw_weather/00000009-tidy-merged/       compacts eight small batches
    raw_weather/00000010-add-batch-...-8/   appends rows
    raw_weather/00000011-fix-corrected/     supersedes some files in earlier parts
    weather_metrics/00000007-all-log-3/     supersedes all earlier parts

A write that supersedes others lists the table's parts in its ``_CONTENTS`` manifest. Opening a
table loads the latest manifest and adds any later appends, so older folders are never inspected.
"""

from __future__ import annotations

import math
import posixpath
import re
import time
from collections import defaultdict, deque
from collections.abc import (
    Callable,
    Collection,
    Container,
    Iterable,
    Iterator,
    Sequence,
)
from dataclasses import replace
from functools import cache, lru_cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from thermotide.functions.time import epoch_day
from thermotide.schemas import TableSpec, to_ddl
from thermotide.settings import DEFAULT_KEEP_MINUTES
from thermotide.sources.files import Folder
from thermotide.sources.frames import create_empty_dataframe
from thermotide.sources.parts import (
    ADD,
    ALL,
    FIX,
    PART_FOLDER_PATTERN,
    HISTORY_PART_NUMBER,
    TIDY,
    TableManifest,
    Part,
)

# Number of similarly aged parts compacted into one. This reduces a million parts to a few dozen.
MERGE_FAN_IN = 8
# Parts of at least this size are not worth compacting again. This also bounds compaction time.
LARGE_PART_BYTES = 1 << 30
_MERGED_FILE_BYTES = 128 << 20
_PROBE_STRIDE = 1_024

_CONTENTS = "_CONTENTS"
_HISTORY = "_HISTORY"


class ParquetTable:
    """A snapshot of the table at the time it was opened, plus writes made through this instance.

    Supports a single writer and any number of readers. ``history`` points to existing Parquet data
    that seeds a new table and is never modified; the first write records its location.
    Parts written by this instance are deleted ``keep_minutes`` after being superseded, so readers
    must finish within that retention period.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        history: str | None = None,
        keep_minutes: float = DEFAULT_KEEP_MINUTES,
    ):
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)
        self._keep_seconds = keep_minutes * 60
        self._superseded: deque[tuple[float, Part]] = deque()
        self._bytes_in, self._names_in = cache(self._folder.bytes_in), cache(
            self._folder.names
        )
        names = self._folder.names()
        # Includes uncommitted writes.
        self._begun = sorted(filter(None, map(Part.named, names)))
        self._history = self._folder.read_text(_HISTORY) if _HISTORY in names else None
        if history and not self._history and not any(self.finished_writes()):
            history_folder = Folder(spark, history)
            self._history = history_folder.path if history_folder.exists() else None
        self._contents = self._find_contents()
        self._highest_id_in = lru_cache(maxsize=1)(self._find_highest_id)

    def _find_contents(self) -> TableManifest:
        history = Part(HISTORY_PART_NUMBER, ALL, "history")
        manifest = TableManifest.only(history) if self._history else TableManifest()
        appends = []
        for part in self.finished_writes():
            if part.kind == ADD:
                appends.append(part)
                continue
            manifest_path = f"{part.name}/{_CONTENTS}"
            if part.kind == ALL and not self._folder.exists(manifest_path):
                manifest = TableManifest.only(part)
            else:
                manifest = TableManifest.from_json(
                    self._folder.read_text(manifest_path)
                )
            break
        return replace(manifest, live=(*manifest.live, *reversed(appends)))

    def finished_writes(self) -> Iterator[Part]:
        """Return all committed parts still in storage, newest first, including superseded ones."""
        return filter(self._is_finished, reversed(self._begun))

    def _is_finished(self, part: Part) -> bool:
        return self._folder.exists(f"{part.name}/_SUCCESS")

    def path_of(self, part: Part) -> str:
        if part.number == HISTORY_PART_NUMBER:
            return self._history
        return f"{self._folder.path}/{part.name}"

    def live_parts(self) -> list[Part]:
        """Return the parts that have not been superseded, oldest first."""
        return list(self._contents.live)

    def exists(self) -> bool:
        return bool(self._contents.live)

    def holds(self, label: str) -> bool:
        """Return whether this label was committed, or its stream has been compacted past it."""
        return self._contents.holds(label)

    @property
    def version(self) -> int:
        """The sequence number of the latest write, ignoring writes that only reorganize rows."""
        append_versions = (
            part.number for part in self._contents.live if part.kind == ADD
        )
        return max([self._contents.settled, *append_versions])

    def newest_label(self, prefix: str = "") -> str | None:
        labels = (part.label for part in reversed(self._contents.live))
        return next((label for label in labels if label.startswith(prefix)), None)

    def highest_id(self) -> int:
        """Return the highest ``id`` the table has ever contained, or 0 if none was positive."""
        return self._highest_id_in(self._contents)

    def _find_highest_id(self, manifest: TableManifest) -> int:
        """Compute the maximum id, skipping parts already covered by the latest rewrite's manifest.

        The newest part is scanned first so predicate pushdown can skip nearly all other files.
        """
        rewrites = [
            part for part in manifest.live if part.kind == FIX and self._has_ids()
        ]
        to_scan = (
            manifest.live[manifest.live.index(rewrites[-1]) :]
            if rewrites
            else manifest.live
        )
        max_id = manifest.highest_id
        for parts in filter(None, (to_scan[-1:], to_scan[:-1])):
            higher_ids_df = self.read(parts).filter(col("id") > max_id)
            max_id = higher_ids_df.agg(F.max("id")).first()[0] or max_id
        return max_id

    def read(
        self, parts: Iterable[Part] | None = None, days: Container[int] | None = None
    ) -> DataFrame:
        """Read the table or the given parts. A missing table reads as empty, with its schema.

        For a date-partitioned table, only the partitions for the given epoch ``days`` are read.
        """
        parts = self._contents.live if parts is None else list(parts)
        paths = list(map(self.path_of, parts))
        if self.spec.dated_by:
            paths = [
                f"{self.path_of(part)}/{name}"
                for part in parts
                for name in self._names_in(part.name)
                if name.startswith("day=") and (days is None or int(name[4:]) in days)
            ]
        if not paths:
            return create_empty_dataframe(self.spark, self.spec.stored_columns)
        df = self.spark.read.schema(to_ddl(self.spec.stored_columns)).parquet(*paths)
        dropped_files = frozenset().union(*(part.dropped for part in parts))
        return df.filter(~_is_in_files(dropped_files)) if dropped_files else df

    def read_label(self, label: str) -> DataFrame:
        """Read the rows originally written under ``label``, if their folder still exists."""
        return self.read(
            filter(self._is_finished, (p for p in self._begun if p.label == label))
        )

    def read_with_files(self) -> DataFrame:
        """Read the table with a ``file`` column containing each row's source file path."""
        file_path = col("_metadata.file_path") if self.exists() else lit("")
        return self.read().withColumn("file", file_path)

    def files_with(self, condition: Column) -> set[str]:
        """Return all files with a row matching ``condition``, which may match most rows.

        Comparing paths row by row is slow, so a sample of each file is checked first. Files with
        no match in the sample are then scanned in full.
        """
        if not self.exists():
            return set()
        df = self.read_with_files().filter(condition)
        matched = get_distinct_files(
            df.filter(col("_metadata.row_index") % _PROBE_STRIDE == 0)
        )
        return {
            *matched,
            *get_distinct_files(df.filter(~_is_in_files(matched)) if matched else df),
        }

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the given files, identified by the paths that ``read_with_files`` returns."""
        files_by_part = self._by_part(files)
        df = self.read(files_by_part)
        if len(self._whole_parts(files_by_part)) == len(files_by_part):
            return df
        return df.filter(_is_in_files(set().union(*files_by_part.values())))

    def _whole_parts(self, selected: dict[Part, set[str]]) -> list[Part]:
        """Return the parts whose live files are all in ``selected``."""
        all_files = self._by_part(self.read(selected).inputFiles())
        return [
            part
            for part, names in selected.items()
            if all_files[part] <= names | part.dropped
        ]

    def _by_part(self, files: Iterable[str]) -> dict[Part, set[str]]:
        """Group files by part.

        Table files are identified by name so the table can be relocated; history files by path.
        """
        live = {part.number: part for part in self._contents.live}
        files_by_part = defaultdict(set)
        for file in files:
            part_match = re.search(rf"/{PART_FOLDER_PATTERN}/[^/]+$", file)
            part = live[int(part_match[1]) if part_match else HISTORY_PART_NUMBER]
            files_by_part[part].add(posixpath.basename(file) if part_match else file)
        return files_by_part

    def appends_since(self, version: int) -> list[Part] | None:
        """Return the parts appended after ``version``, or None if they do not cover all changes."""
        if self._contents.settled > version:
            return None
        return [
            part
            for part in self._contents.live
            if part.kind == ADD and part.number > version
        ]

    def appended_since(
        self, version: int, last: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the parts from ``appends_since``, reusing ``last`` if there is only one append."""
        if (parts := self.appends_since(version)) is None:
            return None
        return last if last is not None and len(parts) == 1 else self.read(parts)

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self.append(self.read(), "created")

    def append(self, rows: DataFrame, label: str) -> None:
        """Append ``rows`` unless a write with this label has already been committed."""
        if not self.holds(label):
            self._write(rows, ADD, label, self._contents.after)

    def append_batch(self, rows: DataFrame, label: str) -> None:
        """Append a micro-batch and compact as needed to keep the part count low."""
        self.append(rows, label)
        self.merge_due()

    def replace(self, rows: DataFrame, label: str) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        next_manifest = partial(self._with_ids_noted().after, gone=self._contents.live)
        self._write(rows, ALL, label, next_manifest)

    def rewrite(
        self,
        files: Collection[str],
        rows: DataFrame,
        label: str,
        *,
        changes_totals: bool = True,
    ) -> None:
        """Replace the given files with ``rows``, leaving all other files unchanged.

        Pass ``changes_totals=False`` if running totals over the table should remain valid.
        """
        dropped = self._by_part(files)
        superseded = self._whole_parts(dropped)
        next_manifest = partial(
            self._with_ids_noted().after, gone=superseded, dropped=dropped
        )
        self._write(rows, FIX if changes_totals else TIDY, label, next_manifest)

    def reserve_ids(self, max_id: int) -> None:
        """Mark all ids up to ``max_id`` as used."""
        if max_id > self.highest_id():
            manifest = replace(self._contents, highest_id=max_id)
            self._write(self.read([]), TIDY, "ids-reserved", manifest.after)

    def _has_ids(self) -> bool:
        return self.spec.key == ("id",)

    def _with_ids_noted(self) -> TableManifest:
        manifest = self._contents
        return (
            replace(manifest, highest_id=self.highest_id())
            if self._has_ids()
            else manifest
        )

    def small_batches(self) -> list[Part]:
        """Return the micro-batch parts that are small enough to compact, oldest first."""
        batch_parts = (part for part in self._contents.live if part.batches)
        return [
            part for part in batch_parts if self._bytes_in(part.name) < LARGE_PART_BYTES
        ]

    def due_for_merging(self) -> list[Part]:
        """Return the newest small parts once ``MERGE_FAN_IN`` of them have the same batch count.

        Compaction is tiered and may cascade into older, larger parts, so a row is rewritten only
        when the batch count has grown by that factor.
        """
        candidates = self.small_batches()
        to_compact = []
        batch_count = 0
        for start in reversed(range(len(candidates))):
            batch_count += candidates[start].batches
            if batch_count >= MERGE_FAN_IN * candidates[start].batches:
                to_compact = candidates[start:]
        return to_compact

    def merge_due(self) -> None:
        self.merge(self.due_for_merging())

    def merge(self, parts: Sequence[Part], rows: DataFrame | None = None) -> None:
        """Compact ``parts``, or equivalent ``rows``, into one part with files near target size."""
        if len(parts) < 2:
            return
        rows = self.read(parts) if rows is None else rows
        if not self.spec.dated_by:
            num_files = math.ceil(
                sum(self._bytes_in(p.name) for p in parts) / _MERGED_FILE_BYTES
            )
            rows = rows.coalesce(num_files) if num_files > 1 else rows.repartition(1)
        batch_count = sum(part.batches for part in parts)

        def next_manifest(compacted_part: Part) -> TableManifest:
            return self._contents.after(
                replace(compacted_part, batches=batch_count), gone=parts
            )

        self._write(rows, TIDY, "merged", next_manifest)

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        label: str,
        next_manifest: Callable[[Part], TableManifest],
    ) -> None:
        part_number = self._begun[-1].number + 1 if self._begun else 1
        if not (part := Part.named(Part(part_number, kind, label).name)):
            raise ValueError(f"label {label!r} cannot be part of a folder name")
        if self._history and not self._folder.exists(_HISTORY):
            self._folder.write_text(_HISTORY, self._history)
        path = self._folder.claim(part.name)
        manifest = next_manifest(part)
        self._begun.append(part)
        if kind != ADD and (kind != ALL or manifest != TableManifest.only(part)):
            self._folder.write_text(f"{part.name}/{_CONTENTS}", manifest.to_json())
        rows = self._typed(rows)
        writer = rows.write
        if self.spec.dated_by:
            df = rows.withColumn("day", epoch_day(self.spec.dated_by)).hint(
                "rebalance", "day"
            )
            writer = df.sortWithinPartitions(
                "day", self.spec.dated_by
            ).write.partitionBy("day")
        try:
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.mode("append").parquet(path)
        finally:
            # Readers rely on the _SUCCESS marker even if Spark raises, so this instance must too.
            if self._is_finished(part):
                self._adopt(manifest)
        self._remove_own_leftovers()

    def _adopt(self, manifest: TableManifest) -> None:
        live_numbers = {part.number for part in manifest.live}
        for part in self._contents.live:
            if part.number not in live_numbers and self._folder.has_claimed(part.name):
                self._superseded.append((time.monotonic(), part))
        self._contents = manifest

    def _remove_own_leftovers(self) -> None:
        while (
            self._superseded
            and time.monotonic() - self._superseded[0][0] >= self._keep_seconds
        ):
            _, part = self._superseded.popleft()
            self._folder.discard(part.name)
            self._begun.remove(Part.named(part.name))
            self._bytes_in.cache_clear()
            self._names_in.cache_clear()

    def _typed(self, rows: DataFrame) -> DataFrame:
        missing_lineage = self.spec.lineage.keys() - set(rows.columns)
        return rows.selectExpr(
            *(
                f"CAST({'NULL' if name in missing_lineage else f'`{name}`'} AS {kind}) AS `{name}`"
                for name, kind in self.spec.stored_columns.items()
            )
        )


def get_distinct_files(rows: DataFrame) -> list[str]:
    """Return the distinct ``file`` values of a DataFrame from ``read_with_files``."""
    return [file for (file,) in rows.select("file").distinct().collect()]


def _is_in_files(files: Iterable[str]) -> Column:
    """Build a predicate on source file name or path. It is evaluated without opening any file."""
    in_list = ", ".join("'" + file.replace("'", r"\'") + "'" for file in files)
    return expr(
        f"_metadata.file_name IN ({in_list}) OR _metadata.file_path IN ({in_list})"
    )

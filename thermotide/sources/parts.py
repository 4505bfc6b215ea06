"""Manifest metadata that tracks which parts make up a Parquet table."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, replace

# Write types: append, full overwrite, partial rewrite, and reorganization such as compaction.
ADD, ALL, FIX, TIDY = "add", "all", "fix", "tidy"
PART_FOLDER_PATTERN = rf"(\d{{8,}})-({ADD}|{ALL}|{FIX}|{TIDY})-([\w.-]+)"
HISTORY_PART_NUMBER = 0

# A batch label encodes the stream, the batch id and an optional delivery number within the batch.
BATCH_LABEL_PREFIX = "batch-"
_BATCH_LABEL_PATTERN = re.compile(rf"({BATCH_LABEL_PREFIX}.*?)(\d+)(?:\.(-?\d+))?")


def _parse_label(label: str) -> tuple[str, tuple[int, ...]]:
    """Parse a batch label into (stream, position). Any other label is treated as its own stream."""
    if match := _BATCH_LABEL_PATTERN.fullmatch(label):
        return match[1], tuple(int(number) for number in match.groups()[1:] if number)
    return label, ()


@dataclass(frozen=True, order=True)
class Part:
    """The output folder of a single write, with its micro-batch count and ``dropped`` files."""

    number: int
    kind: str
    label: str
    batches: int = 0
    dropped: frozenset[str] = frozenset()

    @classmethod
    def named(cls, name: str) -> Part | None:
        if not (match := re.fullmatch(PART_FOLDER_PATTERN, name, re.ASCII)):
            return None
        part = cls(int(match[1]), match[2], match[3])
        return replace(part, batches=int(part.is_batch))

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{self.kind}-{self.label}"

    @property
    def is_batch(self) -> bool:
        return self.kind == ADD and self.label.startswith(BATCH_LABEL_PREFIX)


@dataclass(frozen=True)
class TableManifest:
    """A table's ``live`` parts, plus the minimal metadata retained from superseded parts.

    ``labels`` holds the labels of superseded parts, keeping only the latest per stream because
    batches arrive in order. ``settled`` is the latest write that modified rows, or whose appended
    rows have since been rewritten. ``highest_id`` is an upper bound on all deleted ids.
    """

    live: tuple[Part, ...] = ()
    labels: tuple[str, ...] = ()
    settled: int = 0
    highest_id: int = 0

    @classmethod
    def only(cls, part: Part) -> TableManifest:
        return cls((part,), settled=part.number)

    @classmethod
    def from_json(cls, text: str) -> TableManifest:
        data = json.loads(text)
        live = (
            Part(**part | {"dropped": frozenset(part["dropped"])})
            for part in data["live"]
        )
        return cls(**data | {"live": tuple(live), "labels": tuple(data["labels"])})

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=sorted)

    def holds(self, label: str) -> bool:
        stream, position = _parse_label(label)
        return any(part.label == label for part in reversed(self.live)) or any(
            stream == name and position <= latest
            for name, latest in map(_parse_label, self.labels)
        )

    def after(
        self,
        new: Part,
        gone: Collection[Part] = (),
        dropped: Mapping[Part, set[str]] | None = None,
    ) -> TableManifest:
        """Return the manifest after ``new`` supersedes the ``gone`` parts and ``dropped`` files."""
        gone, dropped = set(gone), dropped or {}
        retained = (
            (
                replace(part, dropped=part.dropped | dropped[part])
                if part in dropped
                else part
            )
            for part in self.live
            if part not in gone
        )
        # Labels of superseded full overwrites are never looked up unless they are batch labels.
        labels = [
            part.label
            for part in gone
            if part.kind != ALL or _parse_label(part.label)[1]
        ]
        latest = {
            _parse_label(label)[0]: label
            for label in sorted([*self.labels, *labels], key=_parse_label)
        }
        rewritten_appends = [
            part.number for part in (*gone, *dropped) if part.kind == ADD
        ]
        base_version = (
            new.number
            if new.kind in (ALL, FIX)
            else max([self.settled, *rewritten_appends])
        )
        return TableManifest(
            (*retained, new), tuple(latest.values()), base_version, self.highest_id
        )

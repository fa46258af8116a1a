"""Settings for a pipeline run, persisted alongside its outputs."""

from __future__ import annotations

import datetime
import json
from dataclasses import asdict, dataclass

from tradeflow.runtime import files
from tradeflow.sources.published import Workspace
from tradeflow.study import (
    DEFAULT_SPLIT,
    EDITION_WINDOWS,
    EXPORT_PERIOD,
    EditionWindow,
    Period,
    SplitSettings,
)

SETTINGS_FILE = "_SETTINGS.json"


@dataclass(frozen=True)
class RunSettings:
    """Settings for stages 1-4, in order: edition windows, summary years, split and as-of date.

    If ``as_of`` is not set, a run reuses the date of the first run in its workspace.
    """

    windows: tuple[EditionWindow, ...] = EDITION_WINDOWS
    summary_years: Period = EXPORT_PERIOD
    split: SplitSettings = DEFAULT_SPLIT
    as_of: datetime.date | None = None

    @classmethod
    def recorded(cls, workspace: Workspace) -> RunSettings:
        """Load the settings of the last run in a workspace, or the defaults if there was none."""
        path = workspace.path(SETTINGS_FILE)
        if not files.exists(workspace.spark, path):
            return cls()
        config = json.loads(files.read_text(workspace.spark, path))
        split = config["split"]
        split.update(period=Period(**split["period"]), ranks=tuple(split["ranks"]))
        return cls(
            tuple(EditionWindow(**window) for window in config["windows"]),
            Period(**config["summary_years"]),
            SplitSettings(**split),
            config["as_of"] and datetime.date.fromisoformat(config["as_of"]),
        )

    def record(self, workspace: Workspace) -> None:
        """Save these settings alongside the outputs, for downstream readers and restarts."""
        text = json.dumps(asdict(self), default=datetime.date.isoformat, indent=2)
        files.replace(workspace.spark, workspace.path(SETTINGS_FILE), text.encode())

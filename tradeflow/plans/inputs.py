"""Derived input tables shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators.extract import study_extract
from tradeflow.operators.ledger import Ledger, average_flows, landing_lines
from tradeflow.operators.risk import score_status
from tradeflow.operators.species_split import SpeciesSplit
from tradeflow.operators.taxonomy import normalize_taxonomy
from tradeflow.runtime.scratch import scratch_path
from tradeflow.sources.published import Workspace
from tradeflow.sources.release import Release


class Study(Release):
    """A release configured with the default settings of the shark and ray study."""

    def extract(self) -> DataFrame:
        """Return the shark and ray food flows in the spliced series."""
        return study_extract(self["flows"], self["taxa"])

    def checklist(self) -> DataFrame:
        """Return the normalized species checklist."""
        return normalize_taxonomy(self["taxonomy"])

    def scores(self) -> DataFrame:
        """Return the status and risk score of each listed species."""
        return score_status(self["risk_status"])

    def mean_flows(self) -> DataFrame:
        """Return the extract's mean annual flows over the species split period."""
        return average_flows(self.extract())

    def landing_lines(self) -> DataFrame:
        """Return the landings records that meet the minimum tonnage threshold."""
        return landing_lines(self["landings"])

    def ledger(self) -> Ledger:
        """Return the settled ledger as a lazy plan, for queries that read it only once."""
        return Ledger.settle(self.mean_flows(), self.landing_lines(), self.checklist())

    def split(self) -> SpeciesSplit:
        """Compute the species split eagerly."""
        return SpeciesSplit.run(self.extract(), self["landings"], self.checklist())


def open_workspace(spark: SparkSession, folder: str | None) -> Workspace:
    """Open the workspace in ``folder``, or a new one in scratch space if no folder is given."""
    return Workspace(spark, folder or scratch_path(spark, "workspace"))

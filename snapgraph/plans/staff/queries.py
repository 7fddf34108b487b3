"""Named queries on the network linking science fields to staff and staff to divisions."""

from pyspark.sql import DataFrame, SparkSession

from snapgraph.operators import contacts, network
from snapgraph.operators.taxonomy import enrich
from snapgraph.plans import inputs
from snapgraph.sources.scratch import new_scratch_path
from snapgraph.sources.sinks import write_table
from snapgraph.sources.tables import read_table


def staff_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Abbreviate contacts to "Last, F." and identify labels shared by multiple people."""
    return contacts.staff_labels(inputs.registry(spark, folder, ["contact"]))

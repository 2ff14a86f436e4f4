"""hublink: customer master-data linkage and audit jobs on Apache Spark.

Customers ("parties") link to households, phones, emails, persons and
addresses through many-to-many link tables.  The package builds contact
bridges from those links (all months, one creation month, or as of a point
in time), publishes monthly snapshots, and audits the inputs for join
fan-out, repeated rows, orphaned links and degenerate columns.

Every job is a lazy ``DataFrame`` built from the caller's ``SparkSession``;
nothing is collected to the driver except small bounded summaries.
"""

from hublink.sources.tables import Tables

__all__ = ["Tables"]

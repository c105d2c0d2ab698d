"""Incrementally update bronze and silver lakehouse tables from CDC on plain Spark and Parquet."""

from tidelake.lakehouse import Lakehouse
from tidelake.plans.job import Job
from tidelake.session import build_session
from tidelake.sources.definitions import LOYALTY, Definitions
from tidelake.streaming.bronze import BronzeMode, BronzeTask
from tidelake.streaming.silver import SilverMode, SilverTask
from tidelake.streaming.subscription import Subscription
from tidelake.tables.table import Table

__all__ = [
    "LOYALTY",
    "BronzeMode",
    "BronzeTask",
    "Definitions",
    "Job",
    "Lakehouse",
    "SilverMode",
    "SilverTask",
    "Subscription",
    "Table",
    "build_session",
]

"""Load job-posting files into Spark tables and run labour-market analytics on them."""

from vacantia.session import build_session
from vacantia.sources.database import Database
from vacantia.sources.delivery import Delivery
from vacantia.sources.feeds import Archive

__all__ = ["Archive", "Database", "Delivery", "build_session"]

"""Landing, cleaning and datamart jobs for a car dealer's data, on PySpark."""

from forecourt.rules import FOLDED, LENIENT, STRICT, CleaningRules
from forecourt.sources.warehouse import Warehouse

__all__ = ["FOLDED", "LENIENT", "STRICT", "CleaningRules", "Warehouse"]

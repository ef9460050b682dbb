"""Patent analytics on PySpark: from zipped bulk feeds to a validated warehouse and reports."""

from patentloom.model import Tables
from patentloom.settings import Settings, YearWindow

__all__ = ["Settings", "Tables", "YearWindow"]

"""A PySpark data warehouse for ambulance service quality reporting."""

__version__ = "0.1.0"

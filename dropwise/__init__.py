"""dropwise: contract-driven cleaning, de-duplication and analytics of operational order
drops on Apache Spark."""
__version__ = "0.3.0"

"""PySpark analytics for seafood trade flows, from a raw release to species-level reports."""

__version__ = "0.1.0"

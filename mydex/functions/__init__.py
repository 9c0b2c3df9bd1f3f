"""Column expressions shared by the jobs; all run inside the JVM."""

from mydex.functions import columns, formats

__all__ = ["columns", "formats"]

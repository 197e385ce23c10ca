"""Column expressions shared by the operators."""

from vigil.functions import ids, labels, text, time

__all__ = ["ids", "labels", "text", "time"]

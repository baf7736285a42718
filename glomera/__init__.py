"""Spark jobs that find undiagnosed chronic kidney disease (CKD) in hospital extracts."""

from glomera.settings import Settings, Training

__all__ = ["Settings", "Training"]

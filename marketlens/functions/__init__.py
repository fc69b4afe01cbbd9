"""Column-level helpers built only from Spark's own functions."""

from marketlens.functions.numeric import rnd, ratio, pct

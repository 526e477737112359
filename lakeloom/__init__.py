"""lakeloom: a layered, history-keeping retail warehouse built from PySpark DataFrame operators.

Landed feeds are staged, keyed with stable surrogate keys, kept as valid-time history and
published as marts. Every operator is a function from DataFrames to a DataFrame, so a
pipeline is plain function composition that Catalyst plans as a whole.
"""

__version__ = "0.1.0"
